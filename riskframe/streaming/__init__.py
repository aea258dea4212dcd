"""Structured Streaming jobs: running per-customer state, stream enrichment,
request validation and scoring, and the merge-based aggregate store."""
