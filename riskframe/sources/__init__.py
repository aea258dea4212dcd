"""Readers and writers for the transaction, request and run tables."""
