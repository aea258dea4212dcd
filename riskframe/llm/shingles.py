"""Sets of word shingles as 64-bit hashes, and their MinHash minima, with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm import wordhash

SHINGLE = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEPS = np.random.default_rng(11).integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array):
    """Yield the sorted, distinct shingle hashes of each text.

    A-Z count as small letters.  A text with one to four words has one shingle, all of
    its words; a text without words, or null, has none.
    """
    for _, data, offsets in wordhash.text_blocks(texts):
        data = _LOWER[data]
        starts, ends = wordhash.words(data, offsets)
        hashes = wordhash.span_hashes(wordhash.prefix_sums(data), starts, ends)
        full = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
        for i, step in enumerate(_STEPS):
            full += hashes[i : i + len(full)] * step
        full = wordhash.mix(full)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= SHINGLE:
                yield np.unique(full[a : b - SHINGLE + 1])
            elif b > a:
                short = (hashes[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield wordhash.mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The least value of each permutation (a multiplication by an odd step)."""
    out = np.empty(len(steps), np.uint64)
    for i in range(0, len(steps), 16):
        out[i : i + 16] = (shingles[:, None] * steps[None, i : i + 16]).min(axis=0)
    return out
