"""Which strings of a given length repeat in a text, from its Burrows-Wheeler transform.

Intervals of the sorted suffixes stand for strings.  Putting a character before all
strings of one length gives the intervals of the next length; the first time that an
interval ends at a place, the suffixes on both sides have exactly the shorter length in
common.  The common prefixes are so found by increasing value, and the work stops at the
length asked for: the places without a value share at least that much.
"""

from __future__ import annotations

import numpy as np

_FIRST = 8  # bytes by which suffixes are sorted at the start


def _sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (of the text as a ring) in order of ``depth`` bytes or more, and where
    the first bytes differ from the suffix before."""
    ring = np.take(text, np.arange(len(text) + _FIRST), mode="wrap").astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(_FIRST):
        key = (key << np.uint64(8)) | ring[i : i + len(text)]
    done, first = _FIRST, None
    while True:
        order = np.argsort(key, kind="stable")
        new = np.append(True, key[order[1:]] != key[order[:-1]])
        first = new if first is None else first
        if done >= depth or new.all():
            return order, first
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(new)
        key = (rank << np.uint64(32)) | np.roll(rank, -done)
        done *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start at another place.

    ``text`` (bytes, under 4 GB) is taken as a ring, and ``length`` is 8 or more.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, bool)
    suffixes, known = _sorted_suffixes(text, length)
    before = text[suffixes - 1]  # the transform
    step = np.empty(n, np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(n)
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    known = np.append(known, True)  # at i: suffixes i - 1 and i have less than the current length in common
    low = np.flatnonzero(known[:-1])
    high = np.append(low[1:], n)
    for _ in range(_FIRST, length):
        plain = changes[low] == changes[high - 1]
        new_low, new_high = [step[low[plain]]], [step[high[plain] - 1] + 1]
        mixed = np.flatnonzero(~plain)
        if len(mixed):
            sizes = (high - low)[mixed]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(low[mixed] - ends + sizes, sizes)
            group = np.repeat(np.arange(len(mixed)), sizes) * 256 + before[at]
            order = np.argsort(group, kind="stable")
            cut = np.flatnonzero(np.append(True, group[order[1:]] != group[order[:-1]]))
            to = step[at[order]]
            new_low.append(to[cut])
            new_high.append(to[np.append(cut[1:], len(to)) - 1] + 1)
        low, high = np.concatenate(new_low), np.concatenate(new_high)
        fresh = ~known[high]
        low, high = low[fresh], high[fresh]
        known[high] = True
        if not len(low):
            break
    same = ~known
    out = np.zeros(n, bool)
    out[suffixes[same[:-1] | same[1:]]] = True
    return out
