"""Token ids of whole texts, exactly as a tokenizer file's library gives them.

For byte-pair tokenizers whose tokens never reach over white space.  Each distinct word
of a short text goes to the library once per worker; texts are then put together from the
words' ids.  Long texts are encoded in overlapping chunks that are joined where both agree.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from unicodedata import category

import numpy as np

from riskframe.llm import wordhash

#: Texts over this many bytes are encoded in chunks of as many characters.
CHUNK = 64 << 10
#: Characters that two chunks share at first.
OVERLAP = 1 << 10
#: Distinct words remembered by a worker; beyond it the memory starts anew.
MEMORY = 1_500_000


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; ``path`` defaults to the word-based one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> "WordEncoder":
    """The encoder of this worker process; the words it knows last from task to task."""
    return WordEncoder(tokenizer)


def _clean_starts(text: str, spans: np.ndarray, since: int) -> np.ndarray:
    """Tokens (not the first) that start at ``since`` or later with a character of their own,
    one that never combines with the character before it."""
    at = np.flatnonzero((spans[:-1, 1] <= spans[1:, 0]) & (spans[1:, 0] >= since)) + 1
    alone = [category(c)[0] != "M" and not "\u1160" <= c <= "\u11ff" for c in (text[i] for i in spans[at, 0])]
    return at[np.array(alone, bool)]


class WordEncoder:
    """Encodes texts by their words; a word's slot says where its ids are kept."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(tokenizer)
        self._library.no_padding()
        self._library.no_truncation()
        # What a tokenizer takes as one unit whatever stands in it: special strings, endings like 're.
        self._unit = max([4, *(len(t.content) for t in self._library.get_added_tokens_decoder().values())])
        self._forget()

    def _forget(self) -> None:
        self._known, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self._starts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        # The library has a high price per call, so words go to it by the line; offsets tell their tokens apart.
        ids, counts = [], []
        for at in range(0, len(texts), 500):
            line = texts[at : at + 500]
            found = self._library.encode(" ".join(line), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, line), np.int64, len(line)) + 1)
            first = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
            counts.append(np.bincount(np.searchsorted(ends, first, "right"), minlength=len(line)))
            ids.append(np.array(found.ids, np.uint32))
        counts = np.concatenate(counts)
        slots = len(self.counts) + np.arange(len(counts))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])
        self._ids = np.concatenate([self._ids, *ids])
        self.counts = np.concatenate([self.counts, counts])
        at = np.searchsorted(self._known, hashes)
        self._known, self._slots = np.insert(self._known, at, hashes), np.insert(self._slots, at, slots)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts that ``offsets`` part: start and slot of every word."""
        starts, ends = wordhash.words(data, offsets)
        if not len(starts):
            return starts, starts
        hashes, one, which = np.unique(
            wordhash.span_hashes(wordhash.prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        new = self._known[at] != hashes if len(self._known) else np.ones(len(hashes), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[one[new]], ends[one[new]])])
            at = np.searchsorted(self._known, hashes)
        return starts, self._slots[at][which]

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of text[start:end] and the characters of the text that each covers."""
        found = self._library.encode(text[start:end], add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.array(found.offsets, np.int64).reshape(-1, 2) + start

    def long_text(self, data: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
        """Token ids of one long text, encoded in overlapping chunks.

        A chunk starts at a token of the one before, ``overlap`` characters ahead of its end.
        The two are joined after a token that both have at the same place.  That place is
        stable: pairs are merged in the order of their ranks, so a row of tokens is what the
        whole text gives if every two neighbours are what their own text gives, and here each
        two neighbours stand in one of the chunks.  The last characters of a chunk don't count, as a
        special string may be cut there.  Where no token agrees, the overlap is doubled.
        """
        text = data.tobytes().decode()
        parts, end = [self._encode(text, 0, chunk)], chunk
        while end < len(text):
            back = overlap
            while back < end:
                while len(parts) > 1 and parts[-1][1][0, 0] > end - back:
                    parts[-2:] = [tuple(map(np.concatenate, zip(*parts[-2:])))]
                ids, spans = parts[-1]
                cuts = _clean_starts(text, spans, end - back)
                cuts = cuts[spans[cuts, 0] <= end - self._unit]
                if len(cuts):
                    more, ahead = self._encode(text, int(spans[cuts[0], 0]), end + max(chunk, back))
                    own = _clean_starts(text, ahead, end - back)
                    _, i, j = np.intersect1d(spans[cuts, 0], ahead[own, 0], return_indices=True)
                    i, j = cuts[i], own[j]
                    same = np.flatnonzero((ids[i - 1] == more[j - 1]) & (spans[i - 1] == ahead[j - 1]).all(axis=1))
                    if len(same):
                        i, j = i[same[0]], j[same[0]]
                        parts[-1:] = [(ids[:i], spans[:i]), (more[j:], ahead[j:])]
                        break
                back *= 2
            else:
                parts = [self._encode(text, 0, end + max(chunk, back))]
            end += max(chunk, back)
        return np.concatenate([ids for ids, _ in parts])

    def _texts(self, column) -> Iterator[tuple[int, np.ndarray | None, np.ndarray | None]]:
        """For each text of an Arrow column: its length in bytes and its words' slots, or its ids if it is long."""
        for _, data, offsets in wordhash.text_blocks(column):
            if len(self.counts) > MEMORY:
                self._forget()
            long = np.flatnonzero(np.diff(offsets) > CHUNK)
            edges = np.unique(np.concatenate([[0, len(offsets) - 1], long, long + 1]))
            for first, last in zip(edges, edges[1:]):
                part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                if first in long:
                    yield len(part), None, self.long_text(part)
                    continue
                starts, slots = self.words(part, own)
                cuts = np.searchsorted(starts, own)
                for size, a, b in zip(np.diff(own).tolist(), cuts, cuts[1:]):
                    yield size, slots[a:b], None

    def sizes(self, column) -> Iterator[tuple[int, int]]:
        """Bytes and tokens of each text of an Arrow column."""
        for size, slots, ids in self._texts(column):
            yield size, int(self.counts[slots].sum()) if ids is None else len(ids)

    def ids(self, column) -> Iterator[np.ndarray]:
        """The token ids of each text of an Arrow column."""
        for _, slots, ids in self._texts(column):
            if ids is None:
                counts = self.counts[slots]
                ends = np.cumsum(counts)
                ids = self._ids[np.repeat(self._starts[slots] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
            yield ids
