"""Packing of documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled with the largest pieces that still fit.  If a gap
stays, its smallest piece gives way to two others that fill the widened gap better.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.encoding import read_tokenizer, word_encoder
from riskframe.session import materialize

#: Pieces packed together in one task; each such group leaves one sequence partly empty at most.
GROUP = 20_000


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of these lengths (1 to ``room``): sequence and offset of each."""
    waiting = [[] for _ in range(room + 1)]
    for i in np.argsort(lengths, kind="stable")[::-1]:
        waiting[lengths[i]].append(int(i))
    have = sum(1 << n for n, w in enumerate(waiting) if w)  # bit n: a piece of length n waits
    fit = lambda gap: (have & ((1 << gap + 1) - 1)).bit_length() - 1
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal have
        i = waiting[n].pop()
        if not waiting[n]:
            have ^= 1 << n
        return i

    def better_pair(gap: int, least: int) -> tuple[int, int] | None:
        best, pair, a = least, None, fit(gap - 1) if gap > 1 else 0
        while a > 0 and 2 * a > best:
            b = fit(min(a, gap - a))
            if b == a and len(waiting[a]) < 2:
                b = fit(a - 1)
            if b > 0 and a + b > best:
                best, pair = a + b, (a, b)
                if best == gap:
                    break
            a = fit(a - 1)
        return pair

    count = 0
    while have:
        chosen, gap = [], room
        while gap and (n := fit(gap)) > 0:
            chosen.append((n, take(n)))
            gap -= n
        if gap and have:
            small, i = chosen[-1]
            if pair := better_pair(gap + small, small):
                waiting[small].append(i)
                chosen[-1:] = [(n, take(n)) for n in pair]
                have |= 1 << small
        at = 0
        for n, i in chosen:
            where[i], offset[i] = count, at
            at += n
        count += 1
    return where, offset


def token_pieces(df: DataFrame, text: str, tokenizer: str | None = None, room: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than ``room`` tokens.

    Replaces ``text`` by a row per piece: ``piece`` (from 0), ``start`` (the text's
    tokens before it), ``length`` and ``ids_crc32`` (of the little-endian 32-bit ids).
    Null counts as empty and gives one piece with the end token.
    """
    spec, out = read_tokenizer(tokenizer), ("piece", "start", "length", "ids_crc32")
    df = df.drop(*[c for c in out if c != text])
    keep = [f for f in df.schema if f.name != text]

    def pieces(batches):
        encoder = word_encoder(spec)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.ids(batch.column(text))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for k, at in enumerate(range(0, len(ids), room)):
                    part = ids[at : at + room]
                    rows.append((row, k, at, len(part), zlib.crc32(part.tobytes())))
            row, *new = (list(c) for c in zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name).take(pa.array(row, pa.int64())) for f in keep], *[pa.array(c, t) for c, t in zip(new, kinds)]],
                [*[f.name for f in keep], *out])

    new = [T.StructField("piece", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in out[1:]]]
    return df.mapInArrow(pieces, T.StructType([*keep, *new]))


def pack(pieces: DataFrame, room: int = 4096, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``room``.

    Pieces are dealt into groups of about ``group`` by a hash of the whole row, and each
    group is packed by itself.  Sequence ids are distinct but not consecutive.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // group))
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        where, offset = best_two_fit(frame["length"].to_numpy(), room)
        return frame.assign(sequence_id=(int(frame["__group"].iloc[0]) << 32) + where, offset=offset).drop(columns="__group")

    schema = T.StructType([*pieces.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.groupBy("__group").applyInPandas(packed, schema)
