"""Removal of long passages that occur more than once anywhere in the corpus.

Every string of the given length picks an anchor: the least hash among its shorter
substrings.  Equal strings pick equal anchors, so they meet in one task, where a
Burrows-Wheeler transform over the surroundings of the anchors finds what repeats.
Each string belongs to one anchor, so a place in the corpus is never compared with itself.
Where an anchor has too many surroundings for one task, its strings are dealt out by the place
of the anchor in them, half and half, until those that can be equal fit into one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm import wordhash
from riskframe.llm.bwt import repeated_starts
from riskframe.session import materialize

#: Length of the substrings that serve as anchors.
ANCHOR = 50
#: Bytes of surroundings that one transform covers.
BATCH = 2 << 20
#: Anchors with more surroundings than this part of a batch are hot: no transform takes them whole.
HOT = 1 / 4


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring strings with the same anchor: text, start, size, hashes of the
    anchor and of the run's bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 5
    sums = wordhash.prefix_sums(data)
    grams = np.arange(len(data) - ANCHOR + 1)
    hashes = wordhash.span_hashes(sums, grams, grams + ANCHOR)
    bits = np.uint64(len(data).bit_length())
    least = (hashes >> bits << bits) | grams.astype(np.uint64)  # the leftmost of equal ones wins
    width, reach = length - ANCHOR + 1, 1
    while reach < width:
        move = min(reach, width - reach)
        least = np.minimum(least[:-move], least[move:])
        reach += move
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[text + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new & inside)
    # A run ends where the next one starts or where its text has no room for a further string.
    last = np.minimum(np.append(np.flatnonzero(new)[1:], n)[np.cumsum(new)[first] - 1], offsets[text[first] + 1] - length + 1)
    end = last + length - 1
    return text[first], first - offsets[text[first]], end - first, hashes[anchor[first]], wordhash.span_hashes(sums, first, end)


def _places(parts: pa.Array, anchors: np.ndarray) -> np.ndarray:
    """Where the anchor with the given hash first stands in each part."""
    out = np.zeros(len(parts), np.int32)
    for at, data, offsets in wordhash.text_blocks(parts):
        grams = np.arange(max(0, len(data) - ANCHOR + 1))
        of = np.searchsorted(offsets, grams, "right") - 1
        same = wordhash.span_hashes(wordhash.prefix_sums(data), grams, grams + ANCHOR).view(np.int64) == anchors[at + of]
        found, first = np.unique(of[same], return_index=True)
        out[at + found] = grams[same][first] - offsets[found]
    return out


def _halves(hot: DataFrame, length: int) -> DataFrame:
    """Two parts for each part: its strings with the anchor further left in them, and the others.

    ``low`` and ``high`` bound the places of the anchor in the strings of a part; ``place`` is that in
    the first string.  The strings of a half have a middle in common, which becomes part of the
    group, so equal strings stay in one group.
    """
    def half(low: Column, high: Column) -> Column:
        place = F.col("place")
        first, last = F.least(high, place), F.greatest(low, place - F.length("part") + length)
        return F.struct(
            F.xxhash64("group", low, F.substring("part", place - low + 1, length - high + low)).alias("group"),
            low.alias("low"), high.alias("high"), first.alias("place"), (F.col("at") + place - first).alias("at"),
            F.when(first >= last, F.substring("part", place - first + 1, first - last + length)).alias("part"))

    middle = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = hot.select("anchor", "run", F.inline(F.array(half(F.col("low"), middle), half(middle + 1, F.col("high")))))
    return halves.where("part is not null").withColumn("whole", F.xxhash64("part"))


def _covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes that strings at these (sorted) starts cover, as (start, end) runs."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def remove_repeats(df: DataFrame, text: str, length: int = 200) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place, in the same text too; strings never reach over two
    texts.  ``text`` becomes the remaining bytes (binary), and ``n_bytes``, ``n_removed``
    and ``n_spans`` (runs cut out) are added.  Null counts as empty.
    """
    new = ("n_bytes", "n_removed", "n_spans")
    df = df.drop(*[c for c in new if c != text])
    docs = materialize(df.withColumn("__row", F.monotonically_increasing_id()), "texts")

    def anchors(batches):
        for batch in batches:
            rows = batch.column("__row").to_numpy()
            for at, data, offsets in wordhash.text_blocks(batch.column(text)):
                of, start, size, anchor, run = _anchored_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at + of]), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))], ["__row", "start", "size", "anchor", "run"])

    runs = materialize(docs.select("__row", text).mapInArrow(
        anchors, "__row long, start int, size int, anchor long, run long"), "anchors")
    # Equal surroundings are counted once: where they occur twice, all their strings repeat.
    kinds = runs.groupBy("anchor", "run").agg(F.count("*").alias("uses"), F.min(F.struct("__row", "start", "size")).alias("one"))
    shared = runs.groupBy("anchor").agg(F.min("run").alias("a"), F.max("run").alias("b"), F.count("*").alias("n"),
                                          (F.sum("size") > int(BATCH * HOT)).alias("hot")).where("n > 1")
    kinds = materialize(kinds.join(shared, "anchor").select(
        "anchor", "run", "uses", "one", "hot", (F.col("a") != F.col("b")).alias("differ")), "kinds")
    wanted = kinds.where("differ").groupBy(F.col("one.__row").alias("__row")).agg(
        F.collect_list(F.struct("anchor", "run", "hot", "one.start", "one.size")).alias("wanted"))
    parts = docs.select("__row", F.col(text).cast("binary").alias("__bytes")).join(wanted, "__row").select(F.explode(F.transform(
        "wanted", lambda w: F.struct(w["anchor"].alias("anchor"), w["run"].alias("run"), w["hot"].alias("hot"),
                                     F.substring(F.col("__bytes"), w["start"] + 1, w["size"]).alias("part")))).alias("x")).select("x.*")
    parts = materialize(parts, "surroundings")
    spans = "array<struct<start:int,end:int>>"

    def placed(batches):
        for batch in batches:
            places = _places(batch.column("part"), batch.column("anchor").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], ["anchor", "run", "part", "place"])

    few = parts.where("part is not null and not hot").select("anchor", "run", F.col("anchor").alias("group"), F.lit(0).alias("at"), "part")
    hot = parts.where("part is not null and hot").select("anchor", "run", "part").mapInArrow(
        placed, "anchor long, run long, part binary, place int").select(
        "*", F.col("anchor").alias("group"), F.lit(0).alias("at"), F.lit(0).alias("low"), F.lit(length - ANCHOR).alias("high"))
    known = []
    while not hot.isEmpty():
        halves = materialize(_halves(hot, length), "halves")
        alike = halves.groupBy("group", "whole").agg(
            F.count("*").alias("uses"), F.min(F.struct("anchor", "run", "at", "place", "low", "high", "part")).alias("one"))
        groups = alike.groupBy("group").agg(
            (F.min("whole") != F.max("whole")).alias("differ"), (F.sum(F.length("one.part")) > int(BATCH * HOT)).alias("hot"))
        # Of equal parts, all strings repeat, and one part stands for them when others are compared.
        known.append(halves.join(alike.where("uses > 1").select("group", "whole"), ["group", "whole"], "left_semi").select(
            "anchor", "run", F.array(F.struct(F.col("at").alias("start"), (F.col("at") + F.length("part")).alias("end"))).alias("spans")))
        rest = materialize(alike.join(groups.where("differ"), "group").select("group", "hot", "one.*"), "split")
        few = few.union(rest.where("not hot").select("anchor", "run", "group", "at", "part"))
        hot = rest.where("hot").drop("hot")
    batches = max(1, (few.agg(F.sum(F.length("part"))).first()[0] or 0) // BATCH)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        whole = np.frombuffer(b"\xff".join([*frame["part"], b""]), np.uint8)  # 0xff is in no UTF-8 text
        starts = repeated_starts(whole, length)
        ends = np.cumsum([len(p) + 1 for p in frame["part"]])
        found = [_covered(np.flatnonzero(starts[e - len(p) - 1 : e - length]), length) for p, e in zip(frame["part"], ends)]
        some = [bool(f) for f in found]
        moved = [[(a + at, b + at) for a, b in f] for f, at in zip(found, frame["at"]) if f]
        return frame.loc[some, ["anchor", "run"]].assign(spans=moved)

    found = few.select("anchor", "run", "at", "part", F.pmod("group", F.lit(batches)).alias("batch")).groupBy("batch").applyInPandas(
        compare, f"anchor long, run long, spans {spans}")
    found = reduce(DataFrame.union, known, found)

    twice = kinds.where("uses > 1").select("anchor", "run", F.lit(None).cast(spans).alias("spans"))
    cut = materialize(twice.union(found.join(kinds.where("uses = 1").select("anchor", "run"), ["anchor", "run"])), "repeats")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    spans_of = runs.join(cut, ["anchor", "run"]).select("__row", F.explode(F.transform(
        F.coalesce("spans", whole), lambda s: F.struct((F.col("start") + s["start"]).alias("a"), (F.col("start") + s["end"]).alias("b")))).alias("s"))
    cuts = spans_of.groupBy("__row").agg(F.sort_array(F.collect_list("s")).alias("__cuts"))
    keep = [f for f in df.schema if f.name != text]

    def shorten(batches):
        for batch in batches:
            kept, sizes, removed, count = [], [], [], []
            for value, spans in zip(batch.column(text), batch.column("__cuts")):
                value, left, at, n = value.as_py() or b"", [], 0, 0
                if spans.is_valid:
                    ends = spans.values.flatten()
                    a, b = ends[0].to_numpy(), np.maximum.accumulate(ends[1].to_numpy())
                    first = np.append(True, a[1:] > b[:-1])
                    for x, y in zip(a[first].tolist(), b[np.append(first[1:], True)].tolist()):
                        left.append(value[at:x])
                        at, n = y, n + 1
                kept.append(b"".join([*left, value[at:]]))
                sizes.append(len(value)), removed.append(len(value) - len(kept[-1])), count.append(n)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in keep], pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (sizes, removed, count)]],
                [*[f.name for f in keep], text, *new])

    out = T.StructType([*keep, T.StructField(text, T.BinaryType()), *[T.StructField(c, T.LongType()) for c in new]])
    return docs.withColumn(text, F.col(text).cast("binary")).join(cuts, "__row", "left").mapInArrow(shorten, out)
