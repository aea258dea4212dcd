"""Removal of lines that repeat across documents, small differences allowed.

A line that differs from another in at most ``edits`` places, cut into one segment more,
shares at least one segment with it.  So each line's segments are indexed by length and
place, every line probes the index with the substrings that could match, and what meets
is confirmed by an edit distance that skips what agrees.  Where many lines share a segment, as
those made from one template do, they are compared within tasks, without a row for each pair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import wordhash
from riskframe.llm.components import connected_components
from riskframe.session import materialize

#: A segment of more different lines than this is crowded: its lines meet in tasks, not in a join.
CROWD = 32
#: Lines and bytes of a crowded segment in one block; every two blocks are compared in a task.
BLOCK_LINES, BLOCK_BYTES = 500, 16 << 20


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of the edits + 1 segments of lines with these lengths."""
    size, longer = np.divmod(length, edits + 1)
    out, at = [], np.zeros_like(length)
    for i in range(edits + 1):
        n = size + (i >= edits + 1 - longer)
        out.append((at, n))
        at = at + n
    return out


def _entries(data: np.ndarray, offsets: np.ndarray, edits: int, probe: bool):
    """(line, hash) for every segment of these lines, or for every substring that could match one.

    The last three bits of a hash number the segment."""
    sums, starts = wordhash.prefix_sums(data), offsets[:-1]
    length, lines = np.diff(offsets), np.arange(len(offsets) - 1)

    def entry(use, of_length, i, at, n):
        h = wordhash.span_hashes(sums, (starts + at)[use], (starts + at + n)[use])
        h = wordhash.mix(h + (of_length[use] * 8 + i).astype(np.uint64))
        return lines[use], (h & ~np.uint64(7)) | np.uint64(i)

    if not probe:
        for i, (at, n) in enumerate(_segments(length, edits)):
            yield entry(n > 0, length, i, at, n)
        return
    for shorter in range(edits + 1):  # by how much the indexed line is shorter
        other = length - shorter
        for i, (at, n) in enumerate(_segments(np.maximum(other, 0), edits)):
            # Matches further off would need too many edits on the left or on the right.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                yield entry((n > 0) & (other > 0) & (at + move >= 0) & (at + move + n <= length), other, i, at + move, n)


def _agree(a: bytes, i: int, b: bytes, j: int) -> int:
    """How many bytes agree from a[i] and b[j] on."""
    low, high = 0, min(len(a) - i, len(b) - j) + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[i + low : i + middle] == b[j + low : j + middle]:
            low = middle
        else:
            high = middle
    return low


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn a into b.

    ``reach[d]`` is the most bytes of a that k edits turn into the start of b that is d bytes
    longer; each edit moves on to where the two differ next, so long lines take few steps.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    reach = {0: _agree(a, 0, b, 0)}
    for k in range(1, edits + 1):
        if reach.get(len(b) - len(a)) == len(a):
            return True
        new = {}
        for d in range(-k, k + 1):
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -1), reach.get(d + 1, -2) + 1)
            i = min(i, len(a), len(b) - d)
            if i >= 0 and i + d >= 0:
                new[d] = i + _agree(a, i, b, i + d)
        reach = new
    return reach.get(len(b) - len(a)) == len(a)


@lru_cache(1 << 12)
def _cuts(length: int, edits: int) -> list[tuple[int, int]]:
    return [(int(at[0]), int(n[0])) for at, n in _segments(np.array([length]), edits)]


def _first_shared(a: bytes, b: bytes, edits: int) -> int:
    """Number of the first segment of a that b, which is not shorter, holds where it could match; -1 if none."""
    shorter = len(b) - len(a)
    for i, (at, n) in enumerate(_cuts(len(a), edits)):
        low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
        # find() looks at the whole window at once: its last match may end where the furthest move ends.
        if n and low <= high and b.find(a[at : at + n], max(at + low, 0), max(at + high + n, 0)) >= 0:
            return i
    return -1


def _compare_crowd(frame: pd.DataFrame, edits: int) -> pd.DataFrame:
    """Links among the lines of one crowded segment, or between two blocks of them: a row for each linked line."""
    frame = frame.sort_values("id", ignore_index=True)
    ids, odd, own = (frame[c].to_numpy() for c in ("id", "odd", "own"))
    lines, segment = [x.encode() for x in frame["line"]], frame["segment"].iloc[0]
    length, home = np.array([len(x) for x in lines]), np.zeros(len(lines), bool)
    for at, data, offsets in wordhash.text_blocks(pa.array(lines, pa.large_binary())):
        for line, h in _entries(data, offsets, edits, False):
            home[at + line[h.view(np.int64) == segment]] = True
    apart = frame["first"].iloc[0] != frame["second"].iloc[0]
    links, root = np.zeros(len(lines), np.int64), list(range(len(lines)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in np.flatnonzero(home):
        longer = length - length[i]
        near = (longer >= 0) & (longer <= edits) & (np.bitwise_count((odd ^ odd[i]).view(np.uint32)) <= 2 * edits)
        near[: i + 1] &= longer[: i + 1] > 0  # lines of one length meet once
        if apart:
            near &= own != own[i]
        for j in np.flatnonzero(near):
            if _first_shared(lines[i], lines[j], edits) == segment & 7 and within_edits(lines[i], lines[j], edits):
                links[[i, j]] += 1
                low, high = sorted((top(i), top(j)))
                root[high] = low
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "like": ids[[top(i) for i in linked]], "links": links[linked]})


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Which different lines are within ``edits`` edits of each other, as rows (id, like, links).

    ``lines`` has ``id`` (a hash of the line) and ``line``; repeats are allowed.  The ``links`` of a
    line's rows add up to the number of lines that it is linked with, and ``like`` is a line that it
    is linked with, maybe by way of others, or the line itself.
    """
    def index(probe: bool) -> DataFrame:
        def entries(batches):
            for batch in batches:
                # A line's repeats within a batch add nothing, so a frequent line is sent once for each.
                batch = batch.take(pa.array(np.unique(batch.column("id").to_numpy(), return_index=True)[1]))
                for at, data, offsets in wordhash.text_blocks(batch.column("line"), 1 << 20):
                    ids = batch.column("id").to_numpy()[at : at + len(offsets) - 1]
                    bits = np.left_shift(np.uint64(1), (data & 63).astype(np.uint64))
                    odd = np.zeros(len(data) + 1, np.uint64)
                    np.bitwise_xor.accumulate(bits, out=odd[1:])
                    odd = odd[offsets[1:]] ^ odd[offsets[:-1]]
                    odd = (odd ^ (odd >> np.uint64(32))).astype(np.uint32).view(np.int32)
                    for line, h in _entries(data, offsets, edits, probe):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(h.view(np.int64)), pa.array(ids[line]), pa.array(odd[line])], ["segment", "id", "odd"])

        # Entries meet by segment once: repeats go and lines are compared without another shuffle.
        made = lines.select("id", "line").mapInArrow(entries, "segment long, id long, odd int")
        return made.repartition("segment").distinct()

    # Of a crowded segment one line stays, which every line that could match meets once.
    all_of = Window.partitionBy("segment")
    stored = index(False).select("segment", F.col("id").alias("a"), F.col("odd").alias("odd_a")).withColumns({
        "crowded": F.count("*").over(all_of) > CROWD, "least": F.min("a").over(all_of)}).where("not crowded or a = least")
    probes = index(True).select(F.col("segment").alias("__segment"), F.col("id").alias("b"), "odd")
    # One edit changes whether a character's count is odd for two characters at most.
    close = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd"))) <= 2 * edits
    met = materialize(stored.join(probes, (F.col("segment") == F.col("__segment")) & (F.col("crowded") | (F.col("a") != F.col("b")) & close)).select(
        "segment", "crowded", "a", "b", "odd"), "candidates")
    # Written first, so that Spark knows its size and moves the lines only if it is large.
    wanted = materialize(met.select(F.col("b").alias("id")).union(met.where("not crowded").select("a")).distinct(), "compared")
    texts = materialize(lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")), "wanted")
    pairs = met.where("not crowded").join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")

    def confirm(frames):
        for frame in frames:
            found = []
            for a, b, segment, x, y in zip(*(frame[c] for c in ("a", "b", "segment", "line_a", "line_b"))):
                x, y = x.encode(), y.encode()
                # Lines may meet in several segments, and those of one length in both roles: one meeting counts.
                if (len(x), a) < (len(y), b) and _first_shared(x, y, edits) == segment & 7 and within_edits(x, y, edits):
                    found += [(a, min(a, b), 1), (b, min(a, b), 1)]
            yield pd.DataFrame(found, columns=["id", "like", "links"], dtype="int64")

    crowds = materialize(met.where("crowded").select("segment", F.col("b").alias("id"), "odd").join(texts, "id"), "crowds")
    blocks = crowds.groupBy("segment").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_LINES, F.sum(F.octet_length("line")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    dealt = crowds.join(blocks, "segment").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "segment", "id", "odd", "line", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    # Blocks are few bytes but much work, so they keep to as many tasks as a shuffle has.
    dealt = dealt.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "segment", "first", "second")
    rows = "id long, like long, links long"
    return pairs.mapInPandas(confirm, rows).union(dealt.groupBy("segment", "first", "second").applyInPandas(
        lambda frame: _compare_crowd(frame, edits), rows))


def drop_repeated_lines(
    df: DataFrame, key: str, text: str, edits: int = 2, shortest: int = 25, row: Column | None = None
) -> DataFrame:
    """Keep each line once in the whole table, in the document with the least ``key``.

    Equal lines count as one whatever their length, and so do lines of ``shortest`` bytes
    or more within ``edits`` edits (bytes) of each other, also by way of others: shorter
    ones are nearly alike by chance.  Blank lines stay, as they part paragraphs and
    have no text to repeat.  Returns all columns, ``text`` without the removed lines, and ``n_lines``,
    ``n_links`` (links between its lines and different ones), ``n_removed`` and
    ``classes``: for each line that has a like, its number in the text (``at``, from 0), the
    id of all lines that count as one with it (``class``) and the ``key`` of the document
    that keeps one (``first``).  Null and empty texts are left as they are.  ``row`` tells rows
    apart each time that ``df`` is read; without it the table is written once with numbers.
    """
    df = df.drop(*[c for c in ("n_lines", "n_links", "n_removed", "classes") if c not in (key, text)])
    docs = df.withColumn("__row", F.monotonically_increasing_id() if row is None else row)
    if row is None:
        docs = materialize(docs, "documents")
    lines = docs.select("__row", F.col(key).alias("__key"), F.posexplode(F.split(text, "\n")).alias("at", "line")).where(
        F.btrim("line", F.lit(" \t\r")) != "").withColumn("id", F.xxhash64("line"))
    links = materialize(similar_lines(lines.where(F.octet_length("line") >= shortest), edits), "links")
    groups = connected_components(links, "id", "like", "id", "group")
    degree = links.groupBy("id").agg(F.sum("links").alias("links"))
    uses = lines.groupBy("id").agg(F.min(F.struct("__key", "__row", "at")).alias("first"), F.count("*").alias("uses"))
    uses = uses.join(groups, "id", "left").join(degree, "id", "left").where("uses > 1 or group is not null")
    uses = materialize(uses.withColumn("group", F.coalesce("group", "id")), "repeats")
    first = uses.groupBy("group").agg(F.min("first").alias("keep"))
    repeats = materialize(uses.select("id", "group", "links").join(first, "group"), "kept_lines")
    again = (F.col("keep.__row") != F.col("__row")) | (F.col("keep.at") != F.col("at"))
    marks = materialize(lines.drop("line").join(repeats, "id").groupBy("__row").agg(
        F.collect_list(F.when(again, F.col("at"))).alias("__drop"), F.sum("links").alias("n_links"),
        F.sort_array(F.collect_list(F.struct("at", F.col("group").alias("class"), F.col("keep.__key").alias("first")))).alias("classes")), "marks")
    drop = F.coalesce("__drop", F.array().cast("array<int>"))
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda s, i: ~F.array_contains(F.col("__drop"), i)), "\n")
    return docs.join(marks, "__row", "left").withColumns({
        "n_lines": F.coalesce(F.size(F.split(text, "\n")), F.lit(0)), "n_links": F.coalesce("n_links", F.lit(0)), "n_removed": F.size(drop),
        "classes": F.coalesce("classes", F.array().cast(marks.schema["classes"].dataType)),
        text: F.when(F.size(drop) > 0, rest).otherwise(F.col(text)),
    }).drop("__row", "__drop")
