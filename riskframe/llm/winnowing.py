"""Benchmark passages in training documents, found by winnowed fingerprints.

Both sides keep the least hash of five words out of every ten words in a row, so two
texts that share ten words share a fingerprint.  Fingerprints that meet are extended
word by word, and count where ten words or more agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.wordhash import mix
from riskframe.session import materialize

#: Words that two texts must share in a row.
SPAN = 10
#: Words of one fingerprint, and the words that may lie on either side of it within a span.
GRAM = 5
AROUND = SPAN - GRAM
#: Bytes of text worked on at a time.
PIECE = 1 << 20
#: Bits of the filter that spares the join most fingerprints; its size never grows.
FILTER_BITS = 26

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_STEPS = np.random.default_rng(13).integers(0, 2**63, SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPOTS = "__words int, __at long, __width int, __gram long, __before array<long>, __after array<long>"


def _word_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of a text's words, piece by piece; a piece ends between words."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE) if at + PIECE < len(text) else None
        end = gap.start() if gap else len(text)
        found = _WORD.findall(text[at:end].lower())
        yield np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        at = end


def _grams(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row."""
    total = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for i in range(width):
        total += words[i : i + len(total)] * _STEPS[i]
    return mix(total)


def fingerprints(text: bytes, widths: list[int]) -> Iterator[tuple]:
    """Yield (words before this piece, words, (place, width, hash) arrays) of a text, piece by piece.

    Besides the winnowed fingerprints of spans, every run of ``widths`` words has one: texts
    shorter than a span are found by those.  Places count in ``words``, which also hold the
    words around each fingerprint.
    """
    words, first, start = np.zeros(0, np.uint64), 0, 0  # kept words, place of the first, next span to look at
    pieces = _word_hashes(text)
    piece = next(pieces, None)
    while piece is not None:
        following = next(pieces, None)
        words = np.concatenate([words, piece])
        # Until the text ends, spans wait for the words that may follow them.
        end = len(words) - (SPAN if following is None else SPAN + AROUND) + 1
        ready = max(end, start)
        grams = _grams(words, GRAM)
        found = []
        if ready > start:
            choice = np.stack([grams[start + i : ready + i] for i in range(AROUND + 1)]).argmin(axis=0)
            place = np.unique(np.arange(start, ready) + choice)
            found.append((place, np.full(len(place), GRAM), grams[place]))
        for width in widths:
            place = np.arange(start, len(words) - width + 1 if following is None else ready)
            found.append((place, np.full(len(place), -width), _grams(words, width)[place]))
        yield first, words, tuple(map(np.concatenate, zip(*found))) if found else None
        drop = max(ready - AROUND, 0)
        words, first, start, piece = words[drop:], first + drop, ready - drop, following


def _spots(texts: DataFrame, widths: list[int] | None, passes=lambda gram: gram == gram) -> DataFrame:
    """Fingerprints of a table (__row, __text, __rest), each with the words around it.

    One more row for each text has its number of words and ``__rest``.  ``widths`` None: the
    texts are items, and those shorter than a span have one fingerprint over all their words.
    """
    schema = T.StructType([texts.schema["__row"], T.StructField("__rest", texts.schema["__rest"].dataType), *T.StructType.fromDDL(_SPOTS)])
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def batch(rows: pa.Array, rest: pa.Array, columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows, rest, *columns], schema.names)

    def run(batches):
        for given in batches:
            rest, found, totals = given.column("__rest"), [], []

            def flush() -> pa.RecordBatch:
                rows, *columns = map(list, zip(*found))
                found.clear()
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds[1:])]
                return batch(pa.array(rows, pa.int64()), pa.nulls(len(rows), rest.type), [pa.nulls(len(rows), kinds[0]), *arrays])

            for row, text in zip(given.column("__row").to_pylist(), given.column("__text")):
                data, total, own = text.as_py() or b"", 0, widths
                if own is None:
                    count = sum(map(len, _word_hashes(data)))
                    own = [count] if 0 < count < SPAN else []
                for first, words, spots in fingerprints(data, own):
                    total, signed = first + len(words), words.view(np.int64)
                    if spots is None:
                        continue
                    near = passes(spots[2])
                    for p, w, g in zip(*(x[near].tolist() for x in (*spots[:2], spots[2].view(np.int64)))):
                        whole = w < 0  # a short text counts by itself, whatever stands around it
                        found.append((row, first + p, w, g, [] if whole else signed[max(p - AROUND, 0) : p][::-1].tolist(),
                                      [] if whole else signed[p + GRAM : p + SPAN].tolist()))
                        if len(found) >= 10_000:
                            yield flush()
                totals.append(total)
            if found:
                yield flush()
            yield batch(given.column("__row"), rest, [pa.array(totals, kinds[0]), *[pa.nulls(len(totals), k) for k in kinds[1:]]])

    return texts.mapInArrow(run, schema)


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for each fingerprint of the items, by its high bits: a table of fixed size."""
    slot = F.shiftrightunsigned("__gram", 64 - FILTER_BITS)
    words = items.where("__gram is not null").groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(__gram, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.toLocalIterator():  # at most as many rows as the table has words
        table[row["word"]] = row["bits"]
    return table.view(np.uint64)


def benchmark_hits(docs: DataFrame, text: str, items: DataFrame, item: str, item_text: str) -> DataFrame:
    """``docs`` without their text, but with ``n_words``, ``n_hit`` and ``items``.

    Words are runs of digits, letters and non-ASCII characters, without regard to the case of A-Z.
    A word is hit if it lies in ten words in a row that an item holds too, or in the whole of an
    item with fewer words.  ``items`` lists the distinct ``item`` values that have such a passage in the
    document, as text in order.  Null and empty texts have no words; an item without words, or a
    null name, is never listed.  Words are compared by 64-bit hashes.  Repeated rows each get a row.
    Columns already called like a new one are replaced.
    """
    def numbered(df: DataFrame, content: str, rest: list[str]) -> DataFrame:
        kept = F.struct(F.lit(0).alias("__"), *[F.col(f"`{c}`") for c in rest])
        return df.select(F.monotonically_increasing_id().alias("__row"), kept.alias("__rest"), F.encode(content, "UTF-8").alias("__text"))

    rest = [c for c in docs.columns if c not in (text, "n_words", "n_hit", "items")]
    named = items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    wanted = materialize(_spots(numbered(named, "text", ["item"]), None), "item_spots")
    names = wanted.where("__words is not null").select("__row", F.col("__rest.item").alias("__item"))
    wanted = wanted.where("__gram is not null")
    widths = [-r[0] for r in wanted.where("__width < 0").select("__width").distinct().collect()]  # nine at most
    table = docs.sparkSession.sparkContext.broadcast(_filter(wanted))

    def passes(gram: np.ndarray) -> np.ndarray:
        slot = gram >> np.uint64(64 - FILTER_BITS)
        return (table.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    spots = materialize(_spots(numbered(docs, text, rest), widths, passes), "document_spots")

    # Equal surroundings in many items meet a document once; the items follow later.
    place = ["__width", "__gram", "__before", "__after"]
    spot = F.xxhash64(*place)
    places = wanted.select(*place).distinct().select("__width", "__gram", F.col("__before").alias("__b"), F.col("__after").alias("__a"), spot.alias("__spot"))

    def agree(a: str, b: str):
        """How many words agree from the start on."""
        same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
        return F.array_position(F.array_append(same, F.lit(False)), False) - 1

    met = spots.where("__gram is not null").join(places, ["__width", "__gram"]).select(
        "__row", "__spot", "__width", "__at", agree("__before", "__b").alias("left"), agree("__after", "__a").alias("right"))
    hits = materialize(met.where(f"__width < 0 or left + right >= {AROUND}").select(
        "__row", "__spot", (F.col("__at") - F.col("left")).alias("start"),
        (F.col("__at") + F.abs("__width") + F.col("right")).alias("end")), "hits")

    before = F.max("end").over(Window.partitionBy("__row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy("__row", "start").agg(F.max("end").alias("end")).withColumn("seen", F.coalesce(before, F.lit(0)))
    hit = spans.groupBy("__row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit"))
    holders = wanted.select(spot.alias("__spot"), "__row").distinct().join(names, "__row").select("__spot", "__item").distinct()
    listed = hits.select("__row", "__spot").distinct().join(holders, "__spot").groupBy("__row").agg(
        F.array_sort(F.collect_set("__item")).alias("items"))
    counts = spots.where("__words is not null").select("__row", "__rest", F.col("__words").cast("long").alias("n_words"))
    return counts.join(hit, "__row", "left").join(listed, "__row", "left").select(
        *[F.col(f"__rest.`{c}`") for c in rest], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
