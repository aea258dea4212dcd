"""Benchmark passages in documents, against a search for every window of every item."""

import random
import re

from pyspark.sql import functions as F

from riskframe.llm.reports import contamination_report
from riskframe.llm.winnowing import SPAN, benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def by_search(docs, items):
    """{document: (words, hit words, items)} by looking every item window up in every document."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - SPAN, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + SPAN]), set()).add(item)
    widths = {len(w) for w in windows}
    found = {}
    for doc, text in docs:
        words, hit, held = words_of(text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if (own := windows.get(tuple(words[i : i + width]))) is not None:
                    hit.update(range(i, i + width))
                    held |= own
        found[doc] = len(words), len(hit), sorted(held - {None})
    return found


def found_by(spark, docs, items):
    rows = benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("clash")), "text",
        spark.createDataFrame(items, "item_id string, text string").withColumn("item", F.lit("clash")), "item_id", "text").collect()
    assert len(rows) == len(docs)
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}


def test_hits_match_a_search_for_every_window(spark):
    rng = random.Random(3)
    # Few different words, so that windows overlap, repeat and nearly match; all text is made up.
    text = lambda n, k: " ".join(rng.choice(["Ab", "ab", "c1", "ж", "e-f", "G", "h"][:k]) for _ in range(n))
    items = [(f"i{i}", text(rng.choice([1, 3, 9, 10, 11, 40]), 7)) for i in range(40)]
    items += [("same", items[5][1]), ("same", items[6][1]), ("none", None), ("blank", " .-! "), (None, text(30, 7)), ("one", "solitary")]
    docs = [(i, text(rng.choice([4, 9, 10, 60, 300]), 7)) for i in range(40)]
    docs += [(40 + i, f"{text(30, 7)} zz {(items[i][1] or '').upper()}, zz {text(5, 7)}") for i in range(len(items))]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "Solitary"), (904, "solitary."), (905, "a\x00solitary\x00b")]
    assert found_by(spark, docs, items) == by_search(docs, items)


def test_passages_across_pieces_of_a_very_long_text(spark):
    rng = random.Random(4)
    prose = [str(rng.randrange(10**6)) for _ in range(400_000)]  # more than two pieces
    items = [(str(at), " ".join(prose[at : at + 25])) for at in (0, *range(120_000, 330_000, 977), len(prose) - 25)]
    docs = [(1, " ".join(prose)), (2, "x" * 3_000_000 + " " + items[3][1])]
    assert found_by(spark, docs, items) == by_search(docs, items)


def test_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven"
    assert found_by(spark, [(1, text)], []) == {1: (11, 0, [])}
    assert found_by(spark, [], [("a", text)]) == {}


def test_report_on_stored_tables(spark, odd_dir):
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = by_search(enumerate(r.text for r in docs.select("text").collect()), [(str(r.item_id), r.text) for r in items.collect()])
    got = contamination_report(spark, odd_dir).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected.values())
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"]) for r in got)
