"""The corpus operations on small made-up tables, against brute-force versions."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import curriculum as cur
from riskframe.llm import lines as lines_module
from riskframe.llm import repeats
from riskframe.llm.bwt import repeated_starts
from riskframe.llm.encoding import WordEncoder, read_tokenizer
from riskframe.llm.hilbert import hilbert_shards, with_levels
from riskframe.llm.lines import drop_repeated_lines, similar_lines, within_edits
from riskframe.llm.measures import text_measures
from riskframe.llm.minhash import near_duplicates
from riskframe.llm.packing import best_two_fit, pack, token_pieces
from riskframe.llm.pivots import near_vectors
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.reports import repeated_lines_report
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.weak_supervision import judge_quality
from riskframe.session import materialize

DOCS = "doc_id long, text string, source string, score double"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def table(spark, texts):
    """Documents with these texts; ``score`` clashes with a column that operations add."""
    return spark.createDataFrame([(i, t, None if i == 1 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts."""
    base = prose(1, 300)
    return table(spark, [None, "", " \n\t ", base, base, base + " one more", "ab", "x" * 70_000, prose(2, 15_000), "é " + base, "a\x00b"])


def test_hilbert_shards_are_even_and_gapless(spark, odd):
    rows = hilbert_shards(odd, ["source", "doc_id"], ["doc_id"], shards=4, bits=3).collect()
    assert len(rows) == 11
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert hilbert_shards(odd.limit(0), ["source", "doc_id"], ["doc_id"]).count() == 0


def test_levels_follow_running_row_counts(spark):
    names = ["books", *(f"https://{c}.example" for c in "abcdefg"), None]
    rows = [(names[i % 9], i) for i in range(900)] + [("https://g.example", i) for i in range(800)]
    found, (text, _) = with_levels(spark.createDataFrame(rows, "source string, n int"), ["source", "n"], 4)
    values = sorted(s for s, _ in rows if s)
    cuts = [values[-(-i * len(values) // 16) - 1] for i in range(1, 16)]
    assert {(r.source, r[text]) for r in found.collect()} == {(s, sum(c < s for c in cuts) if s else 0) for s in names}


def test_curve_visits_neighbours(spark):
    from riskframe.llm.hilbert import with_curve_index

    cells = spark.range(512).selectExpr("int(id % 8) a", "int(id div 8 % 8) b", "int(id div 64) c")
    rows = with_curve_index(cells, ["a", "b", "c"], 3, "at").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(p[:3], q[:3])) == 1 for p, q in zip(rows, rows[1:]))


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"s{min(i % 6, 3)}" if i % 50 else None, i % 40) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = cur.curriculum(docs, "source", "size", ["doc_id"]).collect()
    assert sum({r.source: r.target for r in out}.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert own[0].target <= 2 * own[0].source_size + 1e-6
    assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in out)
    assert cur.curriculum(docs.limit(0), "source", "size", ["doc_id"]).count() == 0


def test_measures_match_plain_counts(spark, odd):
    extra = table(spark, ["a b c a b c a b", "x\ny\nx\n\n\nx", "a a a a", "p q r s p q r", "one # two | <b>"])
    for r in text_measures(odd.union(extra).select(F.col("text").alias("t"), "text"), "text").collect():
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", r.t or "") if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [s for s in (r.t or "").split("\n") if s.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in r.t or ""))


def test_rules_agree_on_junk(spark):
    junk = ["".join(f"{w}%%% " for w in prose(i, 80).split()) for i in range(10)]
    docs = table(spark, [prose(100 + i, 80) + "." for i in range(60)] + junk)
    rows = judge_quality(text_measures(docs, "text")).collect()
    assert all((r.p_good >= 0.5) == (r.doc_id < 60) for r in rows)


def test_toxicity_is_learned_from_document_labels(spark):
    texts = [prose(i, 60).replace(" ", ". ", 5) + (". you zonk" if i % 4 == 0 else "") for i in range(400)]  # "zonk" is a made-up insult
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = score_toxicity(docs, "text", fit_toxicity(docs, labels, "doc_id", "text", "toxic")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 400)
    assert all(r.score < 0.5 for r in rows if r.doc_id >= 400)
    bad = next(r for r in rows if r.doc_id == 4)
    assert [texts[4][s.start : s.end].strip() for s in bad.toxic_spans] == ["you zonk"]


def test_long_clean_texts_are_not_toxic(spark):
    # "zonk" is a made-up insult; every tenth toxic document has no telling word.
    texts = [prose(i, 60) + (". you zonk" if i % 4 == 0 and i % 40 else "") for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    clean = "The sun is out. " * 100_000
    rows = {r.doc_id: r for r in score_toxicity(table(spark, [clean, "The sun is out.", clean + "You zonk."]), "text", weights).collect()}
    assert rows[0].score == rows[1].score < 0.5 and not rows[0].toxic_spans
    assert rows[2].score >= 0.5 and len(rows[2].toxic_spans) == 1


def test_tokens_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    ids = {k: whole.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    for r in count_tokens(odd, "text").collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(ids[r.doc_id]))
    pieces = pack(token_pieces(odd.select("doc_id", "text"), "text")).collect()
    for r in pieces:
        part = np.array([*ids[r.doc_id], 1][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and len(part) == r.length
    for s in {r.sequence_id for r in pieces}:
        at = 0
        for r in sorted((r for r in pieces if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_long_texts_are_not_cut_inside_a_character(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    letters = {"cyrillic": "абвгдежзик", "chinese": "天地玄黄宇宙洪荒日月"}
    texts = [shift + blank.join("".join(rng.choice(some) for _ in range(5)) for _ in range(15_000))
             for some in letters.values() for blank in (" ", "") for shift in ("", "a", "ab")]
    for r in count_tokens(table(spark, texts), "text").collect():
        assert r.n_tokens == len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)


def test_chunks_join_where_tokens_agree():
    encoder, rng = WordEncoder(read_tokenizer()), random.Random(5)
    pools = ["abc", "天地玄黄宇宙", "'srem ", "!?'s-", "e\u0301a\u0323\u0302 ", "\u1100\u1161\u11a8", "01 a'b", "  \n", "👍🏽 "]
    for n in range(400):
        parts = [*rng.sample(pools, 2), "<|endoftext|>", "don't"]
        text = "".join(rng.choice(parts if n % 2 else parts[0]) for _ in range(rng.randint(100, 300)))
        found = encoder.long_text(np.frombuffer(text.encode(), np.uint8), chunk=rng.choice([20, 64]), overlap=rng.choice([4, 16]))
        assert found.tolist() == encoder._library.encode(text, add_special_tokens=False).ids


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(5).integers(1, 101, 2000)
    where, _ = best_two_fit(lengths, 100)
    assert np.bincount(where, lengths).max() <= 100
    assert where.max() + 1 <= np.ceil(lengths.sum() / 100) * 1.01 + 1


def test_repeats_by_transform_and_in_documents(spark, odd):
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(40, 300)).astype(np.uint8)
        ring = bytes(text) * 2
        strings = [ring[i : i + 12] for i in range(len(text))]
        count = Counter(strings)
        assert repeated_starts(text, 12).tolist() == [count[s] > 1 for s in strings]
    texts = {r.doc_id: (r.text or "").encode() for r in odd.collect()}
    count = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in remove_repeats(odd, "text").collect():
        text = texts[r.doc_id]
        keep = bytearray(b"\1" * len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                keep[i : i + 200] = bytes(200)
        assert bytes(r.text) == bytes(c for c, k in zip(text, keep) if k)


def test_a_passage_with_many_surroundings_fills_no_task(spark, monkeypatch):
    def small_only(text, length):
        assert len(text) < 60_000
        return repeated_starts(text, length)

    monkeypatch.setattr(repeats, "BATCH", 20_000)
    monkeypatch.setattr(repeats, "repeated_starts", lambda text, length, check=small_only: check(text, length))
    passage = prose(0, 60)[:230]
    texts = [f"{prose(2 * i + 1, 60)} {passage} {prose(2 * i + 2, 60)}" for i in range(400)]
    texts += [texts[0][100:], prose(9_001, 100), prose(9_001, 100)[7:]]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r in remove_repeats(table(spark, texts), "text").collect():
        text, keep = texts[r.doc_id], [True] * len(texts[r.doc_id])
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                keep[i : i + 200] = [False] * 200
        assert r.text.decode() == "".join(c for c, k in zip(text, keep) if k)


def test_crowded_surroundings_are_split_into_few_parts(spark, monkeypatch):
    rows = Counter()

    def counted(df, name="stage", **options):
        out = materialize(df, name, **options)
        rows[name] += out.count()
        return out

    monkeypatch.setattr(repeats, "BATCH", 20_000)
    monkeypatch.setattr(repeats, "materialize", counted)
    # Made-up near copies: one character of a text replaced, each time at another place.
    base = prose(0, 110)
    texts = [base[: 3 * i] + "#" + base[3 * i + 1 :] for i in range(len(base) // 3)] + [base[50:], base]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r in remove_repeats(table(spark, texts), "text").collect():
        text, keep = texts[r.doc_id], [True] * len(texts[r.doc_id])
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                keep[i : i + 200] = [False] * 200
        assert r.text.decode() == "".join(c for c, k in zip(text, keep) if k)
    assert 0 < rows["halves"] < 8 * rows["surroundings"]  # a part holds up to 151 strings


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(3), [None, "", "a b", "A  b", "b a"]
    for g in range(6):
        base = prose(g, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(120)] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts), "doc_id", "text", 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_lines_within_two_edits_stay_once(spark):
    line = "Licensed to whoever reads this line, version 2.0"
    texts = [f"{prose(1, 20)}\n{line}", f"{line[:-3]}3.1\n{prose(2, 20)}", line.replace("whoever", "nobody else"), None, "", "short\nshort"]
    out = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert out[1].text == prose(2, 20) and (out[1].n_links, out[1].n_removed) == (1, 1)
    assert [out[i].text for i in (0, 2, 3, 4, 5)] == [*[texts[i] for i in (0, 2, 3, 4)], "short"]


def test_short_lines_stay_once_if_equal(spark):
    texts = ["All rights reserved.\n\none", "two\n\nAll rights reserved.", "All rights reserved!\n \none", "\n\n"]
    out = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert [out[i].text for i in range(4)] == [texts[0], "two\n", "All rights reserved!\n ", "\n\n"]
    assert [out[i].n_removed for i in range(4)] == [0, 1, 1, 0]


def test_line_classes_tell_which_documents_share_a_line(spark, tmp_dir):
    line = "Licensed to whoever reads this line, version 2.0"
    texts = ["own", f"{prose(1, 20)}\n{line}", f"{line[:-3]}3.1\nshort", f"short\n{line}", None]
    table(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    out = {r.doc_id: [tuple(c) for c in r.classes] for r in repeated_lines_report(spark, tmp_dir).collect()}
    long, short = out[1][0][1], out[2][1][1]
    assert long != short
    assert out == {0: [], 1: [(1, long, 1)], 2: [(0, long, 1), (1, short, 2)], 3: [(0, short, 2), (1, long, 1)], 4: []}


def test_lines_of_one_template_are_linked_without_a_row_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(lines_module, "CROWD", 8)
    monkeypatch.setattr(lines_module, "BLOCK_LINES", 25)
    rng = random.Random(5)
    # Made up for the test: forms of one line with one or two edits, and a few lines of their own.
    form = "Report number 0000 of the weather station on the hill"
    made = {form, *(prose(i, 9) for i in range(5)), prose(0, 9) + "x"}
    while len(made) < 90:
        line = list(form)
        for _ in range(rng.choice([1, 1, 1, 2])):
            at = rng.randrange(len(line))
            line[at : at + 1] = rng.choice(["", "7", "é", line[at] + "y"])
        made.add("".join(line))
    made = sorted(made)
    near = [[i != j and within_edits(a.encode(), b.encode(), 2) for j, b in enumerate(made)] for i, a in enumerate(made)]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(made)] * 2, "id long, line string")
    found = similar_lines(frame, 2).collect()
    links = [sum(r.links for r in found if r.id == i) for i in range(len(made))]
    assert links == [sum(row) for row in near] and len(found) < sum(links) / 2
    root = list(range(len(made)))
    for r in found:
        a, b = root[r.id], root[r.like]
        root = [min(a, b) if x in (a, b) else x for x in root]
    want = list(range(len(made)))
    for i, row in enumerate(near):
        for j in np.flatnonzero(row):
            a, b = want[i], want[j]
            want = [min(a, b) if x in (a, b) else x for x in want]
    assert root == want


def test_banded_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(1)
    for _ in range(3000):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7))) for _ in "ab")
        assert all(within_edits(a, b, k) == (distance(a, b) <= k) for k in range(4))


def test_near_vectors_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centers for _ in range(10)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    rows = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>"), "vec_id", "v").collect()
    m = np.array(vectors[:401])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    true = (m @ m.T >= 0.95).sum(axis=1) - 1
    got = np.array([r.n_links for r in sorted(rows, key=lambda r: r.vec_id)])
    assert (got[:401] <= true).all() and got[:401].sum() >= 0.9 * true.sum() and not got[401:].any()


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    for out in (remove_repeats(none, "text"), near_duplicates(none, "doc_id", "text"), drop_repeated_lines(none, "doc_id", "text"),
                count_tokens(none, "text"), judge_quality(text_measures(none, "text"))):
        assert out.count() == 0
