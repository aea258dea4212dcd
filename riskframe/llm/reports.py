"""The corpus operations over the tables of a data folder, as (spark, data_dir) jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.curriculum import curriculum
from riskframe.llm.hilbert import hilbert_shards
from riskframe.llm.lines import drop_repeated_lines
from riskframe.llm.measures import count_words, text_measures
from riskframe.llm.minhash import near_duplicates
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.pivots import near_vectors
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.weak_supervision import judge_quality
from riskframe.llm.whitening import Whitening, all_finite, whiten
from riskframe.llm.winnowing import benchmark_hits
from riskframe.operators.ordering import stored_row
from riskframe.session import materialize
from riskframe.sources.tables import load


def hilbert_shards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document: 16 shards cut from a Hilbert curve over source,
    language and doc_id, with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(load(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "sizes")
    return hilbert_shards(docs, ["source", "lang", "doc_id"], ["doc_id", "text_crc32"]).select(
        "doc_id", (F.col("bytes") + 1).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def curriculum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, sorted by when it first does."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "source", count_words(F.col("text")).cast("long").alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("crc"))
    return curriculum(docs, "source", "size", ["doc_id", "crc"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last())


def quality_votes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, votes and the quality verdict of every document.

    Texts under 50 words, or with more than half of the words in repeated
    three-word windows, fail at once; the others stay if they are more likely good.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = text_measures(load(spark, data_dir, "documents").select("doc_id", "text"), "text")
    judged = judge_quality(measured, ~failed)
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
        *[c for c in judged.columns if c.startswith("vote_")])


def _held_out(key: str) -> Column:
    """A fifth of the documents, whose labels no fit sees."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document labels that models may learn from."""
    return load(spark, data_dir, "labels").where(~_held_out("doc_id"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_toxicity(docs, training_labels(spark, data_dir), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", weights).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in sequences of 4096 tokens."""
    return pack(token_pieces(load(spark, data_dir, "documents").select("doc_id", "text"), "text"))


def token_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(load(spark, data_dir, "documents").select("doc_id", "text"), "text")


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their five-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text", 85)


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many repeat a line kept elsewhere, and which
    documents share them: equal class ids stand for lines that count as one."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", "text", row=stored_row()).select(
        "doc_id", "n_lines", "n_links", "n_removed", F.octet_length("text").alias("bytes_left"), "classes")


def near_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way (cosine of 0.95 or more)."""
    return near_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding")


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"), "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 directions of largest variance, one row for each of them.

    Entries are taken as whole 64ths, shifted to be positive, so that sums and each vector's
    squared distance to the mean are exact (null where it exceeds a long).
    """
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = load(spark, data_dir, "embeddings").where(all_finite(F.col("embedding"))).select("vec_id", whole.alias("x"))
    rows, fit = whiten(vectors, "x", ["vec_id"])
    if fit is None:
        fit = Whitening(0, [], np.zeros(0), 0.0, np.zeros((0, 0)), 0.0)
    apart = F.zip_with("x", F.lit(fit.sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.n), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(v) / fit.total for v in fit.variances]).cast("array<double>")
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and which items those are."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, "text", load(spark, data_dir, "benchmark"), "item_id", "text").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")
