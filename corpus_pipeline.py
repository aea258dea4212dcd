"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, lines that repeat across documents are kept once, one document of
each group of near copies stays, the sources are mixed to their weights, and what the
mix takes is packed into sequences.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.curriculum import curriculum, training_order
from riskframe.llm.lines import drop_repeated_lines
from riskframe.llm.measures import count_words
from riskframe.llm.minhash import near_duplicates
from riskframe.llm.packing import pack, token_pieces
from riskframe.llm.reports import training_labels
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.operators.ordering import stored_row
from riskframe.session import materialize
from riskframe.sources.tables import load


def _row() -> Column:
    """A key for every document: doc_id and text decide which comes first, and the place in
    the stored table only parts equal documents."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"), stored_row().alias("stored"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    weights = fit_toxicity(docs, training_labels(spark, data_dir), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", weights, keep_text=True).where("score < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeated lines go, and documents of which nothing is left."""
    left = drop_repeated_lines(docs, "doc_id", "text", row=_row())
    return left.where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != "")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group that shares 80% or more of its shingles."""
    keyed = docs.withColumn("__row", _row())
    kept = near_duplicates(keyed.select("__row", "text"), "__row", "text", 80).where("kept").select("__row")
    return keyed.join(kept, "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as training reads them: in order, some not at all, some twice."""
    keyed = docs.withColumn("__row", _row())
    sizes = keyed.select("__row", "source", count_words(F.col("text")).cast("long").alias("size"),
                         F.col("__row.doc_id").alias("doc_id"), F.col("__row.text").alias("text"))
    taken = curriculum(sizes, "source", "size", ["doc_id", "text"]).select("__row", "positions").where(F.size("positions") > 0)
    return training_order(keyed.join(taken, "__row"), "__position").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return pack(token_pieces(docs.select("doc_id", "text"), "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
