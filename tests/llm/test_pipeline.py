"""All stages in turn: what each removes, and that storage doesn't change the result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


INSULTED = 2 * 10**6


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """The same tables stored in different files, with some documents more."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.where("doc_id < 5").withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.lit(None).cast("string")})
    # Insults made up for the test: without them the small table has too few toxic documents to learn from.
    toxic = docs.where("doc_id between 20 and 79 and text is not null").withColumns({
        "doc_id": F.col("doc_id") + INSULTED, "text": F.concat("text", F.lit(". You zorgle number "), "doc_id", F.lit(", go away."))})
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels = labels.unionByName(toxic.select("doc_id", F.lit(0).alias("quality"), F.lit(1).alias("toxic")))
    docs = docs.union(odd).union(toxic).union(docs.where("doc_id between 10 and 14"))  # null texts, and repeated rows
    folders = []
    for files in (1, 5):
        folder = str(tmp_path_factory.mktemp(f"files{files}"))
        (docs.coalesce(1) if files == 1 else docs.repartition(files, "text")).write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        folders.append(folder)
    return folders


def test_storage_does_not_change_the_result(spark, stored):
    packed = [Counter((r.doc_id, r.piece, r.length, r.ids_crc32) for r in corpus_pipeline.run(spark, folder).collect()) for folder in stored]
    assert packed[0] == packed[1] and sum(packed[0].values()) > 100


def test_each_stage_keeps_what_it_should(spark, stored, tmp_dir):
    docs = spark.read.parquet(f"{stored[1]}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, stored[1]).write.parquet(f"{tmp_dir}/{name}")
        seen[name] = docs = spark.read.parquet(f"{tmp_dir}/{name}")
        assert docs.columns == columns
    left = seen["toxicity"]
    assert left.where(F.col("doc_id") > INSULTED).count() <= 3 and left.where(F.col("doc_id") < INSULTED).count() > 190
    lines = seen["line dedup"].select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    assert lines.count() == lines.distinct().count()
    copies = seen["near duplicates"]
    assert copies.where("text is not null").count() == copies.where("text is not null").select("text").distinct().count()
    assert 0 < copies.count() < seen["toxicity"].count() and 10**6 in {r.doc_id for r in copies.collect()}
    assert seen["source mix"].groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] == 2
