"""Streams equal their batch twins, whatever the batching, and resume from
their checkpoints without losing or repeating rows."""

import datetime as dt
import glob
import os
import shutil
import threading
import time

from pyspark.ml import PipelineModel

from compare import mismatches
from riskframe.operators import rfm as rfm_ops
from riskframe.operators import scoring as sc
from riskframe.plans import streams
from riskframe.session import materialize
from riskframe.sources.schemas import RAW_TRANSACTIONS, REQUESTS
from riskframe.sources.tables import load, read_stream
from riskframe.streaming import aggregates as agg_stream
from riskframe.streaming import requests as req_stream


def split_into_files(df, folder, n):
    staging = f"{folder}_staging"
    df.repartition(n).write.mode("overwrite").parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_rfm_stream_equals_batch(spark, small_dir, tmp_dir):
    tx = load(spark, small_dir, "payments")
    files = split_into_files(tx, f"{tmp_dir}/src", 3)
    deliver(files, f"{tmp_dir}/incoming")
    snap = dt.datetime(2024, 2, 1)
    stream = read_stream(spark, f"{tmp_dir}/incoming", RAW_TRANSACTIONS, max_files_per_trigger=1)
    got = agg_stream.rfm_stream(stream, snap, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    want = rfm_ops.rfm(tx, snapshot=snap).select("CustomerId", "recency", "frequency", "monetary").toPandas()
    assert not mismatches(got.select(*want.columns), want)
    # The table after each batch holds every customer seen so far.
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp_dir}/out").groupBy("batch").count().orderBy("batch").collect()]
    assert len(sizes) == 3 and sizes == sorted(sizes) and sizes[-1] == len(want)


def test_score_stream_equals_batch_and_quarantines(spark, small_dir, tmp_dir):
    reqs = load(spark, small_dir, "predict_requests")
    files = split_into_files(reqs, f"{tmp_dir}/src", 3)
    deliver(files[:1], f"{tmp_dir}/incoming")
    train = spark.createDataFrame(
        [(256.0, float(i), float(abs(i)), float(i % 3), float(i % 2), int(i % 5 == 0)) for i in range(-50, 50)],
        "CountryCode double, Amount double, Value double, PricingStrategy double, FraudResult double, is_high_risk int")
    from riskframe.operators.models import LogisticC

    model = LogisticC(inputCols=["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]).fit(train)
    for _ in range(2):
        stream = read_stream(spark, f"{tmp_dir}/incoming", REQUESTS, max_files_per_trigger=1)
        req_stream.score_stream(stream, model, f"{tmp_dir}/res", f"{tmp_dir}/rej", f"{tmp_dir}/ckpt")
        deliver(files[1:], f"{tmp_dir}/incoming")
    got = req_stream.read_json_results(spark, f"{tmp_dir}/res", req_stream.SCORE_SCHEMA)
    want = sc.score_features(model, sc.validate_requests(reqs).filter("valid")).toPandas()
    assert not mismatches(got, want)
    rejected = spark.read.parquet(f"{tmp_dir}/rej").drop("batch")
    assert rejected.count() == sc.quarantine(reqs).count()


def test_quarantine_stream_matches_validation(spark, small_dir, tmp_dir):
    reqs = load(spark, small_dir, "predict_requests")
    deliver(split_into_files(reqs, f"{tmp_dir}/src", 2), f"{tmp_dir}/incoming")
    stream = read_stream(spark, f"{tmp_dir}/incoming", REQUESTS)
    req_stream.quarantine_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    got = spark.read.parquet(f"{tmp_dir}/out").drop("batch")
    want = sc.quarantine(reqs).toPandas()
    assert not mismatches(got.select(*want.columns), want)


def test_job_resumes_in_its_folder_and_keeps_running_until_stopped(spark, small_dir, tmp_dir):
    reqs = load(spark, small_dir, "predict_requests")
    files = split_into_files(reqs, f"{tmp_dir}/src", 4)
    incoming = f"{tmp_dir}/data/predict_requests.parquet"
    os.makedirs(incoming)
    shutil.copy(f"{small_dir}/labeled_transactions.parquet", f"{tmp_dir}/data")
    deliver(files[:1], incoming)
    job = lambda **kw: streams.score_stream_job(spark, f"{tmp_dir}/data", folder=f"{tmp_dir}/job", **kw)
    job()
    deliver(files[1:2], incoming)

    running = threading.Thread(target=job, kwargs={"every": "1 second"})
    running.start()
    folders = lambda: len(glob.glob(f"{tmp_dir}/job/results/batch=*/_SUCCESS"))
    for arrived, batches in ((files[2:3], 2), ([], 3)):
        until = time.monotonic() + 60
        while folders() < batches and time.monotonic() < until:
            time.sleep(0.2)
        deliver(arrived, incoming)
    for query in spark.streams.active:
        query.stop()
    running.join()

    deliver(files[3:], incoming)
    got = job()
    model = PipelineModel.load(f"{tmp_dir}/job/model")
    want = sc.score_features(model, sc.validate_requests(reqs).filter("valid")).toPandas()
    assert not mismatches(got, want) and folders() >= 4


def test_merge_batches_hold_only_what_the_store_reads(spark, tmp_dir, monkeypatch):
    spark.createDataFrame([("c", 2.0, "2024-01-05T10:00:00Z", "p")], "CustomerId string, Amount double, TransactionStartTime string, ProductId string").write.parquet(f"{tmp_dir}/payments.parquet")
    written = []
    monkeypatch.setattr(streams, "materialize", lambda df, *a, **kw: written.append(df.columns) or materialize(df, *a, **kw))
    assert streams.customer_aggregates_merge_job(spark, tmp_dir).first()["total_transaction_amount"] == 2.0
    assert written == [["CustomerId", "Amount", "TransactionStartTime", "_batch"]]
