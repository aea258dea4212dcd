"""Models, metrics, splits and joins against brute-force versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators import models as mdl
from riskframe.operators import split as spl
from riskframe.operators.joins import lookup_join


def newton_logistic(X, y, C, iters=100):
    """Exact minimiser of 0.5*||w||^2 + C*sum(log-loss), intercept unpenalised."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        g = reg @ w + C * A.T @ (p - y)
        H = reg + C * (A.T * (p * (1 - p))) @ A
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


@pytest.mark.parametrize("C", [0.01, 1.0, 100.0])
def test_logistic_matches_newton(spark, C):
    rng = np.random.default_rng(3)
    n = 400
    x1 = rng.normal(5, 2, n)
    x2 = rng.exponential(3, n)
    const = np.full(n, 256.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * (x1 - 5) - 0.5 * x2 + 1)))).astype(int)
    rows = [(f"t{i}", float(const[i]), float(x1[i]), float(x2[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "TransactionId string, k double, a double, b double, is_high_risk int")
    model = mdl.LogisticC(inputCols=["k", "a", "b"], C=C).fit(df)
    terms = {t: (w, m, s) for t, w, m, s in mdl.logistic_terms(model)}
    X = np.column_stack([x1, x2])
    Z = (X - X.mean(axis=0)) / X.std(axis=0)
    w = newton_logistic(Z, y, C)
    assert terms["k"][0] == 0.0 and terms["k"][2] == 1.0
    for got, want in zip([terms["a"][0], terms["b"][0], terms["intercept"][0]], w):
        assert abs(got - want) <= max(1e-6, 1e-4 * abs(want))


def test_model_reload_scores_the_same(spark, tmp_dir):
    from pyspark.ml import PipelineModel

    rows = [(f"t{i}", float(i % 7), float(i % 3), int(i % 7 > 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "TransactionId string, a double, b double, is_high_risk int")
    model = mdl.LogisticC(inputCols=["a", "b"]).fit(df)
    model.write().overwrite().save(f"{tmp_dir}/m")
    again = PipelineModel.load(f"{tmp_dir}/m")
    one = mdl.with_probabilities(model, df).select("TransactionId", "class_1_prob").collect()
    two = mdl.with_probabilities(again, df).select("TransactionId", "class_1_prob").collect()
    assert sorted(one) == sorted(two)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_forest_of_one_file_is_work_for_all_cores(spark, monkeypatch):
    seen = []
    fit = mdl.RandomForestClassifier.fit

    def watched(est, data):
        seen.append((data.rdd.getNumPartitions(), est.getCacheNodeIds()))
        return fit(est, data)

    monkeypatch.setattr(mdl.RandomForestClassifier, "fit", watched)
    rows = spark.range(0, 40, 1, 1).selectExpr("double(id) a", "int(id > 20) is_high_risk")
    mdl.forest_estimator(["a"], n_estimators=2, max_depth=2).fit(rows)
    assert seen == [(spark.sparkContext.defaultParallelism, True)]


def test_split_exact_counts_and_brute_force_order(spark):
    rows = [(f"T{i}", float(i), i % 4 == 0) for i in range(997)]
    rows += [("T5", 5.0, False)] * 3  # re-sent copies of one row
    df = spark.createDataFrame([(k, v, int(f)) for k, v, f in rows], "TransactionId string, v double, is_high_risk int")
    out = spl.stratified_split(df.repartition(5)).collect()
    assert len(out) == len(rows)
    import hashlib

    for cls in (0, 1):
        members = sorted((hashlib.md5(f"42:{r[0]}".encode()).hexdigest(), r[0]) for r in rows if int(r[2]) == cls)
        quota = math.floor(0.2 * len(members) + 0.5)
        want_test = sorted(k for _, k in members[:quota])
        got_test = sorted(r.TransactionId for r in out if r.is_high_risk == cls and r.split == "test")
        assert got_test == want_test
        folds = [r.fold for r in out if r.is_high_risk == cls and r.split == "train"]
        counts = [folds.count(f) for f in range(3)]
        assert max(counts) - min(counts) <= 1


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("TransactionId"),
                                  (F.col("id") % 9 == 0).cast("int").alias("is_high_risk"))
    a = spl.stratified_split(df.repartition(1)).select("TransactionId", "split", "fold").collect()
    b = spl.stratified_split(df.repartition(13)).select("TransactionId", "split", "fold").collect()
    assert sorted(a) == sorted(b)


def test_group_split_keeps_customers_together(spark):
    rows = [(f"T{i}", f"C{i % 37}", int(i % 37 < 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, is_high_risk int")
    out = spl.stratified_group_split(df).collect()
    sides = {}
    for r in out:
        sides.setdefault(r.CustomerId, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    assert len(out) == 500


def test_lookup_join_splits_hot_keys_and_keeps_rows(spark):
    big = spark.createDataFrame(
        [(f"t{i}", "HOT" if i % 3 else f"c{i % 10}") for i in range(3000)] + [("tn", None)],
        "TransactionId string, k string")
    small = spark.createDataFrame([("HOT", 1.0)] + [(f"c{i}", float(i)) for i in range(10)], "k string, v double")
    rows = big.filter(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("_rows"))
    got = lookup_join(big, small, "k", key_rows=rows, spread_by=["TransactionId"], rows_per_split=100)
    want = big.join(small, "k", "left").select("TransactionId", "k", "v")
    assert sorted(got.collect()) == sorted(want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_lookup_join_deals_a_million_rows_of_one_key_to_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        big = spark.range(1_000_000).select(F.col("id").alias("TransactionId"), F.concat(F.lit("HOT"), F.col("id") * 0).alias("k"))
        small = spark.createDataFrame([("HOT0", 1.0, 1_000_000)], "k string, v double, _rows long")
        got = lookup_join(big, small.drop("_rows"), "k", key_rows=small.drop("v"), spread_by=["TransactionId"])
        tasks = [r["count"] for r in got.where("v = 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 1_000_000 and max(tasks) < 700_000


def test_train_logistic_job_is_the_exact_minimiser(spark, small_dir):
    from riskframe.plans import training as tr
    from riskframe.sources.tables import load

    split = spl.stratified_split(spl.training_frame(load(spark, small_dir, "labeled_transactions")))
    train = split.filter("split = 'train'").toPandas()
    feats = spl.FEATURES
    X = train[feats].to_numpy(dtype=float)
    mean, std = X.mean(axis=0), X.std(axis=0)
    std[std == 0] = 1.0
    w = newton_logistic((X - mean) / std, train["is_high_risk"].to_numpy(dtype=float), 1.0)
    got = {r.term: r for r in tr.train_logistic_job(spark, small_dir).collect()}
    for i, f in enumerate(feats):
        assert got[f].mean == pytest.approx(mean[i]) and got[f].scale == pytest.approx(std[i])
        assert abs(got[f].coefficient - w[i]) <= max(1e-6, 1e-4 * abs(w[i]))
    assert abs(got["intercept"].coefficient - w[-1]) <= max(1e-6, 1e-4 * abs(w[-1]))
    scored = tr.score_batch_report(spark, small_dir).toPandas()
    test = split.filter("split = 'test'").toPandas().set_index("TransactionId")
    z = ((test[feats].to_numpy(dtype=float) - mean) / std) @ w[:-1] + w[-1]
    expect = dict(zip(test.index, 1 / (1 + np.exp(-z))))
    for tid, p in zip(scored["TransactionId"], scored["class_1_prob"]):
        assert p == pytest.approx(expect[tid], abs=1e-6)


def test_tune_logistic_matches_numpy_cross_validation(spark, small_dir):
    from riskframe.plans import training as tr
    from riskframe.sources.tables import load

    split = spl.stratified_split(spl.training_frame(load(spark, small_dir, "labeled_transactions")))
    train = split.filter("split = 'train'").toPandas()
    feats = spl.FEATURES
    got = {round(r.c, 12): r for r in tr.tune_logistic_job(spark, small_dir).collect()}
    best = None
    for c in mdl.LOGISTIC_C_GRID:
        aucs = []
        for f in range(3):
            fit, held = train[train.fold != f], train[train.fold == f]
            X = fit[feats].to_numpy(dtype=float)
            mean, std = X.mean(axis=0), X.std(axis=0)
            std[std == 0] = 1.0
            w = newton_logistic((X - mean) / std, fit["is_high_risk"].to_numpy(dtype=float), c)
            z = ((held[feats].to_numpy(dtype=float) - mean) / std) @ w[:-1] + w[-1]
            aucs.append(brute_auc(list(held["is_high_risk"]), list(z)))
        mean_auc = sum(aucs) / 3
        row = got[round(c, 12)]
        assert row.mean_auc == pytest.approx(mean_auc, abs=1e-6), c
        best = (mean_auc, c) if best is None or mean_auc > best[0] + 1e-12 else best
    assert sum(r.is_best for r in got.values()) == 1
    assert got[round(best[1], 12)].is_best


def test_holdout_metric_jobs_match_their_definitions(spark, small_dir):
    from riskframe.plans import training as tr

    scored = tr.score_batch_report(spark, small_dir).toPandas()
    y, p = scored["is_high_risk"].to_numpy(), scored["predicted_class"].to_numpy()
    tp, fp = int(((y == 1) & (p == 1)).sum()), int(((y == 0) & (p == 1)).sum())
    tn, fn = int(((y == 0) & (p == 0)).sum()), int(((y == 1) & (p == 0)).sum())
    m = tr.classification_metrics_report(spark, small_dir).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (tp, fp, tn, fn)
    assert m.accuracy == pytest.approx((tp + tn) / len(y))
    assert m.precision == (tp / (tp + fp) if tp + fp else 0.0)
    assert m.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
    auc = tr.roc_auc_report(spark, small_dir).first()
    assert (auc.positives, auc.negatives) == (int((y == 1).sum()), int((y == 0).sum()))
    assert auc.roc_auc == pytest.approx(brute_auc(list(y), list(scored["class_1_prob"])), abs=1e-9)


def test_group_split_folds_keep_customers_whole(spark):
    rows = [(f"T{i}", f"C{i % 53}", int(i % 53 < 9), float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, is_high_risk int, a double")
    out = spl.stratified_group_split(df).collect()
    folds = {}
    for r in out:
        if r.split == "train":
            folds.setdefault(r.CustomerId, set()).add(r.fold)
        else:
            assert r.fold is None
    assert folds and all(len(f) == 1 for f in folds.values())
    assert {f for s in folds.values() for f in s} <= {0, 1, 2}


def test_train_models_records_runs_and_reloadable_models(spark, small_dir, tmp_dir):
    from pyspark.ml import PipelineModel

    from riskframe.operators import scoring as sc
    from riskframe.plans import training as tr
    from riskframe.sources.tables import load

    split = tr.split_frame(load(spark, small_dir, "labeled_transactions"), group_col="CustomerId")
    grid = {"n_estimators": [5], "max_depth": [3], "min_samples_split": [2]}
    runs = tr.train_models(split, tmp_dir, forest_grid=grid)
    again = spark.read.parquet(f"{tmp_dir}/runs")
    assert again.count() == 2 and {r.run_name for r in again.collect()} == {"logistic_regression", "random_forest"}
    newest = sc.require_latest_run(again, "1")
    model = PipelineModel.load(newest.model_uri)
    test = split.filter("split = 'test'")
    assert mdl.with_probabilities(model, test).count() == test.count()
    assert all(0.0 <= r.roc_auc <= 1.0 for r in runs.collect())
    with pytest.raises(RuntimeError, match="experiment 9"):
        sc.require_latest_run(again, "9")


def test_fits_of_all_folds_run_side_by_side(spark):
    from itertools import count
    from threading import Barrier

    calls, all_here = count(), Barrier(6)

    class Meeting(mdl.LogisticC):
        def _fit(self, df):
            if next(calls) < 6:  # two candidates on three folds; the refit comes alone
                all_here.wait(timeout=60)
            return super()._fit(df)

    rows = [(float(i % 10), int(i % 10 + i % 7 > 8), i % 3) for i in range(210)]
    train = spark.createDataFrame(rows, "a double, is_high_risk int, fold int")
    est = Meeting(inputCols=["a"])
    found = mdl.cross_validate(est, mdl.logistic_param_maps(est, [0.1, 1.0]), train)
    assert len(found.avgMetrics) == 2 and all(0.5 < auc <= 1.0 for auc in found.avgMetrics)
    with pytest.raises(ValueError, match="folds"):
        mdl.cross_validate(est, mdl.logistic_param_maps(est, [1.0]), train.where("fold != 1"))


def test_families_are_tuned_at_once_and_the_forest_is_the_newest_run(spark, tmp_dir, monkeypatch):
    from threading import Barrier

    from riskframe.plans import training as tr

    both, tune = Barrier(2), tr.tune_family
    monkeypatch.setattr(tr, "tune_family", lambda *args, **options: both.wait(timeout=60) >= 0 and tune(*args, **options))
    rows = [(float(i % 10), int(i % 10 + i % 7 > 8), "test" if i % 5 == 0 else "train", i % 3) for i in range(210)]
    split = spark.createDataFrame(rows, "a double, is_high_risk int, split string, fold int")
    grid = {"n_estimators": [3], "max_depth": [2], "min_samples_split": [2]}
    tr.train_models(split, tmp_dir, forest_grid=grid, features=["a"])
    runs = spark.read.parquet(f"{tmp_dir}/runs").orderBy("start_time").collect()
    assert [r.run_name for r in runs] == ["logistic_regression", "random_forest"]
