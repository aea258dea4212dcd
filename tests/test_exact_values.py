"""Exact values on tiny tables, one case per behaviour where a plain Spark
call would answer differently (NaN, empty groups, null keys, flooring,
zone suffixes, interpolated quantiles, population scale, mode ties, one-hot
levels, skew, constant correlation, histogram and density, box plots, WoE)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import five_payments, payments
from riskframe.functions.time import wall_clock
from riskframe.functions.validation import validate
from riskframe.operators import features as feat
from riskframe.operators import profile as prof
from riskframe.operators import rfm as rfm_ops
from riskframe.operators import split as spl
from riskframe.operators import woe as woe_ops
from riskframe.operators.quantiles import approx_quantiles, exact_quantiles


def one_col(spark, values, name="x", kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


@pytest.mark.parametrize("last, expected", [("2024-01-03 23:00:00", 1), ("2024-01-05 02:00:00", -1)])
def test_recency_floors_whole_days(spark, last, expected):
    df = payments(spark, [{"CustomerId": "C", "Amount": 1.0, "TransactionStartTime": last}])
    r = rfm_ops.rfm(df, snapshot=dt.datetime(2024, 1, 5, 1)).first()
    assert r.recency == expected


def test_zone_suffix_is_ignored(spark):
    df = spark.createDataFrame(
        [("2018-11-15T02:18:49+03:00",), ("2018-11-15T02:18:49Z",), ("2018-11-15 02:18:49.5",),
         ("2023-02-30 01:00:00",), ("N/A",), ("",), (None,), ("15/11/2023 02:18",)], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got[0] == dt.datetime(2018, 11, 15, 2, 18, 49) == got[1]
    assert got[2] == dt.datetime(2018, 11, 15, 2, 18, 49, 500000)
    assert got[3:] == [None] * 5


def test_time_parts_do_not_depend_on_session_zone(spark):
    df = payments(spark, [{"CustomerId": "C", "Amount": 1.0, "TransactionStartTime": "2018-11-15T02:18:49+03:00"}])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert feat.TimeFeatures().transform(df).first().transaction_hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_quartiles_interpolate(spark):
    q = exact_quantiles(one_col(spark, [1.0, 2.0, 4.0, 10.0, None, float("nan")]), ["x"], [0.25, 0.5, 0.75])
    assert q["x"] == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


def test_exact_quantiles_on_many_values(spark):
    vals = [float((i * 7919) % 10007) for i in range(30001)]
    df = one_col(spark, vals).repartition(7)
    s = sorted(vals)
    q = exact_quantiles(df, ["x"], [0.1, 0.5, 0.9])
    for p in (0.1, 0.5, 0.9):
        pos = p * (len(s) - 1)
        lo = math.floor(pos)
        hi = math.ceil(pos)
        assert q["x"][p] == pytest.approx(s[lo] + (pos - lo) * (s[hi] - s[lo]))


def test_approx_quantiles_are_values_within_rank_error(spark):
    vals = [float(i) for i in range(1000)]
    q = approx_quantiles(one_col(spark, vals), ["x"], [0.25, 0.5, 0.75])
    for p, v in q["x"].items():
        assert v in vals and abs(vals.index(v) - p * 999) <= 10


def test_population_scale(spark):
    m = feat.ZScaler(inputCols=["x"]).fit(one_col(spark, [1.0, 2.0, 4.0, 10.0]))
    mean, scale = m.stats()["x"]
    assert mean == 4.25 and scale == pytest.approx(3.491060, abs=1e-6)
    const = feat.ZScaler(inputCols=["x"]).fit(one_col(spark, [5.0, 5.0]))
    assert [r.x for r in const.transform(one_col(spark, [5.0, 5.0])).collect()] == [0.0, 0.0]


def test_mode_ties_go_to_smallest(spark):
    df = one_col(spark, ["b", "a", "b", "a", None, None, None], kind="string")
    m = feat.ModeImputer(inputCols=["x"]).fit(df)
    assert m.fills() == {"x": "a"}
    assert sorted(r.x for r in m.transform(df).collect()) == ["a"] * 5 + ["b"] * 2


def test_one_hot_drops_first_numeric_level_and_ignores_unseen(spark):
    fit = one_col(spark, [2, 10], kind="int")
    m = feat.DropFirstOneHot(inputCols=["x"]).fit(fit)
    assert m.feature_names() == ["x_10"]
    out = m.transform(one_col(spark, [2, 10, 7], kind="int")).orderBy(F.col("x").asc())
    assert [r.x_10 for r in out.collect()] == [0.0, 0.0, 1.0]  # rows 2, 7, 10
    const = feat.DropFirstOneHot(inputCols=["x"]).fit(one_col(spark, [3, 3], kind="int"))
    assert const.feature_names() == []


def test_skewness_adjusted_and_constant(spark):
    r = prof.skewness(one_col(spark, [1.0, 2.0, 4.0, 10.0]), ["x"]).first()
    assert r.skewness == pytest.approx(1.469335, abs=1e-6)
    assert prof.skewness(one_col(spark, [5.0, 5.0, 5.0]), ["x"]).first().skewness == 0.0
    assert prof.skewness(one_col(spark, [5.0, 6.0]), ["x"]).first().skewness is None


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.column_a, r.column_b): r for r in prof.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")].correlation is None and rows[("b", "b")].correlation is None
    assert rows[("a", "a")].correlation == 1.0 and rows[("a", "b")].n_pairs == 3


def test_histogram_edges_and_counts(spark):
    rows = prof.histogram(one_col(spark, [1.0, 2.0, 4.0, 10.0]), ["x"]).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(1.0, 4.0, 2), (4.0, 7.0, 1), (7.0, 10.0, 1)]


def test_density_bandwidth_and_value(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0])
    rows = prof.density_curve(df, ["x"], points=10).orderBy("point").collect()
    # grid of 10 points from 1 to 10: point 2 is x = 3
    assert rows[2].x == pytest.approx(3.0)
    assert rows[2].density == pytest.approx(0.090601, abs=1e-6)


def test_box_statistics(spark):
    r = prof.box_statistics(one_col(spark, [1.0, 2.0, 4.0, 10.0, 100.0]), ["x"]).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outlier_count) == (2.0, 4.0, 10.0, 1.0, 10.0, 1)


def test_woe_values_and_iv(spark):
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 0)] + [("b", 1)] * 3 + [("c", 0)] * 2
    df = spark.createDataFrame(rows, "c string, is_high_risk int")
    t = {r.value: r.woe for r in woe_ops.woe_table(df, ["c"]).collect()}
    assert t["a"] == pytest.approx(0.537143, abs=1e-6)
    assert t["b"] == pytest.approx(-1.157453, abs=1e-6)
    assert t["c"] == pytest.approx(1.299283, abs=1e-6)
    iv = woe_ops.information_value(woe_ops.woe_table(df, ["c"])).first().iv
    assert iv == pytest.approx(0.924221, abs=1e-6)


def test_woe_unseen_level_maps_to_zero(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), (None, 1)], "c string, is_high_risk int")
    m = woe_ops.WoEEncoder(inputCols=["c"]).fit(df)
    new = spark.createDataFrame([("zzz", "k1"), (None, "k2")], "c string, TransactionId string")
    got = {r.TransactionId: r.woe for r in m.long(new).collect()}
    # Null has no good and one bad row: ln((0.5 / 2.5) / (1.5 / 3.5))
    assert got["k1"] == 0.0 and got["k2"] == pytest.approx(-0.762140, abs=1e-6)
    assert {r.TransactionId: r.c for r in m.transform(new).collect()} == got


def z_scores(values):
    mean = sum(values) / len(values)
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    return [(v - mean) / spread for v in values]


def test_feature_matrix_of_five_payments(spark):
    tx = five_payments(spark)
    model = feat.fit_feature_definition(tx)
    wide = {r.TransactionId: r.asDict() for r in feat.feature_table(model, tx).collect()}
    expect = {
        "Amount": z_scores([40, 10, 80, 600, 30]),
        "transaction_hour": z_scores([8, 9, 20, 21, 6]),
        "total_transaction_amount": z_scores([120, 40, 120, 600, 40]),
        "transaction_count": z_scores([2, 2, 2, 1, 2]),
        "ProviderId_P5": [0, 1, 0, 0, 1], "ProductCategory_loans": [0, 0, 0, 1, 0],
        "ChannelId_shop": [0, 1, 0, 0, 0], "PricingStrategy_4": [0, 0, 1, 0, 0],
    }
    for name, values in expect.items():
        assert [wide[str(i + 1)][name] for i in range(5)] == pytest.approx(values, abs=1e-6), name
    assert "CurrencyCode_UGX" not in wide["1"] and "ChannelId_app" not in wide["1"]


def test_mode_of_many_levels(spark):
    df = spark.range(20_000).selectExpr("concat('v', id) AS c", "cast(id % 7 AS int) AS k").unionByName(
        spark.createDataFrame([("v19", 3), (None, 3)], "c string, k int"))
    assert feat.modes(df, ["c", "k"]) == {"c": "v19", "k": "3"}


def test_categories_are_learned_from_one_row_per_combination(spark, monkeypatch):
    kinds = [("P1", 1), ("P1", 1), ("P2", 10), (None, 10), ("P2", 2), ("P1", 1), (None, None), ("P3", 10), ("P3", 10)]
    rows = [dict(ProviderId=p, PricingStrategy=k, CustomerId="ann", TransactionStartTime="2024-03-05 08:00:00", Amount=1.0) for p, k in kinds]
    tx = payments(spark, rows + rows[1:2])
    learned_from = []
    for kind in (feat.ModeImputer, feat.DropFirstOneHot):
        fit = kind._fit
        monkeypatch.setattr(kind, "_fit", lambda self, df, fit=fit: learned_from.append(df.count()) or fit(self, df))
    *_, mode, onehot = feat.fit_feature_definition(tx).stages
    assert learned_from == [6, 6]
    assert (mode.fills()["ProviderId"], mode.fills()["PricingStrategy"]) == ("P1", "1")  # 10 is as frequent, but larger
    assert onehot.feature_names() == ["ProviderId_P2", "ProviderId_P3", "PricingStrategy_2", "PricingStrategy_10"]


def test_encoding_of_many_levels(spark):
    df = spark.range(20_000).selectExpr(
        "cast(id AS string) AS TransactionId", "concat('v', id) AS c", "cast(id % 2 AS int) AS is_high_risk")
    onehot = feat.DropFirstOneHot(inputCols=["c"]).fit(df).set_features(df)
    assert onehot.count() == 19_999 and onehot.where("feature = concat('c_v', TransactionId)").count() == 19_999
    woe = woe_ops.WoEEncoder(inputCols=["c"]).fit(df).long(df)
    assert woe.count() == 20_000
    # Half of the levels are good, with 1.5 to 0.5 smoothed rows each.
    assert woe.where("abs(woe) between 1.0986 and 1.0987").count() == 20_000


def test_levels_that_differ_in_case_are_features_of_their_own(spark, tmp_dir):
    from pyspark.ml import PipelineModel

    kinds = {"1": "A", "2": "Foo", "3": "foo", "4": "foo", "5": "A"}
    tx = five_payments(spark).withColumn("ProductCategory", F.element_at(
        F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), F.col("TransactionId")))
    model, scaled = feat.fit_and_transform(tx)
    model.write().overwrite().save(f"{tmp_dir}/definition")
    again = PipelineModel.load(f"{tmp_dir}/definition")
    for rows in (feat.long_features(model, scaled), feat.long_features(again, feat.impute_and_scale(again, tx))):
        got = {(r.TransactionId, r.feature): r.value for r in rows.collect() if r.feature.startswith("ProductCategory")}
        assert got == {(i, f"ProductCategory_{v}"): float(k == v) for i, k in kinds.items() for v in ("Foo", "foo")}


def test_bodies_and_times_must_match_as_a_whole(spark):
    good = '{"a": 1}'
    bodies = [good, good + " xyz", good + good, good + "," + good, f"[{good}]", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.valid for r in validate(df, [("a", "double")], keep=["i"]).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}
    times = spark.createDataFrame([("2024-01-02 02:18:59",), ("2024-01-02 02:18:60",), ("2024-01-02 02:18:59\n",)], "t string")
    assert [r[0] is None for r in times.select(wall_clock("t")).collect()] == [False, True, True]


def test_split_keeps_rows_of_a_key_with_two_labels(spark):
    rows = [(f"t{i // 2}", i % 2) for i in range(20)]
    df = spark.createDataFrame(rows + [("t0", 0)], "TransactionId string, is_high_risk int")
    placed, _ = spl.positions(df, "is_high_risk", "TransactionId")
    assert placed.count() == 21
    assert placed.select("is_high_risk", "_pos").distinct().count() == 21


def test_exact_quantiles_over_many_partitions(spark):
    n = 20001
    columns = {
        "spread": [float((i * 7919) % 10007) / 7 for i in range(n)],
        "skewed": [0.0 if i % 10 else float(i) for i in range(n)],
        "constant": [3.5] * n,
        "missing": [None if i % 3 else float("nan") for i in range(n)],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 0.95, 1.0]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = exact_quantiles(df, list(columns), probs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    for p in probs:
        for c in ("spread", "skewed", "constant"):
            s, pos = sorted(columns[c]), p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            assert got[c][p] == pytest.approx(s[lo] + (pos - lo) * (s[hi] - s[lo]))
        assert got["missing"][p] is None


def test_pipeline_form_matches_and_reloads(spark, tmp_dir):
    from pyspark.ml import PipelineModel

    tx = five_payments(spark)
    staged = feat.fit_feature_definition(tx)
    piped = feat.feature_pipeline().fit(tx)
    piped.write().overwrite().save(f"{tmp_dir}/pipeline")
    again = PipelineModel.load(f"{tmp_dir}/pipeline")
    a = sorted(feat.feature_table(staged, tx).collect())
    b = sorted(feat.feature_table(again, tx).collect())
    assert feat.feature_names(staged) == feat.feature_names(again)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        assert [v for v in x[1:]] == pytest.approx([v for v in y[1:]], abs=1e-9)


def test_given_snapshot_does_not_depend_on_session_zone(spark):
    df = payments(spark, [{"CustomerId": "C", "Amount": 1.0, "TransactionStartTime": "2024-01-14 12:00:00"}])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rfm_ops.rfm(df, snapshot=dt.datetime(2024, 1, 15)).first().recency == 0
            early = rfm_ops.rfm(df, snapshot=dt.datetime(2024, 1, 14, 12, 30), before_snapshot_only=True)
            assert early.count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_values_are_counted_one_column_at_a_time(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "x string, y int")
    counts = prof.category_counts(rows, ["x", "y"])
    assert sorted(map(tuple, counts.collect())) == [("x", "a", 2), ("y", "1", 1), ("y", "2", 1)]
    assert "Generate" not in counts._jdf.queryExecution().toString()  # no task holds the values of all columns
