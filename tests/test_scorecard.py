"""The scorecard against a NumPy solution, and the drift report on worked figures."""

import numpy as np
import pytest
from test_models_and_splits import newton_logistic

from riskframe.operators.drift import population_stability
from riskframe.operators.models import with_probabilities
from riskframe.operators.woe import scorecard, woe_table
from riskframe.plans.training import train_scorecard
from riskframe.sources.schemas import ENCODED_CATEGORICAL_COLUMNS as COLUMNS
from riskframe.sources.tables import load


def test_points_add_up_to_the_exact_log_odds(spark, small_dir, tmp_dir):
    model, split = train_scorecard(load(spark, small_dir, "labeled_transactions"), tmp_dir)
    rows = split.toPandas()
    train = rows[rows.split == "train"]
    woe = {(r.column_name, r.value): r.woe for r in woe_table(split.where("split = 'train'"), COLUMNS).collect()}
    text = lambda v: None if v is None or v != v else str(int(v)) if not isinstance(v, str) else v
    x = np.array([[woe[c, text(v)] for c, v in zip(COLUMNS, row)] for row in train[COLUMNS].itertuples(index=False)])
    mean, scale = x.mean(axis=0), np.where(x.std(axis=0) < 1e-12, 1, x.std(axis=0))
    w = newton_logistic((x - mean) / scale, train.is_high_risk.to_numpy(float), 1.0)

    card = {(r.column_name, r.value): (r.woe, r.points) for r in scorecard(model).collect()}
    assert card.pop(("intercept", None)) == (None, pytest.approx(w[-1], rel=1e-4))
    assert set(card) == set(woe)
    for (c, level), (own, points) in card.items():
        i = COLUMNS.index(c)
        assert own == pytest.approx(woe[c, level]) and points == pytest.approx(w[i] * (own - mean[i]) / scale[i], rel=1e-3, abs=1e-5)

    scored = with_probabilities(model, split.where("split = 'test'")).select("TransactionId", "class_1_prob").collect()
    test = rows[rows.split == "test"].set_index("TransactionId")
    for r in scored[:50]:
        levels = test.loc[[r.TransactionId]].iloc[0]
        total = w[-1] + sum(card.get((c, text(levels[c])), (0, -w[i] * mean[i] / scale[i]))[1] for i, c in enumerate(COLUMNS))
        assert r.class_1_prob == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-3)
    assert spark.read.parquet(f"{tmp_dir}/runs").first().roc_auc > 0.5


def test_worked_stability_figures(spark):
    schema = "c string, v double"
    then = spark.createDataFrame([("x", 1.0)] * 3 + [("y", 2.0)], schema)
    now = spark.createDataFrame([("x", 1.5)] + [("y", float("nan"))] * 3, schema)
    got = {r.column_name: r for r in population_stability(then, now, ["c"], ["v"]).collect()}
    assert got["c"].psi == pytest.approx(0.677838, abs=1e-6) and (got["c"].n_levels, got["c"].new_levels) == (2, 0)
    assert (got["v"].n_levels, got["v"].new_levels) == (3, 1)  # at most 1, above 1, and missing
    assert all(r.psi == 0 for r in population_stability(then, then, ["c"], ["v"]).collect())
    assert population_stability(then.limit(0), now, ["c"], ["v"]).where("psi >= 0").count() == 2
