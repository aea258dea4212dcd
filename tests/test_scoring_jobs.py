"""Request scoring against the formula in NumPy, and jobs that work from recorded runs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from test_models_and_splits import newton_logistic

from riskframe.operators import scoring as sc
from riskframe.operators.models import with_probabilities
from riskframe.plans import scoring, training
from riskframe.sources.tables import load


@pytest.fixture(scope="module")
def exact(spark, small_dir):
    """Probability of high risk for rows of the five features, with NumPy."""
    rows = training.stratified_split_report(spark, small_dir).where("split = 'train'").select("TransactionId").toPandas()
    frame = training.training_frame_report(spark, small_dir).toPandas().drop_duplicates("TransactionId").set_index("TransactionId")
    train = frame.loc[rows.TransactionId]
    x = train[sc.REQUEST_FEATURE_MAP].to_numpy(float)
    mean, scale = x.mean(axis=0), np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    w = newton_logistic((x - mean) / scale, train.is_high_risk.to_numpy(float), 1.0)
    return lambda rows: 1 / (1 + np.exp(-((rows - mean) / scale) @ w[:-1] - w[-1]))


def test_requests_get_the_exact_probabilities(spark, small_dir, exact):
    valid = sc.valid_only(sc.validate_requests(load(spark, small_dir, "scoring_requests"))).toPandas().sort_values(["request_id", "feature_2"])
    got = scoring.score_requests_report(spark, small_dir).toPandas().sort_values(["request_id", "class_1_prob"])
    want = exact(valid[[f"feature_{i}" for i in range(1, 6)]].to_numpy(float))
    assert list(got.request_id) == list(valid.request_id) and len(got) > 100
    assert got.class_1_prob.to_numpy() == pytest.approx(want, rel=1e-3, abs=1e-6)
    assert list(got.predicted_class) == [int(p > 0.5) for p in got.class_1_prob]


def test_latest_run_is_scored_without_training(spark, small_dir, tmp_dir, monkeypatch):
    first = scoring.score_latest_job(spark, small_dir, tmp_dir)  # nothing recorded yet: trains once
    monkeypatch.setattr(training, "fit_logistic", None)
    again = scoring.score_latest_job(spark, small_dir, tmp_dir)
    assert sorted(again.collect()) == sorted(first.collect()) and first.count() > 100
    assert spark.read.parquet(f"{tmp_dir}/runs").count() == 1


def test_retraining_uses_all_features_and_saves_whole_models(spark, small_dir, monkeypatch):
    monkeypatch.setattr(training.mdl, "FOREST_GRID", {"n_estimators": [5], "max_depth": [4], "min_samples_split": [2]})
    monkeypatch.setattr(training.mdl, "LOGISTIC_C_GRID", [0.1, 1.0])
    payments = load(spark, small_dir, "payments")
    runs = scoring.retrain_from_raw_job(spark, small_dir).collect()
    assert [r.run_name for r in runs] == ["logistic_regression", "random_forest"] and all(r.roc_auc > 0.8 for r in runs)
    for run in runs:
        scored = with_probabilities(PipelineModel.load(run.model_uri), payments)
        assert scored.where("class_1_prob between 0 and 1").count() == payments.count()
        names = [a["name"] for kind in scored.schema["inputs"].metadata["ml_attr"]["attrs"].values() for a in kind]
        assert len(names) > 20 and any(n.startswith("ProductCategory") for n in names)


def test_risk_scores_follow_the_formula(spark, small_dir):
    model = scoring.fit_risk_model(spark, small_dir)
    terms = {t: (w, m, s) for t, w, m, s in training.mdl.logistic_terms(model)}
    rows = scoring.risk_request_features_report(spark, small_dir).toPandas().fillna(
        {c: 0.0 for c in ("total_transaction_amount", "avg_transaction_amount", "transaction_count")})
    total = terms["intercept"][0] + sum(w * (rows[t].astype(float) - m) / s for t, (w, m, s) in terms.items() if t != "intercept")
    want = rows.assign(p=1 / (1 + np.exp(-total))).sort_values(["request_id", "p"])
    got = scoring.risk_scores_report(spark, small_dir).toPandas().sort_values(["request_id", "risk_probability"])
    assert list(got.CustomerId) == list(want.CustomerId)
    assert got.risk_probability.to_numpy() == pytest.approx(want.p.to_numpy(), rel=1e-6)
