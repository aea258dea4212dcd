"""The credit model against a NumPy solution on the whole feature definition."""

import numpy as np
import pandas as pd
import pytest
from test_models_and_splits import newton_logistic
from riskframe.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.operators.models import with_probabilities
from riskframe.plans.credit import on_features, train_credit_model
from riskframe.sources.tables import load


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    labeled = load(spark, small_dir, "labeled_transactions")
    root = str(tmp_path_factory.mktemp("credit"))
    return (*train_credit_model(labeled, root), labeled, root)


def enriched(rows: pd.DataFrame) -> pd.DataFrame:
    """Time parts and customer aggregates with pandas."""
    rows = rows.copy()
    when = pd.to_datetime(rows.TransactionStartTime.str[:19].str.replace("T", " "), errors="coerce", format="%Y-%m-%d %H:%M:%S")
    for part in ("hour", "day", "month", "year"):
        rows[f"transaction_{part}"] = getattr(when.dt, part)
    own = rows.groupby("CustomerId").Amount
    rows["total_transaction_amount"] = own.transform("sum")
    rows["avg_transaction_amount"] = own.transform("mean")
    rows["transaction_count"] = own.transform("count")
    rows["std_transaction_amount"] = own.transform("std").fillna(0.0)
    return rows


def matrices(train: pd.DataFrame, *others: pd.DataFrame) -> list[np.ndarray]:
    """Imputed, one-hot encoded and standardised features, all learned from the first table."""
    fills = train[NUMERIC_FEATURES].median()
    modes = {c: train[c].value_counts().sort_index(kind="stable").idxmax() for c in CATEGORICAL_FEATURES}
    levels = [(c, v) for c in CATEGORICAL_FEATURES for v in sorted(train[c].fillna(modes[c]).unique())[1:]]
    out = []
    for rows in (train, *others):
        numbers = rows[NUMERIC_FEATURES].fillna(fills).to_numpy(float)
        marks = [(rows[c].fillna(modes[c]) == v).to_numpy(float) for c, v in levels]
        out.append(np.column_stack([numbers, *marks]))
    mean, scale = out[0].mean(axis=0), out[0].std(axis=0)
    return [(x - mean) / np.where(scale == 0, 1, scale) for x in out]


@pytest.fixture(scope="module")
def exact(spark, small_dir, trained):
    """(log-odds terms of each payment, intercept) and the test probabilities, with NumPy."""
    _, test, labeled, _ = trained
    rows = enriched(labeled.toPandas())
    held_out = set(test.select("CustomerId").distinct().toPandas().CustomerId)
    usable = rows[rows.is_high_risk.notna() & rows.CustomerId.notna() & rows.Amount.notna() & rows.Value.notna()]
    train = usable[~usable.CustomerId.isin(held_out)]
    payments = enriched(load(spark, small_dir, "payments").toPandas())
    payments = payments[payments.CustomerId.notna()].reset_index(drop=True)
    own = usable[usable.CustomerId.isin(held_out)]
    x, x_test, x_pay = matrices(train, own, payments)
    w = newton_logistic(x, train.is_high_risk.to_numpy(float), 1.0)
    return own.assign(p=1 / (1 + np.exp(-x_test @ w[:-1] - w[-1]))), payments, x_pay * w[:-1], w[-1]


def test_unseen_customers_get_the_exact_probabilities(spark, trained, exact):
    model, test, *_ = trained
    got = with_probabilities(on_features(model), test).toPandas().sort_values(["TransactionId", "class_1_prob"])
    want = exact[0].sort_values(["TransactionId", "p"])
    assert list(got.TransactionId) == list(want.TransactionId) and len(got) > 20
    assert got.class_1_prob.to_numpy() == pytest.approx(want.p.to_numpy(), rel=1e-3, abs=1e-6)


def test_run_is_recorded_with_its_metrics(spark, trained):
    run = spark.read.parquet(f"{trained[3]}/runs").first()
    assert run.run_name == "credit_logistic" and 0.5 < run.roc_auc <= 1 and 0 <= run.f1 <= 1
