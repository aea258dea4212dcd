"""Whitened vectors against NumPy on the whole table."""

import numpy as np
import pytest

from riskframe.llm.reports import whitening_report
from riskframe.llm.whitening import whiten

SCHEMA = "id long, v array<double>, whitened string"


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) + 100
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [None] * 6]  # none of them can be fitted
    rows = [(i, v, "clash") for i, v in enumerate([*x.tolist(), *odd])]
    out, fit = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "v", ["id"], components=4)
    got = {r.id: r.whitened for r in out.collect()}
    assert sorted(got) == list(range(3000))
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    own = np.array([got[i] for i in range(3000)])
    assert np.abs(own) == pytest.approx(np.abs(white), abs=1e-8)
    assert np.abs(own.T @ own / 3000 - np.eye(4)).max() < 1e-8 and fit.identity_error < 1e-8
    assert fit.variances == pytest.approx(variances[::-1][:4]) and fit.total == pytest.approx(variances.sum())


@pytest.mark.parametrize("vectors, width", [([], None), ([None], None), ([[1.0, 2.0]] * 5, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_tables_without_enough_variance(spark, vectors, width):
    out, fit = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA), "v", ["id"])
    assert fit is None if width is None else len(fit.variances) == width
    assert [len(r.whitened) for r in out.collect()] == [width] * (0 if width is None else len(vectors))


def test_report_on_stored_vectors(spark, odd_dir):
    kept = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
            if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = sorted((key, sum((n * a - s) ** 2 for a, s in zip(row, sums))) for (key, _), row in zip(kept, x))
    rows = whitening_report(spark, odd_dir).collect()
    assert sorted((r.vec_id, r.deviation) for r in rows if r.component == 1) == deviation
    variances = np.linalg.eigvalsh(np.cov(np.array(x, float).T, bias=True))[::-1]
    for component in range(1, 33):
        own = [r for r in rows if r.component == component]
        assert len(own) == n and own[0].explained == pytest.approx(variances[component - 1] / variances.sum(), rel=1e-6)
        assert np.mean([r.whitened**2 for r in own]) == pytest.approx(1)
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-6
