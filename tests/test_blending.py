"""Blended predictions: made-up errors with known weights, and all given models."""

import numpy as np
import pytest

from epiframe.operators.blending import best_weights, blend_models


def test_weights_beat_every_other_mixture():
    errors = np.random.default_rng(3).normal(size=(4, 200)) * [[1], [2], [3], [1.5]] + [[0], [1], [-1], [4]]
    products = errors @ errors.T / 200
    others = np.random.default_rng(4).dirichlet(np.ones(4), 20_000)
    weights = best_weights(products)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ products @ weights <= np.einsum("ni,ij,nj->n", others, products, others).min() + 1e-12


def test_opposite_errors_cancel(spark):
    rows = [("high", n, float(n), n + 3.0) for n in range(9)] + [("low", n, float(n), n - 1.0) for n in range(1, 12)]
    rows += [("high", 2, 2.0, 5.0), ("high", None, 0.0, 99.0)]
    summary, blended = blend_models(spark.createDataFrame(rows, "model string, record_id long, actual double, prediction double"))
    found = {r.model: r for r in summary.collect()}
    assert [(found[m].records, round(found[m].rmse, 9), round(found[m].weight, 9)) for m in ("high", "low")] == [
        (8, 3, 0.25), (8, 1, 0.75)]
    assert found["low"].blend_rmse == pytest.approx(0, abs=1e-6)
    assert all(r.prediction == pytest.approx(r.actual) for r in blended.collect())


def test_no_common_records(spark):
    schema = "model string, record_id long, actual double, prediction double"
    for rows in ([("a", 1, 1.0, 1.0), ("b", 2, 1.0, 1.0)], []):
        summary, blended = blend_models(spark.createDataFrame(rows, schema))
        assert (summary.count(), blended.count()) == (0, 0)
