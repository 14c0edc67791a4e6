"""Prediction diagnostics against their reference SQL, plus sample checks."""

from collections import Counter

import pytest

from epiframe.operators import diagnostics as ops
from epiframe.plans import predictions
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (predictions.prediction_errors, predictions.PREDICTION_ERRORS_SQL),
    (predictions.residual_summary, predictions.RESIDUAL_SUMMARY_SQL),
    (predictions.model_metrics, predictions.MODEL_METRICS_SQL),
    (predictions.best_models, predictions.BEST_MODELS_SQL),
    (predictions.residual_histogram, predictions.RESIDUAL_HISTOGRAM_SQL),
    (predictions.error_distribution, predictions.ERROR_DISTRIBUTION_SQL),
    (predictions.identity_line_extent, predictions.IDENTITY_LINE_EXTENT_SQL),
    (predictions.largest_errors, predictions.LARGEST_ERRORS_SQL),
    (predictions.preview_predictions, predictions.PREVIEW_PREDICTIONS_SQL),
    (predictions.predicted_hotspots, predictions.PREDICTED_HOTSPOTS_SQL),
    (predictions.prediction_integrity_check, predictions.PREDICTION_INTEGRITY_CHECK_SQL),
    (predictions.paired_model_test, predictions.PAIRED_MODEL_TEST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_prediction_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_prediction_job_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_median_rank_within_bound(spark, sf001):
    got = {r["model"]: r for r in predictions.approx_residual_median(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT model, prediction - actual FROM model_predictions")
    by_model = {}
    for m, x in rows:
        by_model.setdefault(m, []).append(x)
    for m, xs in by_model.items():
        v = got[m]["approx_median_residual"]
        n = len(xs)
        assert got[m]["rows"] == n
        assert v in xs
        # With tied residuals the value covers a range of ranks; one of
        # them must lie within the bound.
        lt = sum(1 for x in xs if x < v)
        le = sum(1 for x in xs if x <= v)
        eps = 0.001 * n + 1
        assert lt <= n / 2 + eps and le >= n / 2 - eps


def _input_multiset(tables_dir):
    _, rows = duckdb_rows(tables_dir, "SELECT model, record_id, actual, prediction FROM model_predictions")
    return Counter(rows), Counter(r[0] for r in rows)


def test_sample_per_model_counts_and_membership(spark, sf001):
    rows = [tuple(r) for r in predictions.sample_per_model(spark, sf001)
            .select("model", "record_id", "actual", "prediction").collect()]
    source, per_model = _input_multiset(sf001)
    drawn = Counter(rows)
    for m, n in per_model.items():
        assert sum(c for r, c in drawn.items() if r[0] == m) == min(500, n)
    for r, c in drawn.items():
        assert c <= source[r]


def test_sample_is_stable_under_repartitioning(spark, sf001):
    a = sorted(map(tuple, predictions.sample_per_model(spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        b = sorted(map(tuple, predictions.sample_per_model(spark, sf001).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b


def test_actual_vs_predicted_scores_its_sample(spark, sf001):
    rows = predictions.actual_vs_predicted(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    for m, rs in by_model.items():
        a = [r["actual"] for r in rs]
        p = [r["prediction"] for r in rs]
        n = len(a)
        mean = sum(a) / n
        sse = sum((y - x) ** 2 for x, y in zip(a, p))
        sst = sum((x - mean) ** 2 for x in a)
        assert rs[0]["sample_rmse"] == pytest.approx((sse / n) ** 0.5)
        assert rs[0]["sample_r2"] == pytest.approx(1 - sse / sst)
        assert rs[0]["line_end"] == max(max(a), max(p))


def test_paired_test_names_the_closer_model_only_when_it_is_sure(spark):
    # Made-up scores: b is always closer, c by chance only; copies and unkeyed rows change nothing.
    rows = [("a", i, 0.0, 3.0 + i % 2) for i in range(50)] + [("b", i, 0.0, 1.0) for i in range(50)]
    rows += [("c", i, 0.0, 1.0 if i % 2 else -1.2 + 0.4 * (i % 4 == 0)) for i in range(49)]
    rows += [("a", 1, 0.0, 4.0)] * 2 + [("b", None, 0.0, 99.0), ("d", 3, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "model string, record_id long, actual double, prediction double")
    found = {(r.model_a, r.model_b): r for r in ops.paired_model_test(df).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")}
    assert (found["a", "b"].better, found["a", "b"].common_records, found["a", "b"].b_closer) == ("b", 50, 50)
    assert found["b", "c"].better is None
    assert (found["a", "d"].standard_error, found["a", "d"].better) == (None, None)
