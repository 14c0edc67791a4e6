"""Model jobs: closed-form checks where one exists, laws otherwise."""

import datetime as dt
import math
import os

import pytest

from epiframe.plans import models
from epiframe.sources.tables import county_reports
from tests.oracle import assert_same_rows, duckdb_rows

_COMPARE_LABELS = """
SELECT CAST(confirmed AS DOUBLE) FROM county_reports
WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL
  AND confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
"""


def _std(xs):
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / len(xs))


@pytest.mark.parametrize("job,sql", [
    (models.fit_ridge, models.FIT_RIDGE_SQL),
    (models.linear_summary, models.LINEAR_SUMMARY_SQL),
    (models.standardize_features, models.STANDARDIZE_FEATURES_SQL),
    (models.assemble_features, models.ASSEMBLE_FEATURES_SQL),
], ids=["fit_ridge", "linear_summary", "standardize_features", "assemble_features"])
def test_closed_form_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-6, abs_=1e-6)


def test_standardized_positions_sum_to_zero(spark, sf001):
    rows = models.standardize_features(spark, sf001).collect()
    for j in range(6):
        assert abs(sum(r["scaled_features"][j] for r in rows)) < 1e-9


def test_forest_predictions_stay_in_label_range(spark, sf0001):
    rows = models.fit_forest(spark, sf0001).collect()
    _, labels = duckdb_rows(sf0001, _COMPARE_LABELS)
    ys = [r[0] for r in labels]
    assert len(rows) == len(ys)
    preds = [r["prediction"] for r in rows]
    assert all(math.isfinite(p) and min(ys) <= p <= max(ys) for p in preds)
    rmse = math.sqrt(sum((r["prediction"] - r["label"]) ** 2 for r in rows) / len(rows))
    assert rmse < _std(ys)


def test_gbt_predictions_finite_and_better_than_mean(spark, sf0001):
    rows = models.fit_gbt(spark, sf0001).collect()
    labels = [r["label"] for r in rows]
    assert all(math.isfinite(r["prediction"]) for r in rows)
    rmse = math.sqrt(sum((r["prediction"] - r["label"]) ** 2 for r in rows) / len(rows))
    assert rmse < _std(labels)


def test_cross_validation_scores_nine_settings_and_picks_lowest(spark, sf0001):
    rows = models.cross_validate_ridge(spark, sf0001).collect()
    assert len(rows) == 9
    assert {(r["reg_param"], r["elastic_net_param"]) for r in rows} == {
        (a, b) for a in (0.1, 0.01, 0.001) for b in (0.8, 0.5, 0.2)}
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["avg_rmse"] == min(r["avg_rmse"] for r in rows)


def test_comparison_scores_same_test_rows_and_writes_folders(spark, sf0001, scratch):
    from epiframe.operators import counties
    rows = models._comparison_rows(spark, sf0001, models.COMPARISON_FEATURES)
    out = os.path.join(scratch, "compare")
    result = models.compare(rows, out)
    scores = {r["model"]: r for r in result.scores.collect()}
    assert set(scores) == {"Linear Regression", "Random Forest", "Cross Validation"}
    assert len({r["test_rows"] for r in scores.values()}) == 1
    folders = sorted(f for f in os.listdir(out) if f.startswith("model="))
    assert folders == ["model=Cross Validation", "model=Linear Regression", "model=Random Forest"]
    clean = counties.clean_for_comparison(county_reports(spark, sf0001))
    linear = models.linear_summary(spark, sf0001).first()
    assert [scores["Linear Regression"][c] for c in ("rmse", "r2")] == pytest.approx([linear["rmse"], linear["r2"]])
    assert scores["Linear Regression"]["test_rows"] + result.tuning.model.summary.numInstances \
        == clean.count()


def test_leak_free_models_beat_the_train_mean(spark, sf0001):
    from epiframe.operators.sampling import train_test_split
    from pyspark.sql import functions as F
    scores = models.compare_models_leak_free(spark, sf0001).collect()
    rows = models._comparison_rows(spark, sf0001, models.LEAK_FREE_FEATURES)
    train, test = train_test_split(rows, seed=models.COMPARISON_SEED)
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    assert len(scores) == 3
    for s in scores:
        assert s["rmse"] < base


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_state_forest_predicts_within_train_labels(spark, data_root, size):
    from epiframe.operators import counties
    feed = county_reports(spark, f"{data_root}/{size}")
    result = models.state_forest_fit(feed)
    preds = result.predictions.collect()
    tested = {r["province_state"] for r in preds}
    labels = [r["total_confirmed"] for r in counties.state_features(feed).collect() if r["province_state"] not in tested]
    assert tested and labels
    assert all(min(labels) - 1e-6 <= r["prediction"] <= max(labels) + 1e-6 for r in preds)
    assert result.largest_errors.count() == min(10, len(preds))


def test_two_states_give_one_to_each_side(spark):
    # Counties of made-up states; many name pairs, so that both usually fall on one side.
    from epiframe.sources.tables import COUNTY_REPORT_SCHEMA
    for i in range(4):
        rows = [(n, n, "C", f"State {i}{n}", "Land", 1.0, 2.0, "key", dt.date(2020, 3, 2), 5 + n, 1,
                 dt.datetime(2020, 3, 2), dt.datetime(2020, 3, 2), "f.csv") for n in range(2)]
        assert models.state_forest_fit(spark.createDataFrame(rows, COUNTY_REPORT_SCHEMA)).predictions.count() == 1


def test_state_forest_one_state_fails_clearly(spark):
    # A feed of one state, made up for the test: the split must leave one side empty.
    from epiframe.sources.tables import COUNTY_REPORT_SCHEMA
    row = (1, 10, "C", "Only State", "Land", 1.0, 2.0, "C, Only State, Land", dt.date(2020, 3, 2),
           5, 1, dt.datetime(2020, 3, 2, 1), dt.datetime(2020, 3, 2, 2), "f.csv")
    df = spark.createDataFrame([row], COUNTY_REPORT_SCHEMA)
    with pytest.raises(models.EmptySplitError):
        models.state_forest_fit(df)


def test_county_hotspots_ranks_ten_pairs(spark, sf0001):
    result = models.county_hotspots_fit(county_reports(spark, sf0001))
    rows = result.hotspots.orderBy("rank").collect()
    assert 0 < len(rows) <= 10
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    means = [r["avg_predicted_confirmed"] for r in rows]
    assert means == sorted(means, reverse=True)
    assert math.isfinite(result.test_rmse)
    assert result.preview.count() == min(10, sum(r["test_rows"] for r in rows) + 10)


def test_state_forest_errors_are_the_largest(spark, sf001):
    errors = models.state_forest_errors(spark, sf001).orderBy("rank").collect()
    preds = models.state_forest(spark, sf001).collect()
    top = sorted((r["abs_error"] for r in preds), reverse=True)[:10]
    assert [r["abs_error"] for r in errors] == pytest.approx(top)
    assert [r["rank"] for r in errors] == list(range(1, len(errors) + 1))
    assert math.isfinite(errors[0]["test_rmse"])


def test_county_model_preview_lists_lowest_test_records(spark, sf0001):
    rows = models.county_model_preview(spark, sf0001).orderBy("row_no").collect()
    ids = [r["record_id"] for r in rows]
    assert ids == sorted(ids) and len(rows) == 10
    assert [r["row_no"] for r in rows] == list(range(1, 11))


def test_seeded_forest_repeats_on_the_same_layout(spark, sf0001):
    a = sorted(map(tuple, models.fit_forest(spark, sf0001).collect()))
    b = sorted(map(tuple, models.fit_forest(spark, sf0001).collect()))
    assert a == b


def test_state_forest_scores_match_its_predictions(spark, sf001):
    scores = models.state_forest_scores(spark, sf001).first()
    preds = models.state_forest(spark, sf001).collect()
    assert scores["test_states"] == len(preds)
    rmse = math.sqrt(sum(r["abs_error"] ** 2 for r in preds) / len(preds))
    assert scores["test_rmse"] == pytest.approx(rmse)


def test_county_model_scores_count_the_test_side(spark, sf0001):
    from epiframe.operators import counties
    from epiframe.operators.sampling import train_test_split
    scores = models.county_model_scores(spark, sf0001).first()
    clean = counties.clean_for_county_model(county_reports(spark, sf0001))
    _, test = train_test_split(clean, seed=42)
    assert scores["test_rows"] == test.count()
    assert math.isfinite(scores["test_rmse"])


def _root(spark, job):
    """Folders of all runs of a job."""
    from epiframe.session import checkpoint_root
    folder = checkpoint_root(spark).removeprefix("file:") + f"/epiframe/{job}"
    return [os.path.join(folder, run) for run in os.listdir(folder)] if os.path.isdir(folder) else []


def _new_run(spark, job, tables):
    before = set(_root(spark, job))
    rows = getattr(models, job)(spark, tables).collect()
    run, = set(_root(spark, job)) - before
    return rows, run


@pytest.mark.parametrize("job,table", [("state_forest", "largest errors:"), ("county_hotspots", "test predictions:"),
                                       ("forecast_county_cases", None)])
def test_runs_leave_a_report(spark, sf0001, job, table):
    _, run = _new_run(spark, job, sf0001)
    lines = [line["value"] for line in spark.read.text(f"{run}/report", wholetext=True).collect()][0].split("\n")
    assert any(line.startswith("test RMSE: ") for line in lines)
    assert table is None or len(lines) > lines.index(table) + 2


def test_tuned_model_is_kept(spark, sf0001):
    from pyspark.ml.regression import LinearRegressionModel
    rows, run = _new_run(spark, "cross_validate_ridge", sf0001)
    chosen, = (r for r in rows if r["chosen"])
    kept = LinearRegressionModel.load(f"{run}/tuned_model")
    assert (kept.getRegParam(), kept.getElasticNetParam()) == (chosen["reg_param"], chosen["elastic_net_param"])


def test_hotspot_means_are_those_of_the_test_predictions(spark, sf0001):
    from epiframe.operators import counties
    from epiframe.operators.county_model import fit_county_model
    from epiframe.operators.sampling import train_test_split
    clean = counties.clean_for_county_model(county_reports(spark, sf0001))
    train, test = train_test_split(clean.withColumn("label", clean["confirmed"]), seed=42)
    pairs = {}
    for r in fit_county_model(train).predict(test).collect():
        pairs.setdefault((r["province_state"], r["admin2"]), []).append(r["prediction"])
    means = sorted(((-sum(p) / len(p), *place) for place, p in pairs.items()))[:10]
    rows = models.county_hotspots(spark, sf0001).orderBy("rank").collect()
    assert [(r["province_state"], r["admin2"]) for r in rows] == [m[1:] for m in means]
    assert [r["avg_predicted_confirmed"] for r in rows] == pytest.approx([-m[0] for m in means])
