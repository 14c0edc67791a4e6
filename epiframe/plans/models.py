"""Model jobs over a folder of tables: fits, tuning and the three model
comparisons (county rows, states, county hotspots).

Split rules: county rows are split by a seeded hash of record_id (seed 1234
for the comparison, 42 for the county model) and states by a seeded hash of
the state name (seed 42); about 80% go to training. Copies of a record
therefore always land on the same side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions import absolute_error, seeded_uniform
from epiframe.operators import counties as cty
from epiframe.operators import diagnostics as diag
from epiframe.operators import features as feat
from epiframe.operators import forecasting
from epiframe.operators import models as mdl
from epiframe.operators.county_model import fit_county_model
from epiframe.operators.sampling import train_test_split
from epiframe.session import checkpoint_root, run_folder
from epiframe.sources.files import read_written_predictions, write_predictions, write_run_report
from epiframe.sources.tables import county_reports

COMPARISON_SEED = 1234
MODEL_SEED = 42
COMPARISON_FEATURES = ["confirmed", "deaths"]
LEAK_FREE_FEATURES = ["deaths"]


def _comparison_rows(spark: SparkSession, tables_dir: str, features) -> DataFrame:
    clean = cty.clean_for_comparison(county_reports(spark, tables_dir))
    cols = list(dict.fromkeys(["record_id", *features, "confirmed"]))
    return mdl.with_features(clean.select(*cols), features, "confirmed")


# Single fits -----------------------------------------------------------------

def fit_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge regression of confirmed on confirmed and deaths over all
    comparison-cleaned rows: row count, intercept and coefficients."""
    rows = mdl.training_frame(_comparison_rows(spark, tables_dir, COMPARISON_FEATURES))
    model = mdl.fit_linear(rows)
    rows.unpersist()
    coef = model.coefficients.toArray().tolist()
    n = model.summary.numInstances
    return spark.createDataFrame([(int(n), float(model.intercept), coef[0], coef[1])],
                                 "train_rows bigint, intercept double, coef_confirmed double, coef_deaths double")


def linear_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out R-squared and RMSE of the ridge model on the comparison split."""
    rows = _comparison_rows(spark, tables_dir, COMPARISON_FEATURES)
    train, test = train_test_split(rows, seed=COMPARISON_SEED)
    train = mdl.training_frame(train)
    model = mdl.fit_linear(train)
    train.unpersist()
    scored = diag.regression_metrics(model.transform(test).withColumn("_g", F.lit(1)), ["_g"],
                                     "label", "prediction", "test_rows")
    n_train = model.summary.numInstances
    return scored.select(F.lit(int(n_train)).cast("long").alias("train_rows"), "test_rows", "rmse", "r2")


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default forest (20 trees, depth 5) on all comparison-cleaned rows and
    its prediction for every row."""
    rows = _comparison_rows(spark, tables_dir, COMPARISON_FEATURES)
    train = mdl.training_frame(rows)
    model = mdl.fit_forest(train, seed=MODEL_SEED)
    train.unpersist()
    return model.transform(rows).select("record_id", "label", "prediction")


def _county_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cty.clean_for_county_model(county_reports(spark, tables_dir)) \
        .withColumn("label", F.col("confirmed"))


def fit_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-model boosted trees fitted on all county-model rows and their
    prediction for every row."""
    rows = _county_model_rows(spark, tables_dir)
    return fit_county_model(rows, seed=MODEL_SEED).predict(rows).select("record_id", "label", "prediction")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-model feature vectors and labels per cleaned row."""
    clean = cty.clean_for_county_model(county_reports(spark, tables_dir))
    return feat.assemble_county_features(clean)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six state features standardised across states."""
    states = cty.state_features(county_reports(spark, tables_dir))
    return feat.standardize_columns(states, "province_state", cty.STATE_FEATURES)


def cross_validate_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold RMSE of every ridge / elastic-net setting on the
    comparison's training rows, with the chosen setting marked. The model
    refitted with it is saved in the run's folder."""
    rows = _comparison_rows(spark, tables_dir, COMPARISON_FEATURES)
    train, _ = train_test_split(rows, seed=COMPARISON_SEED)
    train = mdl.training_frame(train)
    try:
        result = mdl.cross_validate(train, fold_seed=MODEL_SEED)
    finally:
        train.unpersist()
    result.model.write().save(f"{run_folder(spark, 'cross_validate_ridge')}/tuned_model")
    out = [(reg, mix, float(avg), i == result.chosen)
           for i, ((reg, mix), avg) in enumerate(zip(result.settings, result.avg_rmse))]
    return spark.createDataFrame(out, "reg_param double, elastic_net_param double, avg_rmse double, "
                                      "chosen boolean")


# The model comparison ------------------------------------------------------------

@dataclass
class Comparison:
    scores: DataFrame
    predictions_folder: str
    tuning: mdl.TuningResult


def compare(rows: DataFrame, out_dir: str, seed: int = COMPARISON_SEED) -> Comparison:
    """Train ridge, a default forest and tuned ridge on the training side,
    score all three on the same test rows, write each model's test
    predictions as CSV folders under ``out_dir`` and score them from there."""
    train, test = train_test_split(rows, seed=seed)
    train = mdl.training_frame(train)
    try:
        ridge = mdl.fit_linear(train)
        forest = mdl.fit_forest(train, seed=MODEL_SEED)
        tuning = mdl.cross_validate(train, fold_seed=MODEL_SEED)
    finally:
        train.unpersist()
    models = {"Linear Regression": ridge, "Random Forest": forest, "Cross Validation": tuning.model}
    scored = test
    for name, model in models.items():  # one pass over the test rows for all models
        scored = model.setPredictionCol(name).transform(scored)
    scored = scored.select(F.col("label").alias("actual"), F.inline(F.array(
        *[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in models])))
    write_predictions(scored, out_dir)
    written = read_written_predictions(rows.sparkSession, out_dir)
    scores = diag.regression_metrics(written, rows_col="test_rows").select("model", "test_rows", "rmse", "r2")
    return Comparison(scores, out_dir, tuning)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge, forest and tuned ridge on confirmed and deaths (the label
    leaks into the features), scored on the same held-out rows."""
    mdl.warn_on_leak(COMPARISON_FEATURES, "confirmed")
    rows = _comparison_rows(spark, tables_dir, COMPARISON_FEATURES)
    return compare(rows, run_folder(spark, "compare_models")).scores


def compare_models_leak_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model comparison with deaths as the only feature."""
    rows = _comparison_rows(spark, tables_dir, LEAK_FREE_FEATURES)
    return compare(rows, run_folder(spark, "compare_models_leak_free")).scores


# The state forest --------------------------------------------------------------

class EmptySplitError(ValueError):
    """Raised when a split leaves no rows on one side."""


@dataclass
class StateForest:
    predictions: DataFrame
    rmse: float
    r2: float | None
    largest_errors: DataFrame
    test_states: int = 0


def state_forest_fit(county_rows: DataFrame, seed: int = MODEL_SEED) -> StateForest:
    """Aggregate per state, split states by a seeded hash of the name, fit a
    50-tree forest on the six standardised aggregates of training states
    (label: total confirmed) and score the test states.

    Of two or more states each side gets at least one: where all fall on one
    side, the state nearest the limit changes over.
    """
    mdl.warn_on_leak(cty.STATE_FEATURES, "total_confirmed")
    checkpoint_root(county_rows.sparkSession)
    states = (cty.state_features(county_rows).withColumn("label", F.col("total_confirmed"))
              .withColumn("_draw", seeded_uniform(seed, "province_state")).checkpoint())
    draws = states.agg(F.min("_draw").alias("low"), F.max("_draw").alias("high")).first()
    limit = 0.8
    if draws["low"] is not None:
        limit = min(max(limit, math.nextafter(draws["low"], 1)), draws["high"])
    train, test = states.where(F.col("_draw") < limit), states.where(F.col("_draw") >= limit)
    n_train, n_test = train.count(), test.count()
    if n_train == 0 or n_test == 0:
        raise EmptySplitError(f"state split left {n_train} training and {n_test} test states")
    model = mdl.forest_pipeline(cty.STATE_FEATURES, trees=50, depth=10, seed=seed).fit(train)
    preds = (model.transform(test)
             .select("province_state", "label", "prediction",
                     absolute_error("label", "prediction").alias("abs_error")))
    scores = mdl.evaluate(preds)
    order = [F.col("abs_error").desc(), F.col("province_state").asc_nulls_last()]
    top = (preds.orderBy(*order).limit(10)
           .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
           .select("rank", "province_state", "label", "prediction", "abs_error"))
    return StateForest(preds, scores["rmse"], scores["r2"], top, n_test)


def state_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-state predictions and absolute errors of the state forest. The run's
    folder gets a report of its scores and ten largest errors."""
    fit = state_forest_fit(county_reports(spark, tables_dir))
    write_run_report(spark, f"{run_folder(spark, 'state_forest')}/report",
                     {"test states": fit.test_states, "test RMSE": fit.rmse, "test R2": fit.r2},
                     {"largest errors": fit.largest_errors})
    return fit.predictions


def state_forest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten test states with the largest absolute error of the state
    forest, ranked, with the test RMSE and R-squared on every row."""
    fit = state_forest_fit(county_reports(spark, tables_dir))
    return fit.largest_errors.select("*", F.lit(fit.rmse).alias("test_rmse"),
                                     F.lit(fit.r2).cast("double").alias("test_r2"))


def state_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the state forest's number of test states, test RMSE and
    test R-squared."""
    fit = state_forest_fit(county_reports(spark, tables_dir))
    return spark.createDataFrame([(fit.test_states, fit.rmse, fit.r2)],
                                 "test_states bigint, test_rmse double, test_r2 double")


# County hotspots -----------------------------------------------------------------

@dataclass
class CountyHotspots:
    hotspots: DataFrame
    test_rmse: float
    preview: DataFrame
    test_rows: int = 0


def county_hotspots_fit(county_rows: DataFrame, k: int = 10, seed: int = MODEL_SEED) -> CountyHotspots:
    """Boosted trees on county-model rows of the training side; the ``k``
    (state, county) pairs with the highest mean test prediction."""
    rows = cty.clean_for_county_model(county_rows).withColumn("label", F.col("confirmed"))
    train, test = train_test_split(rows, seed=seed)
    scored = fit_county_model(train, seed=seed).predict(test)
    # One pass over the scored rows: per (state, county) counts, mean
    # prediction and squared-error sums; the test RMSE comes from these.
    err = F.col("prediction") - F.col("label")
    means = (scored.groupBy("province_state", "admin2")
             .agg(F.count(F.lit(1)).alias("test_rows"), F.avg("prediction").alias("avg_predicted_confirmed"),
                  F.sum(err * err).alias("_sse"))
             .checkpoint())
    scores = means.agg(F.sqrt(F.sum("_sse") / F.sum("test_rows")).alias("rmse"),
                       F.sum("test_rows").alias("rows")).first()
    rmse, n_test = scores["rmse"], scores["rows"]
    order = [F.col("avg_predicted_confirmed").desc(), F.col("province_state").asc(), F.col("admin2").asc()]
    top = means.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    preview = (scored.select("province_state", "admin2", "record_id", F.col("label").alias("actual"),
                             "prediction").orderBy("record_id", "prediction").limit(10)
               .withColumn("row_no", F.row_number().over(Window.orderBy("record_id", "prediction"))))
    return CountyHotspots(ranked.select("rank", "province_state", "admin2", "test_rows",
                                        "avg_predicted_confirmed"), rmse, preview, int(n_test or 0))


def county_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten state-county pairs with the highest mean predicted confirmed. The run's
    folder gets a report of the test RMSE and ten test predictions."""
    fit = county_hotspots_fit(county_reports(spark, tables_dir))
    write_run_report(spark, f"{run_folder(spark, 'county_hotspots')}/report",
                     {"test rows": fit.test_rows, "test RMSE": fit.test_rmse}, {"test predictions": fit.preview})
    return fit.hotspots


def county_model_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten test predictions of the county model (lowest record ids) with
    state, county, actual and prediction, and the model's test RMSE."""
    fit = county_hotspots_fit(county_reports(spark, tables_dir))
    return fit.preview.select("row_no", "province_state", "admin2", "record_id", "actual", "prediction",
                              F.lit(fit.test_rmse).alias("test_rmse"))


def county_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the county model's number of test rows and test RMSE."""
    fit = county_hotspots_fit(county_reports(spark, tables_dir))
    return spark.createDataFrame([(fit.test_rows, fit.test_rmse)], "test_rows bigint, test_rmse double")


# Forecasts -------------------------------------------------------------------

def forecast_county_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area's confirmed cases a week ahead, for the last fifth of the feed's
    days. The run's folder gets a report of the errors beside those of no change."""
    fit = forecasting.forecast_county_cases(county_reports(spark, tables_dir))
    write_run_report(spark, f"{run_folder(spark, 'forecast_county_cases')}/report", {
        "last training date": str(fit.cutoff), "test RMSE": fit.rmse, "test R2": fit.r2,
        "test RMSE of no change": fit.no_change_rmse})
    return fit.predictions


# Reference SQL (DuckDB dialect) ---------------------------------------------

_COMPARE_CLEAN = f"""
SELECT record_id, CAST(confirmed AS DOUBLE) AS x1, CAST(deaths AS DOUBLE) AS x2, CAST(confirmed AS DOUBLE) AS y,
       CAST(('0x' || SUBSTR(MD5('{COMPARISON_SEED}:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT)
         / 4294967296.0 AS u
FROM county_reports
WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL
  AND confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
"""


def _ridge_sql(rows: str) -> str:
    """Ridge with standardisation, solved in correlation form over ``rows``:
    (R + (lambda / s_y) I) b = r, coef_j = b_j s_y / s_j,
    intercept = m_y - sum coef_j m_j, with lambda = 0.1."""
    return f"""
SELECT n AS train_rows, my - b1 * sy / s1 * m1 - b2 * sy / s2 * m2 AS intercept,
       b1 * sy / s1 AS coef_confirmed, b2 * sy / s2 AS coef_deaths
FROM (SELECT *, (d * r1y - r12 * r2y) / (d * d - r12 * r12) AS b1,
                (d * r2y - r12 * r1y) / (d * d - r12 * r12) AS b2
      FROM (SELECT *, 1 + 0.1 / sy AS d
            FROM (SELECT COUNT(*) AS n, AVG(x1) AS m1, AVG(x2) AS m2, AVG(y) AS my,
                         STDDEV_POP(x1) AS s1, STDDEV_POP(x2) AS s2, STDDEV_POP(y) AS sy,
                         CORR(x1, x2) AS r12, CORR(x1, y) AS r1y, CORR(x2, y) AS r2y
                  FROM {rows}) s) b) k
"""


FIT_RIDGE_SQL = f"WITH c AS ({_COMPARE_CLEAN}) {_ridge_sql('c')}"

LINEAR_SUMMARY_SQL = f"""
WITH c AS ({_COMPARE_CLEAN}),
tr AS (SELECT * FROM c WHERE u < 0.8),
te AS (SELECT * FROM c WHERE u >= 0.8),
k AS ({_ridge_sql('tr')}),
p AS (SELECT te.y, k.intercept + k.coef_confirmed * te.x1 + k.coef_deaths * te.x2 AS pred FROM te, k)
SELECT (SELECT train_rows FROM k) AS train_rows, COUNT(*) AS test_rows,
       SQRT(AVG((pred - y) * (pred - y))) AS rmse,
       CASE WHEN VAR_POP(y) * COUNT(*) > 0
            THEN 1 - SUM((pred - y) * (pred - y)) / (VAR_POP(y) * COUNT(*)) END AS r2
FROM p
"""

STANDARDIZE_FEATURES_SQL = """
WITH c AS (
  SELECT province_state, CAST(confirmed AS DOUBLE) AS confirmed, CAST(deaths AS DOUBLE) AS deaths, lat, lon
  FROM county_reports
  WHERE confirmed IS NOT NULL AND deaths IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)),
f AS (SELECT province_state, AVG(lat) AS f1, AVG(lon) AS f2, AVG(confirmed) AS f3, SUM(confirmed) AS f4,
             AVG(deaths) AS f5, SUM(deaths) AS f6 FROM c GROUP BY province_state),
z AS (SELECT AVG(f1) a1, STDDEV_SAMP(f1) d1, AVG(f2) a2, STDDEV_SAMP(f2) d2, AVG(f3) a3, STDDEV_SAMP(f3) d3,
             AVG(f4) a4, STDDEV_SAMP(f4) d4, AVG(f5) a5, STDDEV_SAMP(f5) d5, AVG(f6) a6, STDDEV_SAMP(f6) d6 FROM f)
SELECT province_state,
       [CASE WHEN d1 > 0 THEN (f1 - a1) / d1 ELSE 0.0 END, CASE WHEN d2 > 0 THEN (f2 - a2) / d2 ELSE 0.0 END,
        CASE WHEN d3 > 0 THEN (f3 - a3) / d3 ELSE 0.0 END, CASE WHEN d4 > 0 THEN (f4 - a4) / d4 ELSE 0.0 END,
        CASE WHEN d5 > 0 THEN (f5 - a5) / d5 ELSE 0.0 END, CASE WHEN d6 > 0 THEN (f6 - a6) / d6 ELSE 0.0 END]
         AS scaled_features
FROM f, z
"""

ASSEMBLE_FEATURES_SQL = """
WITH c AS (
  SELECT record_id, province_state, admin2, lat, lon, CAST(deaths AS DOUBLE) AS deaths,
         CAST(confirmed AS DOUBLE) AS label
  FROM county_reports
  WHERE province_state IS NOT NULL AND admin2 IS NOT NULL AND confirmed IS NOT NULL
    AND deaths IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
si AS (SELECT province_state, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, province_state) - 1 AS i
       FROM c GROUP BY province_state),
ci AS (SELECT admin2, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, admin2) - 1 AS i FROM c GROUP BY admin2)
SELECT record_id, [lat, lon, CAST(si.i AS DOUBLE), CAST(ci.i AS DOUBLE), deaths] AS features, label
FROM c JOIN si USING (province_state) JOIN ci USING (admin2)
"""
