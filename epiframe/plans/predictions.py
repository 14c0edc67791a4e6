"""Prediction diagnostics jobs over a folder of tables.

Each job reads ``model_predictions.parquet`` (and ``county_reports.parquet``
where it joins predictions to their records) from ``tables_dir``. The
``*_SQL`` constants state the same result over views named after the
tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import diagnostics as ops
from epiframe.operators.sampling import sample_per_group
from epiframe.sources.tables import county_reports, model_predictions

SAMPLE_SEED = 42


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed residual and absolute error of every prediction row."""
    return ops.prediction_errors(model_predictions(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model mean and exact median residual."""
    return ops.residual_summary(model_predictions(spark, tables_dir))


def approx_residual_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model approximate median residual from a quantile sketch."""
    return ops.approx_residual_median(model_predictions(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model 30-bin residual density histogram."""
    return ops.residual_histogram(model_predictions(spark, tables_dir))


def error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram chart data with mean and median residual."""
    return ops.error_distribution(model_predictions(spark, tables_dir))


def identity_line_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model end of the ideal actual-equals-predicted line."""
    return ops.identity_line_extent(model_predictions(spark, tables_dir))


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model R-squared and RMSE over all prediction rows."""
    return ops.model_metrics(model_predictions(spark, tables_dir))


def best_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model with the highest R-squared and model with the lowest RMSE."""
    return ops.best_models(ops.model_metrics(model_predictions(spark, tables_dir)))


def largest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model ten rows with the largest absolute error."""
    return ops.largest_errors(model_predictions(spark, tables_dir))


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model preview of the ten lowest record ids."""
    return ops.preview_predictions(model_predictions(spark, tables_dir))


def sample_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model seeded sample of at most 500 prediction rows."""
    preds = model_predictions(spark, tables_dir).select("model", "record_id", "actual", "prediction")
    return sample_per_group(preds, ["model"], n=500, seed=SAMPLE_SEED)


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter chart data: the per-model sample with that sample's scores."""
    preds = model_predictions(spark, tables_dir).select("model", "record_id", "actual", "prediction")
    return ops.scatter_sample(sample_per_group(preds, ["model"], n=500, seed=SAMPLE_SEED))


def predicted_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model ten state-county pairs with the highest mean prediction."""
    return ops.predicted_hotspots(model_predictions(spark, tables_dir), county_reports(spark, tables_dir))


def prediction_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model key, label and copy checks against the county records."""
    return ops.prediction_integrity_check(model_predictions(spark, tables_dir),
                                          county_reports(spark, tables_dir))


def paired_model_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of models, whether one is really better on their common records."""
    return ops.paired_model_test(model_predictions(spark, tables_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

PREDICTION_ERRORS_SQL = """
SELECT model, record_id, actual, prediction, prediction - actual AS residual,
       ABS(actual - prediction) AS abs_error
FROM model_predictions
"""

RESIDUAL_SUMMARY_SQL = """
SELECT model, COUNT(*) AS rows, AVG(prediction - actual) AS mean_residual,
       MEDIAN(prediction - actual) AS median_residual
FROM model_predictions GROUP BY model
"""

_METRICS = """
SELECT model, COUNT(*) AS rows,
       CASE WHEN VAR_POP(actual) * COUNT(*) > 0
            THEN 1 - SUM((prediction - actual) * (prediction - actual)) / (VAR_POP(actual) * COUNT(*)) END AS r2,
       SQRT(AVG((prediction - actual) * (prediction - actual))) AS rmse
FROM model_predictions GROUP BY model
"""

MODEL_METRICS_SQL = _METRICS

_POSITION = """CASE model WHEN 'Linear Regression' THEN 0 WHEN 'Random Forest' THEN 1
               WHEN 'Cross Validation' THEN 2 ELSE 3 END"""

BEST_MODELS_SQL = f"""
WITH m AS ({_METRICS})
SELECT 'r2' AS metric, model, r2 AS value FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY r2 DESC, {_POSITION}, model) AS rn FROM m WHERE r2 IS NOT NULL) a
WHERE rn = 1
UNION ALL
SELECT 'rmse', model, rmse FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY rmse, {_POSITION}, model) AS rn FROM m WHERE rmse IS NOT NULL) b
WHERE rn = 1
"""

_HIST = """
WITH r AS (SELECT model, prediction - actual AS x FROM model_predictions),
s AS (SELECT model, COUNT(*) AS n,
             CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
      FROM r GROUP BY model),
c AS (SELECT r.model, LEAST(CAST(FLOOR(30 * (x - lo) / (hi - lo)) AS BIGINT) + 1, 30) AS bin, COUNT(*) AS cnt
      FROM r JOIN s USING (model) GROUP BY ALL),
g AS (SELECT model, n, lo, hi, (hi - lo) / 30 AS width, UNNEST(RANGE(1, 31)) AS bin FROM s)
SELECT g.model, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS bin_start,
       lo + (g.bin - 1) * width + width AS bin_end,
       COALESCE(cnt, 0) AS count, COALESCE(cnt, 0) / (n * width) AS density
FROM g LEFT JOIN c ON c.model = g.model AND c.bin = g.bin
"""

RESIDUAL_HISTOGRAM_SQL = _HIST

ERROR_DISTRIBUTION_SQL = f"""
WITH h AS ({_HIST}), s AS ({RESIDUAL_SUMMARY_SQL})
SELECT h.model, h.bin, h.bin_start, h.count, h.density, s.mean_residual, s.median_residual
FROM h JOIN s USING (model)
"""

IDENTITY_LINE_EXTENT_SQL = """
SELECT model, GREATEST(MAX(actual), MAX(prediction)) AS line_end FROM model_predictions GROUP BY model
"""

LARGEST_ERRORS_SQL = """
SELECT model, CAST(rank AS INTEGER) AS rank, record_id, actual, prediction, abs_error FROM (
  SELECT *, ABS(actual - prediction) AS abs_error,
         ROW_NUMBER() OVER (PARTITION BY model ORDER BY ABS(actual - prediction) DESC,
                            record_id ASC NULLS LAST, actual, prediction) AS rank
  FROM model_predictions) t WHERE rank <= 10
"""

PREVIEW_PREDICTIONS_SQL = """
SELECT model, CAST(row_no AS INTEGER) AS row_no, record_id, actual, prediction FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model ORDER BY record_id, actual, prediction) AS row_no
  FROM (SELECT DISTINCT model, record_id, actual, prediction FROM model_predictions
        WHERE record_id IS NOT NULL) d) t WHERE row_no <= 10
"""

PREDICTED_HOTSPOTS_SQL = """
WITH places AS (SELECT record_id, ANY_VALUE(province_state) AS province_state, ANY_VALUE(admin2) AS admin2
                FROM county_reports GROUP BY record_id),
m AS (SELECT p.model, c.province_state, c.admin2, COUNT(*) AS rows, AVG(p.prediction) AS avg_predicted_confirmed
      FROM model_predictions p JOIN places c ON p.record_id = c.record_id
      GROUP BY p.model, c.province_state, c.admin2)
SELECT model, CAST(rank AS INTEGER) AS rank, province_state, admin2, rows, avg_predicted_confirmed FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model ORDER BY avg_predicted_confirmed DESC,
                               province_state ASC NULLS LAST, admin2 ASC NULLS LAST) AS rank FROM m) t
WHERE rank <= 10
"""

PREDICTION_INTEGRITY_CHECK_SQL = """
WITH rec AS (SELECT record_id, ANY_VALUE(confirmed) AS confirmed FROM county_reports GROUP BY record_id),
g AS (SELECT model, record_id, actual, prediction, part_file, written_at, COUNT(*) AS n
      FROM model_predictions GROUP BY ALL)
SELECT g.model, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - 1) AS BIGINT) AS copies,
       CAST(SUM(CASE WHEN g.record_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS without_key,
       CAST(SUM(CASE WHEN g.record_id IS NOT NULL AND rec.record_id IS NULL THEN n ELSE 0 END) AS BIGINT)
         AS unknown_key,
       CAST(SUM(CASE WHEN rec.record_id IS NOT NULL
                      AND (rec.confirmed IS NULL OR g.actual <> CAST(rec.confirmed AS DOUBLE))
                     THEN n ELSE 0 END) AS BIGINT) AS actual_mismatch
FROM g LEFT JOIN rec ON g.record_id = rec.record_id
GROUP BY g.model
"""

PAIRED_MODEL_TEST_SQL = """
WITH e AS (SELECT model, record_id,
                  CASE WHEN MIN(e) = MAX(e) THEN MIN(e) ELSE AVG(e) END AS e
           FROM (SELECT model, record_id, (prediction - actual) * (prediction - actual) AS e
                 FROM model_predictions WHERE record_id IS NOT NULL) s
           GROUP BY model, record_id),
t AS (SELECT a.model AS model_a, b.model AS model_b, COUNT(*) AS common_records,
             COUNT(*) FILTER (WHERE a.e < b.e) AS a_closer, COUNT(*) FILTER (WHERE b.e < a.e) AS b_closer,
             AVG(a.e - b.e) AS mean_difference, STDDEV_SAMP(a.e - b.e) / SQRT(COUNT(*)) AS standard_error
      FROM e a JOIN e b ON a.record_id = b.record_id AND a.model < b.model GROUP BY a.model, b.model)
SELECT *, CASE WHEN mean_difference < -1.96 * standard_error THEN model_a
               WHEN mean_difference > 1.96 * standard_error THEN model_b END AS better
FROM t
"""
