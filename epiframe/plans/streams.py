"""Streaming jobs over a folder of tables.

Each job streams one table's Parquet file from ``tables_dir`` through its
Structured Streaming job (see ``epiframe.streaming.jobs``), runs it until
the landed files are processed, and returns the result table. Sinks and
checkpoints live under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import unix_micros
from epiframe.operators.counties import clean_for_county_model
from epiframe.operators.county_model import fit_county_model
from epiframe.session import run_folder
from epiframe.sources.loaders import FeedTables
from epiframe.sources.tables import COUNTY_REPORT_SCHEMA, county_reports
from epiframe.streaming import jobs


def _source(tables_dir: str, table: str) -> jobs.StreamSource:
    # The pattern makes a single file and a folder of part files alike to the stream.
    return jobs.StreamSource(path=f"{tables_dir}/{table}.parque[t]", fmt="parquet")


def county_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records, each once, after streaming the county feed."""
    root = run_folder(spark, "county_feed_stream")
    tables = FeedTables(valid=f"{root}/county_valid", quarantine=f"{root}/county_quarantine")
    jobs.county_feed_stream(spark, _source(tables_dir, "county_reports"), tables,
                            f"{root}/_checkpoint").awaitTermination()
    cols = [f.name for f in COUNTY_REPORT_SCHEMA.fields]
    return spark.read.schema(COUNTY_REPORT_SCHEMA).parquet(tables.valid).select(*cols)


def stream_country_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three largest weekly risers per snapshot date, kept by a stream."""
    root = run_folder(spark, "stream_country_rankings")
    table = f"{root}/rankings"
    jobs.country_rankings_stream(spark, _source(tables_dir, "country_snapshots"), table,
                                 f"{root}/_checkpoint").awaitTermination()
    return jobs.read_rankings(spark, table)


def stream_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model R-squared and RMSE, kept by a stateful stream."""
    root = run_folder(spark, "stream_model_metrics")
    table = f"{root}/metrics"
    jobs.model_metrics_stream(spark, _source(tables_dir, "model_predictions"), table,
                              f"{root}/_checkpoint").awaitTermination()
    return jobs.read_metrics(spark, table)


def stream_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals per report date over each area's latest valid value."""
    root = run_folder(spark, "stream_state_totals")
    tables = jobs.TotalsTables(latest=f"{root}/latest", totals=f"{root}/totals")
    jobs.state_totals_stream(spark, _source(tables_dir, "county_reports"), tables,
                             f"{root}/_checkpoint").awaitTermination()
    return jobs.read_totals(spark, tables.totals)


NEW_SINCE = dt.datetime(2020, 12, 1)


def score_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a county model, trained and saved once on the records loaded
    before 1 December 2020, for those that arrive from then on."""
    root = run_folder(spark, "score_new_reports")
    known = clean_for_county_model(county_reports(spark, tables_dir)
                                   .where(F.unix_micros("loaded_at") < unix_micros(NEW_SINCE)))
    fit_county_model(known.distinct().withColumn("label", F.col("confirmed"))).save(f"{root}/model")
    jobs.county_scores_stream(spark, _source(tables_dir, "county_reports"), f"{root}/model", f"{root}/scores",
                              f"{root}/_checkpoint", NEW_SINCE).awaitTermination()
    return jobs.read_scores(spark, f"{root}/scores")


_VALID = """confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
   AND admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL"""

COUNTY_FEED_STREAM_SQL = f"SELECT DISTINCT * FROM county_reports WHERE {_VALID}"

STREAM_COUNTRY_RANKINGS_SQL = """
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, country, week_change FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY week_change DESC, country) AS rank
  FROM (SELECT DISTINCT snapshot_date, country, week_change FROM country_snapshots
        WHERE week_change IS NOT NULL) d) t
WHERE rank <= 3
"""

STREAM_MODEL_METRICS_SQL = """
SELECT model, COUNT(*) AS rows,
       CASE WHEN VAR_POP(actual) * COUNT(*) > 0
            THEN 1 - SUM((prediction - actual) * (prediction - actual)) / (VAR_POP(actual) * COUNT(*)) END AS r2,
       SQRT(AVG((prediction - actual) * (prediction - actual))) AS rmse
FROM model_predictions GROUP BY model
"""

STREAM_STATE_TOTALS_SQL = f"""
SELECT province_state, report_date, COUNT(*) AS areas, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed,
       CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date ORDER BY updated_at DESC, record_id DESC) AS rn
      FROM county_reports WHERE {_VALID}) t
WHERE rn = 1
GROUP BY province_state, report_date
"""
