"""County feed jobs over a folder of tables.

Each job reads ``county_reports.parquet`` (and, where stated, other tables)
from ``tables_dir``. The ``*_SQL`` constants state the same result over views
named after the tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import counties as ops
from epiframe.operators.features import index_categories as _index_categories
from epiframe.operators.sampling import split_assignment
from epiframe.sources.tables import county_reports

COMPARISON_SEED = 1234


def clean_counties_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows as the model comparison cleans them."""
    return ops.clean_counties(county_reports(spark, tables_dir), "compare")


def clean_counties_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows as the state model cleans them."""
    return ops.clean_counties(county_reports(spark, tables_dir), "state")


def clean_counties_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows as the county model cleans them."""
    return ops.clean_counties(county_reports(spark, tables_dir), "county")


def state_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state aggregates of the state model."""
    return ops.state_features(county_reports(spark, tables_dir)).select(
        "province_state", "rows", "avg_confirmed", "total_confirmed", "avg_deaths",
        "total_deaths", "avg_latitude", "avg_longitude")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every comparison-cleaned record in the seeded 80/20 split."""
    clean = ops.clean_counties(county_reports(spark, tables_dir), "compare")
    return split_assignment(clean, seed=COMPARISON_SEED, key="record_id")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency indexes of state and county names over county-model rows."""
    clean = ops.clean_counties(county_reports(spark, tables_dir), "county")
    return _index_categories(clean, ["province_state", "admin2"])


def county_weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-on-week confirmed change per area and report date."""
    return ops.county_weekly_change(county_reports(spark, tables_dir))


def top_counties_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five areas with the highest peak confirmed count per state."""
    return ops.top_counties_per_state(county_reports(spark, tables_dir))


def state_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals per report date over each area's latest valid value."""
    return ops.state_daily_summary(county_reports(spark, tables_dir))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state counts of copied, invalid, late and superseded records."""
    return ops.feed_quality_summary(county_reports(spark, tables_dir))


def approx_state_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state row count and approximate number of reporting areas."""
    return ops.approx_state_area_counts(county_reports(spark, tables_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

_VALID = """confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
   AND admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL"""

_CURRENT = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date
                               ORDER BY updated_at DESC, record_id DESC) AS _rn
  FROM county_reports WHERE {_VALID}) t WHERE _rn = 1
"""


def _round2(expr: str) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


CLEAN_COUNTIES_COMPARE_SQL = """
SELECT * FROM county_reports
WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL
  AND confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
"""

_STATE_CLEAN = """
SELECT record_id, province_state, admin2, report_date,
       CAST(confirmed AS DOUBLE) AS confirmed, CAST(deaths AS DOUBLE) AS deaths,
       CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
FROM county_reports
WHERE confirmed IS NOT NULL AND deaths IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT isnan(lat) AND NOT isnan(lon)
"""

CLEAN_COUNTIES_STATE_SQL = _STATE_CLEAN

CLEAN_COUNTIES_COUNTY_SQL = """
SELECT record_id, province_state, admin2, report_date,
       CAST(confirmed AS DOUBLE) AS confirmed, CAST(deaths AS DOUBLE) AS deaths,
       lat, lon
FROM county_reports
WHERE province_state IS NOT NULL AND admin2 IS NOT NULL AND confirmed IS NOT NULL
  AND deaths IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT isnan(lat) AND NOT isnan(lon)
"""

STATE_FEATURES_SQL = f"""
SELECT province_state, COUNT(*) AS rows,
       AVG(confirmed) AS avg_confirmed, SUM(confirmed) AS total_confirmed,
       AVG(deaths) AS avg_deaths, SUM(deaths) AS total_deaths,
       AVG(lat) AS avg_latitude, AVG(lon) AS avg_longitude
FROM ({_STATE_CLEAN}) c GROUP BY province_state
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT record_id,
       CASE WHEN CAST(('0x' || SUBSTR(MD5('{COMPARISON_SEED}:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT record_id FROM ({CLEAN_COUNTIES_COMPARE_SQL}) c) d
"""

INDEX_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_COUNTIES_COUNTY_SQL}),
f AS (SELECT 'province_state' AS column_name, province_state AS value, COUNT(*) AS frequency
      FROM c GROUP BY province_state
      UNION ALL
      SELECT 'admin2', admin2, COUNT(*) FROM c GROUP BY admin2)
SELECT column_name, value, frequency,
       ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS category_index
FROM f
"""

COUNTY_WEEKLY_CHANGE_SQL = f"""
WITH cur AS ({_CURRENT})
SELECT a.uid, a.report_date, a.confirmed, b.confirmed AS confirmed_last_week,
       a.confirmed - b.confirmed AS week_change,
       CASE WHEN b.confirmed <> 0 THEN CAST(a.confirmed - b.confirmed AS DOUBLE) / b.confirmed * 100 END
         AS week_pct_increase
FROM cur a LEFT JOIN cur b ON a.uid = b.uid AND b.report_date = a.report_date - 7
"""

TOP_COUNTIES_PER_STATE_SQL = f"""
WITH p AS (
  SELECT province_state, uid, confirmed AS peak_confirmed, admin2,
         ROW_NUMBER() OVER (PARTITION BY province_state, uid
                            ORDER BY confirmed DESC, updated_at DESC, record_id DESC) AS rn
  FROM county_reports WHERE {_VALID})
SELECT province_state, CAST(rank AS INTEGER) AS rank, uid, admin2, peak_confirmed FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY province_state ORDER BY peak_confirmed DESC, uid) AS rank
  FROM p WHERE rn = 1) t WHERE rank <= 5
"""

STATE_DAILY_SUMMARY_SQL = f"""
WITH cur AS ({_CURRENT})
SELECT province_state, report_date, COUNT(*) AS areas,
       CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_deaths,
       {_round2('AVG(CASE WHEN confirmed > 0 THEN CAST(deaths AS DOUBLE) / confirmed * 100 ELSE 0.0 END)')}
         AS avg_fatality_rate
FROM cur GROUP BY province_state, report_date
"""

FEED_QUALITY_SUMMARY_SQL = """
WITH r AS (SELECT record_id, COUNT(*) AS n, ANY_VALUE(uid) AS uid, ANY_VALUE(report_date) AS report_date,
                  ANY_VALUE(province_state) AS province_state, ANY_VALUE(admin2) AS admin2,
                  ANY_VALUE(country_region) AS country_region, ANY_VALUE(lat) AS lat, ANY_VALUE(lon) AS lon,
                  ANY_VALUE(confirmed) AS confirmed, ANY_VALUE(deaths) AS deaths,
                  ANY_VALUE(updated_at) AS updated_at, ANY_VALUE(loaded_at) AS loaded_at
           FROM county_reports GROUP BY record_id),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date ORDER BY updated_at DESC, record_id DESC) AS pos
      FROM r)
SELECT province_state, COUNT(*) AS records, CAST(SUM(n) - COUNT(*) AS BIGINT) AS copies,
       COUNT(*) FILTER (WHERE confirmed IS NULL) AS missing_confirmed,
       COUNT(*) FILTER (WHERE confirmed < 0) AS negative_confirmed,
       COUNT(*) FILTER (WHERE deaths IS NULL) AS missing_deaths,
       COUNT(*) FILTER (WHERE admin2 IS NULL OR province_state IS NULL OR country_region IS NULL) AS missing_place,
       COUNT(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
                              OR (lat = 0.0 AND lon = 0.0)) AS bad_coords,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at)
                              >= (date_diff('day', DATE '1970-01-01', report_date) + 2) * 86400000000) AS late,
       COUNT(*) FILTER (WHERE pos > 1) AS superseded
FROM s GROUP BY province_state
"""
