"""Country snapshot jobs over a folder of tables.

Each job reads ``country_snapshots.parquet`` from ``tables_dir`` and returns
a DataFrame. The ``*_SQL`` constants state the same result in plain SQL over a
view named ``country_snapshots``; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import snapshots as ops
from epiframe.sources.tables import country_snapshots


def country_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatality and recovery rate of every country on every snapshot date."""
    return ops.country_rates(country_snapshots(spark, tables_dir))


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional totals and unweighted mean fatality rate per snapshot date."""
    return ops.region_summary(country_snapshots(spark, tables_dir))


def total_weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of stored one-week changes per snapshot date."""
    return ops.total_weekly_change(country_snapshots(spark, tables_dir))


def avg_weekly_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean one-week percentage increase per snapshot date."""
    return ops.avg_weekly_increase(country_snapshots(spark, tables_dir))


def avg_deaths_hundreds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deaths in hundreds per snapshot date."""
    return ops.avg_deaths_hundreds(country_snapshots(spark, tables_dir))


def avg_recovered_hundreds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recoveries in hundreds per snapshot date."""
    return ops.avg_recovered_hundreds(country_snapshots(spark, tables_dir))


def most_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the most confirmed cases per snapshot date."""
    return ops.most_confirmed(country_snapshots(spark, tables_dir))


def most_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the most deaths per snapshot date."""
    return ops.most_deaths(country_snapshots(spark, tables_dir))


def most_recovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the most recoveries per snapshot date."""
    return ops.most_recovered(country_snapshots(spark, tables_dir))


def highest_fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the highest fatality rate per snapshot date."""
    return ops.highest_fatality_rate(country_snapshots(spark, tables_dir))


def highest_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the highest recovery rate per snapshot date."""
    return ops.highest_recovery_rate(country_snapshots(spark, tables_dir))


def largest_weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the largest one-week rise in cases per snapshot date."""
    return ops.largest_weekly_change(country_snapshots(spark, tables_dir))


def top_regions_by_weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three regions with the highest summed weekly change per snapshot date."""
    return ops.top_regions_by_weekly_change(country_snapshots(spark, tables_dir))


def snapshot_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency flags and copy counts per country and snapshot date."""
    return ops.snapshot_consistency_check(country_snapshots(spark, tables_dir))


# Reference SQL (DuckDB dialect). Rounding goes through DECIMAL so that it acts
# on the shortest decimal form of the double, as Spark's round does.

_DISTINCT = "(SELECT DISTINCT * FROM country_snapshots)"


def _round2(expr: str) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


def _rate(num: str) -> str:
    return f"CASE WHEN confirmed > 0 THEN CAST({num} AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 ELSE 0.0 END"


COUNTRY_RATES_SQL = f"""
SELECT country, snapshot_date, who_region, confirmed, deaths, recovered,
       {_rate('deaths')} AS fatality_rate, {_rate('recovered')} AS recovery_rate
FROM {_DISTINCT} s
"""

REGION_SUMMARY_SQL = f"""
SELECT snapshot_date, who_region, COUNT(*) AS countries,
       CAST(SUM(confirmed) AS BIGINT) AS total_confirmed,
       CAST(SUM(deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(recovered) AS BIGINT) AS total_recovered,
       {_round2('AVG(' + _rate('deaths') + ')')} AS avg_fatality_rate
FROM {_DISTINCT} s
GROUP BY snapshot_date, who_region
"""

TOTAL_WEEKLY_CHANGE_SQL = f"""
SELECT snapshot_date, COUNT(*) AS countries, CAST(SUM(week_change) AS BIGINT) AS total_week_change
FROM {_DISTINCT} s GROUP BY snapshot_date
"""

AVG_WEEKLY_INCREASE_SQL = f"""
SELECT snapshot_date, COUNT(week_pct_increase) AS countries_counted,
       {_round2('AVG(week_pct_increase)')} AS avg_week_pct_increase
FROM {_DISTINCT} s GROUP BY snapshot_date
"""

AVG_DEATHS_HUNDREDS_SQL = f"""
SELECT snapshot_date, {_round2('AVG(deaths / 100.0)')} AS avg_deaths_hundreds
FROM {_DISTINCT} s GROUP BY snapshot_date
"""

AVG_RECOVERED_HUNDREDS_SQL = f"""
SELECT snapshot_date, {_round2('AVG(recovered / 100.0)')} AS avg_recovered_hundreds
FROM {_DISTINCT} s GROUP BY snapshot_date
"""


def _leader_sql(measure_expr: str, name: str) -> str:
    return f"""
WITH m AS (SELECT snapshot_date, country, {measure_expr} AS {name} FROM country_snapshots)
SELECT snapshot_date, country, {name} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY {name} DESC, country) AS rn
  FROM m WHERE {name} IS NOT NULL) t
WHERE rn = 1
"""


MOST_CONFIRMED_SQL = _leader_sql("confirmed", "confirmed")
MOST_DEATHS_SQL = _leader_sql("deaths", "deaths")
MOST_RECOVERED_SQL = _leader_sql("recovered", "recovered")
HIGHEST_FATALITY_RATE_SQL = _leader_sql(_rate("deaths"), "fatality_rate")
HIGHEST_RECOVERY_RATE_SQL = _leader_sql(_rate("recovered"), "recovery_rate")
LARGEST_WEEKLY_CHANGE_SQL = _leader_sql("week_change", "week_change")

TOP_REGIONS_BY_WEEKLY_CHANGE_SQL = f"""
WITH r AS (SELECT snapshot_date, who_region, CAST(SUM(week_change) AS BIGINT) AS total_week_change
           FROM {_DISTINCT} s GROUP BY snapshot_date, who_region)
SELECT snapshot_date, CAST(rn AS INTEGER) AS rank, who_region, total_week_change FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY total_week_change DESC, who_region) AS rn
  FROM r) t WHERE rn <= 3
"""

SNAPSHOT_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT country, snapshot_date, COUNT(*) AS copies,
                  ANY_VALUE(confirmed) AS confirmed, ANY_VALUE(deaths) AS deaths,
                  ANY_VALUE(recovered) AS recovered, ANY_VALUE(active) AS active,
                  ANY_VALUE(confirmed_last_week) AS confirmed_last_week,
                  ANY_VALUE(week_change) AS week_change
           FROM country_snapshots GROUP BY country, snapshot_date)
SELECT d.country, d.snapshot_date,
       d.week_change IS DISTINCT FROM d.confirmed - d.confirmed_last_week AS bad_week_change,
       d.recovered IS NOT NULL AND d.active IS DISTINCT FROM d.confirmed - d.deaths - d.recovered AS bad_active,
       d.confirmed_last_week IS DISTINCT FROM COALESCE(p.confirmed, 0) AS bad_last_week,
       COALESCE(d.confirmed < p.confirmed, FALSE) AS decreasing,
       d.copies
FROM d LEFT JOIN d p ON p.country = d.country AND p.snapshot_date = d.snapshot_date - 7
"""
