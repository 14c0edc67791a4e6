"""Jobs on the county feed through time, over a folder of tables.

The ``*_SQL`` constants state the same results for DuckDB over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import histories as ops
from epiframe.operators.restoring import restored_counties
from epiframe.session import run_folder
from epiframe.sources.tables import country_snapshots, county_reports


def state_epidemic_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per state and calendar day, reporting gaps closed."""
    return ops.state_epidemic_curve(county_reports(spark, tables_dir))


def reconcile_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published country totals beside the sums of the county feed."""
    return ops.reconcile_country_totals(country_snapshots(spark, tables_dir), county_reports(spark, tables_dir))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the final count known after 0 to 14 days, per state and date."""
    return ops.reporting_completeness(county_reports(spark, tables_dir))


def infection_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily growth rate and doubling time per area and month."""
    return ops.infection_trends(county_reports(spark, tables_dir))


def build_cleaned_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned county table of the model jobs, written and read back."""
    table = f"{run_folder(spark, 'build_cleaned_counties')}/cleaned_counties"
    restored_counties(county_reports(spark, tables_dir)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def daily_case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily counts per area that never fall, written and read back."""
    table = f"{run_folder(spark, 'daily_case_history')}/daily_cases"
    ops.daily_case_history(county_reports(spark, tables_dir)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def reporting_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose new cases are out of proportion to the area's recent days."""
    return ops.reporting_anomalies(county_reports(spark, tables_dir))


def death_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days by which deaths trail cases per area, and the fatality rate at that delay."""
    return ops.death_delay(county_reports(spark, tables_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

_VALID = """confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
   AND admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL"""


def _last_counts(place: str, dates: str) -> str:
    """Every area's last counts up to each of the dates."""
    return f"""
SELECT d.{place}, d.day, v.uid, v.confirmed, v.deaths,
       ROW_NUMBER() OVER (PARTITION BY d.{place}, d.day, v.uid
                          ORDER BY v.report_date DESC, v.updated_at DESC, v.record_id DESC) AS pos
FROM {dates} d JOIN valid v ON v.{place} = d.{place} AND v.report_date <= d.day
"""


STATE_EPIDEMIC_CURVE_SQL = f"""
WITH valid AS (SELECT * FROM county_reports WHERE {_VALID}),
days AS (SELECT province_state, CAST(UNNEST(generate_series(MIN(report_date),
                  (SELECT MAX(report_date) FROM valid), INTERVAL 1 DAY)) AS DATE) AS day
         FROM valid GROUP BY province_state),
sums AS (SELECT province_state, day, COUNT(*) AS areas, SUM(confirmed) AS c, SUM(deaths) AS d
         FROM ({_last_counts('province_state', 'days')}) l WHERE pos = 1 GROUP BY province_state, day),
news AS (SELECT *, c - LAG(c) OVER w AS nc, d - LAG(d) OVER w AS nd FROM sums
         WINDOW w AS (PARTITION BY province_state ORDER BY day))
SELECT province_state, day AS report_date, areas, CAST(c AS BIGINT) AS total_confirmed,
       CAST(d AS BIGINT) AS total_deaths, CAST(nc AS BIGINT) AS new_cases, CAST(nd AS BIGINT) AS new_deaths,
       AVG(nc) OVER (PARTITION BY province_state ORDER BY day ROWS 6 PRECEDING) AS avg_new_cases
FROM news
"""

RECONCILE_COUNTRY_TOTALS_SQL = f"""
WITH valid AS (SELECT * FROM county_reports WHERE {_VALID}),
days AS (SELECT country_region, day
         FROM (SELECT country AS country_region FROM country_snapshots UNION SELECT country_region FROM valid) c,
              (SELECT DISTINCT snapshot_date AS day FROM country_snapshots) d),
sums AS (SELECT country_region, day, COUNT(*) AS areas, CAST(SUM(confirmed) AS BIGINT) AS total
         FROM ({_last_counts('country_region', 'days')}) l WHERE pos = 1 GROUP BY country_region, day),
published AS (SELECT DISTINCT country, snapshot_date, confirmed FROM country_snapshots)
SELECT d.country_region AS country, d.day AS snapshot_date, p.confirmed AS snapshot_confirmed,
       COALESCE(s.areas, 0) AS feed_areas, s.total AS feed_confirmed, s.total - p.confirmed AS difference,
       CASE WHEN p.confirmed <> 0 THEN CAST(s.total - p.confirmed AS DOUBLE) / p.confirmed * 100 END AS difference_pct
FROM days d LEFT JOIN sums s ON s.country_region = d.country_region AND s.day = d.day
LEFT JOIN published p ON p.country = d.country_region AND p.snapshot_date = d.day
"""

REPORTING_COMPLETENESS_SQL = f"""
WITH valid AS (SELECT *, UNNEST([0, 1, 3, 7, 14, 100000]) AS n FROM county_reports WHERE {_VALID}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY province_state, uid, report_date, n
                                        ORDER BY updated_at DESC, record_id DESC) AS pos
           FROM valid
           WHERE n = 100000 OR epoch_us(loaded_at)
             < (date_diff('day', DATE '1970-01-01', report_date) + n + 1) * 86400000000),
sums AS (SELECT province_state, report_date, n, COUNT(*) AS areas, CAST(SUM(confirmed) AS BIGINT) AS total
         FROM ranked WHERE pos = 1 GROUP BY province_state, report_date, n)
SELECT f.province_state, f.report_date, CAST(d.n AS INTEGER) AS delay_days, COALESCE(k.areas, 0) AS known_areas,
       COALESCE(k.total, 0) AS known_confirmed, f.areas AS final_areas, f.total AS final_confirmed,
       CASE WHEN f.total <> 0 THEN CAST(COALESCE(k.total, 0) AS DOUBLE) / f.total END AS completeness
FROM sums f CROSS JOIN (SELECT UNNEST([0, 1, 3, 7, 14]) AS n) d
LEFT JOIN sums k ON k.province_state = f.province_state AND k.report_date = f.report_date AND k.n = d.n
WHERE f.n = 100000
"""

INFECTION_TRENDS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date
                                              ORDER BY updated_at DESC, record_id DESC) AS pos
                 FROM county_reports WHERE {_VALID}) t WHERE pos = 1 AND confirmed > 0),
rates AS (SELECT uid, CAST(date_trunc('month', report_date) AS DATE) AS month, COUNT(*) AS days,
                 CAST(ROUND(CAST(regr_slope(LN(confirmed), day(report_date)) AS DECIMAL(38, 15)), 6) AS DOUBLE) AS rate
          FROM cur GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT uid, month, days, rate AS growth_rate, CASE WHEN rate > 0 THEN LN(2) / rate END AS doubling_days FROM rates
"""

BUILD_CLEANED_COUNTIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM county_reports),
c AS (SELECT *, COALESCE(CAST(lat AS VARCHAR) <> 'nan' AND CAST(lon AS VARCHAR) <> 'nan', FALSE) AS located FROM r),
f AS (SELECT record_id, uid, admin2, province_state, country_region, lat, lon, report_date, confirmed, deaths, located,
        (SELECT d.admin2 FROM c d WHERE d.uid = c.uid AND d.admin2 IS NOT NULL
         ORDER BY d.updated_at DESC, d.record_id DESC LIMIT 1) AS admin2_2,
        (SELECT d.province_state FROM c d WHERE d.uid = c.uid AND d.province_state IS NOT NULL
         ORDER BY d.updated_at DESC, d.record_id DESC LIMIT 1) AS state_2,
        (SELECT d.lat FROM c d WHERE d.uid = c.uid AND d.located
         ORDER BY d.updated_at DESC, d.record_id DESC LIMIT 1) AS lat_2,
        (SELECT d.lon FROM c d WHERE d.uid = c.uid AND d.located
         ORDER BY d.updated_at DESC, d.record_id DESC LIMIT 1) AS lon_2
      FROM c WHERE confirmed >= 0 AND deaths IS NOT NULL)
SELECT * FROM (
  SELECT record_id, uid, COALESCE(admin2, admin2_2) AS admin2, COALESCE(province_state, state_2) AS province_state,
         country_region, CASE WHEN located THEN lat ELSE lat_2 END AS lat, CASE WHEN located THEN lon ELSE lon_2 END AS lon,
         report_date, confirmed, deaths,
         admin2 IS NULL OR province_state IS NULL OR NOT located AS restored
  FROM f) t
WHERE admin2 IS NOT NULL AND province_state IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

_CURRENT = f"""
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date ORDER BY updated_at DESC, record_id DESC) AS pos
               FROM county_reports WHERE {_VALID}) t WHERE pos = 1
"""

DAILY_CASE_HISTORY_SQL = f"""
WITH cur AS ({_CURRENT}),
low AS (SELECT uid, report_date, MIN(confirmed) OVER w AS c, MIN(deaths) OVER w AS d FROM cur
        WINDOW w AS (PARTITION BY uid ORDER BY report_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
days AS (SELECT uid, CAST(UNNEST(generate_series(MIN(report_date), MAX(report_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM low GROUP BY uid),
line AS (SELECT d.uid, d.day, a.c, a.d, b.c - a.c AS c_rise, b.d - a.d AS d_rise,
                d.day - a.report_date AS n, GREATEST(b.report_date - a.report_date, 1) AS span
         FROM days d ASOF JOIN low a ON a.uid = d.uid AND d.day >= a.report_date
         ASOF JOIN low b ON b.uid = d.uid AND d.day <= b.report_date),
filled AS (SELECT uid, day AS report_date, c + c_rise * n // span AS confirmed, d + d_rise * n // span AS deaths,
                  n = 0 AS reported FROM line)
SELECT uid, report_date, confirmed, deaths, confirmed - LAG(confirmed) OVER w AS new_cases,
       deaths - LAG(deaths) OVER w AS new_deaths, reported
FROM filled WINDOW w AS (PARTITION BY uid ORDER BY report_date)
"""

REPORTING_ANOMALIES_SQL = f"""
WITH cur AS ({_CURRENT}),
changes AS (SELECT a.uid, a.report_date, a.confirmed, a.confirmed - b.confirmed AS change
            FROM cur a JOIN cur b ON b.uid = a.uid AND b.report_date = a.report_date - 1),
recent AS (SELECT *, LIST(change) OVER (PARTITION BY uid ORDER BY report_date
                                        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS l FROM changes),
usual AS (SELECT *, list_aggregate(l, 'median') AS usual_change FROM recent WHERE len(l) = 14),
spreads AS (SELECT *, list_aggregate([abs(x - usual_change) for x in l], 'median') AS spread FROM usual)
SELECT uid, report_date, confirmed, change, usual_change, spread FROM spreads
WHERE abs(change - usual_change) > 8 * GREATEST(spread, 1)
"""

DEATH_DELAY_SQL = f"""
WITH cur AS ({_CURRENT}),
pairs AS (SELECT a.uid, CAST(a.report_date - b.report_date AS INTEGER) AS delay_days, a.deaths AS d, b.confirmed AS c
          FROM cur a JOIN cur b ON b.uid = a.uid AND b.report_date BETWEEN a.report_date - 28 AND a.report_date),
delays AS (SELECT uid, delay_days, CAST(SUM(d) AS DOUBLE) / NULLIF(SUM(c), 0) * 100 AS rate,
                  CASE WHEN COUNT(*) >= 30 AND MIN(d) < MAX(d) AND MIN(c) < MAX(c)
                       THEN CAST(ROUND(CAST(corr(d, c) AS DECIMAL(38, 15)), 6) AS DOUBLE) END AS correlation
           FROM pairs GROUP BY uid, delay_days),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid ORDER BY correlation DESC, delay_days) AS pos
           FROM delays WHERE correlation IS NOT NULL)
SELECT r.uid, r.delay_days, r.correlation, r.rate AS fatality_rate, p.rate AS plain_rate
FROM ranked r LEFT JOIN delays p ON p.uid = r.uid AND p.delay_days = 0 WHERE r.pos = 1
"""
