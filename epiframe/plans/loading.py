"""Loading jobs over a folder of tables: the county feed into its valid and
quarantine tables, the latest-value table per area and day, and the table of all
counts ever published.

Tables are written under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.session import run_folder
from epiframe.sources.count_history import merge_counts, read_count_history
from epiframe.sources.loaders import FeedTables, feed_statuses, load_county_feed, read_latest, upsert_latest
from epiframe.sources.tables import county_reports


def load_county_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the feed, load valid rows and quarantine the rest; one row
    per record_id with its status."""
    root = run_folder(spark, "load_county_reports")
    tables = FeedTables(valid=f"{root}/county_valid", quarantine=f"{root}/county_quarantine")
    load_county_feed(county_reports(spark, tables_dir), tables)
    return feed_statuses(spark, tables)


def upsert_county_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's valid rows into the latest-value table and return it."""
    table = f"{run_folder(spark, 'upsert_county_latest')}/county_latest"
    upsert_latest(county_reports(spark, tables_dir), table)
    return read_latest(spark, table)


def county_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the table of published counts; return the time spans
    in which each count was current."""
    table = f"{run_folder(spark, 'county_count_history')}/county_counts"
    merge_counts(county_reports(spark, tables_dir), table)
    return read_count_history(spark, table)


_VALID = """confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 0
   AND admin2 IS NOT NULL AND province_state IS NOT NULL AND country_region IS NOT NULL"""

LOAD_COUNTY_REPORTS_SQL = """
SELECT record_id, ANY_VALUE(uid) AS uid, ANY_VALUE(report_date) AS report_date,
       CASE WHEN ANY_VALUE(confirmed) IS NULL THEN 'missing_confirmed'
            WHEN ANY_VALUE(confirmed) < 0 THEN 'negative_confirmed'
            WHEN ANY_VALUE(deaths) IS NULL THEN 'missing_deaths'
            WHEN ANY_VALUE(admin2) IS NULL OR ANY_VALUE(province_state) IS NULL
                 OR ANY_VALUE(country_region) IS NULL THEN 'missing_place'
            ELSE 'valid' END AS status
FROM (SELECT DISTINCT * FROM county_reports) d GROUP BY record_id
"""

UPSERT_COUNTY_LATEST_SQL = f"""
SELECT uid, report_date, record_id, admin2, province_state, country_region, confirmed, deaths, updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, report_date ORDER BY updated_at DESC, record_id DESC) AS rn
      FROM county_reports WHERE {_VALID}) t
WHERE rn = 1
"""

COUNTY_COUNT_HISTORY_SQL = f"""
WITH versions AS (SELECT uid, report_date, updated_at, ARG_MAX(confirmed, record_id) AS c, ARG_MAX(deaths, record_id) AS d
                  FROM county_reports WHERE {_VALID} GROUP BY uid, report_date, updated_at),
changes AS (SELECT *, LAG(c) OVER w AS last_c, LAG(d) OVER w AS last_d FROM versions
            WINDOW w AS (PARTITION BY uid, report_date ORDER BY updated_at))
SELECT uid, report_date, updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY uid, report_date ORDER BY updated_at) AS valid_to, c AS confirmed, d AS deaths
FROM changes WHERE last_c IS NULL OR last_c <> c OR last_d <> d
"""
