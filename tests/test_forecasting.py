"""Forecasts a week ahead: which rows they have, what they may know, how good they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.operators.forecasting import forecast_county_cases
from epiframe.sources.tables import COUNTY_REPORT_SCHEMA, county_reports
from tests.oracle import duckdb_rows

ROWS_SQL = """
WITH v AS (SELECT * FROM county_reports
           WHERE confirmed >= 0 AND deaths IS NOT NULL AND admin2 IS NOT NULL AND province_state IS NOT NULL
             AND country_region IS NOT NULL),
c AS (SELECT uid, report_date, ARG_MAX(confirmed, (updated_at, record_id)) AS confirmed FROM v GROUP BY ALL),
s AS (SELECT MIN(report_date) + CAST(FLOOR(0.8 * (MAX(report_date) - MIN(report_date))) AS INTEGER) AS cutoff FROM v)
SELECT a.uid, a.report_date + 7 AS target_date, a.confirmed, b.confirmed AS actual
FROM c a CROSS JOIN s LEFT JOIN c b ON b.uid = a.uid AND b.report_date = a.report_date + 7
WHERE a.report_date + 7 > s.cutoff
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_known_week_has_a_good_forecast(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = forecast_county_cases(county_reports(spark, tables))
    rows = found.predictions.collect()
    _, expected = duckdb_rows(tables, ROWS_SQL)
    assert sorted(map(str, (tuple(r)[:4] for r in rows))) == sorted(map(str, expected))
    pairs = [(r.actual, r.prediction) for r in rows if r.actual is not None]
    mean = sum(a for a, _ in pairs) / len(pairs)
    assert 1 - sum((a - p) ** 2 for a, p in pairs) / sum((a - mean) ** 2 for a, _ in pairs) == pytest.approx(found.r2)
    assert found.r2 > 0.99 and found.no_change_rmse > 0


def test_later_values_never_change_a_forecast(spark, sf0001):
    feed = county_reports(spark, sf0001)
    found = forecast_county_cases(feed)
    limit = found.cutoff + dt.timedelta(days=20)
    later = feed.withColumn("confirmed", F.when(F.col("report_date") > F.lit(limit), F.col("confirmed") * 3 + 17)
                            .otherwise(F.col("confirmed")))
    old = {(r.uid, r.target_date): r.prediction for r in found.predictions.collect()}
    changed = {(r.uid, r.target_date): r.prediction for r in forecast_county_cases(later).predictions.collect()}
    known = [k for k in old if k[1] - dt.timedelta(days=7) <= limit]
    assert known and all(changed[k] == pytest.approx(old[k], rel=1e-12) for k in known)


def test_short_feeds(spark):
    # A feed of one report, made up for the test.
    row = (1, 10, "C", "S", "Land", 1.0, 2.0, "key", dt.date(2020, 3, 2), 5, 1, dt.datetime(2020, 3, 2),
           dt.datetime(2020, 3, 2), "f.csv")
    feed = spark.createDataFrame([row], COUNTY_REPORT_SCHEMA)
    assert [tuple(r) for r in forecast_county_cases(feed).predictions.collect()] == [(10, dt.date(2020, 3, 9), 5, None, 5.0)]
    assert forecast_county_cases(feed.limit(0)).predictions.count() == 0
