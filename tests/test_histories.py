"""Jobs on the county feed through time against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from epiframe.operators import histories as ops
from epiframe.plans import histories
from epiframe.sources.tables import county_reports
from tests.oracle import assert_same_rows

CASES = [
    (histories.state_epidemic_curve, histories.STATE_EPIDEMIC_CURVE_SQL),
    (histories.reconcile_country_totals, histories.RECONCILE_COUNTRY_TOTALS_SQL),
    (histories.reporting_completeness, histories.REPORTING_COMPLETENESS_SQL),
    (histories.infection_trends, histories.INFECTION_TRENDS_SQL),
    (histories.build_cleaned_counties, histories.BUILD_CLEANED_COUNTIES_SQL),
    (histories.daily_case_history, histories.DAILY_CASE_HISTORY_SQL),
    (histories.reporting_anomalies, histories.REPORTING_ANOMALIES_SQL),
    (histories.death_delay, histories.DEATH_DELAY_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), tables, sql)


def test_known_areas_never_fall_with_the_delay(spark, sf001):
    rows = histories.reporting_completeness(spark, sf001).orderBy("province_state", "report_date", "delay_days").collect()
    for one, two in zip(rows, rows[1:]):
        if (one.province_state, one.report_date) == (two.province_state, two.report_date):
            assert one.known_areas <= two.known_areas <= two.final_areas


def test_growth_does_not_depend_on_the_size_of_an_area(spark, sf0001):
    feed = county_reports(spark, sf0001)
    rates = {(r.uid, r.month): r.growth_rate for r in ops.infection_trends(feed).collect()}
    larger = ops.infection_trends(feed.withColumn("confirmed", F.col("confirmed") * 8)).collect()
    assert {(r.uid, r.month): r.growth_rate for r in larger} == pytest.approx(rates, abs=1.1e-6)


def _feed(spark, confirmed, deaths=None):
    """A feed of one made-up area with the given counts by day of the year."""
    rows = [(n, 1, "County", "State", "Country", n, c, (deaths or {}).get(n, 0)) for n, c in confirmed.items()]
    return (spark.createDataFrame(rows, "record_id long, uid long, admin2 string, province_state string, "
                                        "country_region string, day int, confirmed long, deaths long")
            .withColumn("report_date", F.date_add(F.lit("2020-12-31").cast("date"), F.col("day")))
            .withColumn("updated_at", F.col("report_date").cast("timestamp")))


def test_corrections_reach_back_and_gaps_are_filled(spark):
    rows = ops.daily_case_history(_feed(spark, {1: 10, 2: 50, 3: 20, 6: 30})).orderBy("report_date").collect()
    assert [r.confirmed for r in rows] == [10, 20, 20, 23, 26, 30]
    assert [r.new_cases for r in rows] == [None, 10, 0, 3, 3, 4]
    assert [r.reported for r in rows] == [True, True, True, False, False, True]


def test_anomalies_need_fourteen_earlier_changes(spark):
    steady = {n: 5 * n for n in range(1, 15)}
    assert ops.reporting_anomalies(_feed(spark, steady | {15: 1000})).count() == 0
    late = steady | {15: 75, 16: 1000}
    found = ops.reporting_anomalies(_feed(spark, late)).collect()
    assert [(r.change, r.usual_change, r.spread) for r in found] == [(925, 5.0, 0.0)]
    assert ops.reporting_anomalies(_feed(spark, late | {17: 1005})).count() == 1


def test_delay_of_deaths_is_found(spark):
    cases = {n: n * n + 40 * (n % 7) for n in range(1, 80)}
    deaths = {n: 2 * cases[n - 9] for n in range(10, 80)}
    row = ops.death_delay(_feed(spark, {n: cases[n] for n in range(1, 80)}, deaths).where("day >= 10 OR deaths = 0")).first()
    assert (row.delay_days, row.correlation) == (9, 1.0)
    assert row.fatality_rate == pytest.approx(200)


def test_area_without_deaths_has_no_delay_and_stops_no_other(spark):
    moving = _feed(spark, {n: n * n for n in range(1, 60)}, {n: n * n for n in range(1, 60)})
    still = _feed(spark, {n: 7 for n in range(1, 60)}).withColumn("uid", F.lit(2).cast("long"))
    rows = ops.death_delay(moving.unionByName(still)).collect()
    assert [(r.uid, r.delay_days, r.correlation, r.plain_rate) for r in rows] == [(1, 0, 1.0, 100.0)]
