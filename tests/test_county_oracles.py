"""County feed jobs against their reference SQL."""

import pytest

from epiframe.plans import county
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (county.clean_counties_compare, county.CLEAN_COUNTIES_COMPARE_SQL),
    (county.clean_counties_state, county.CLEAN_COUNTIES_STATE_SQL),
    (county.clean_counties_county, county.CLEAN_COUNTIES_COUNTY_SQL),
    (county.state_features, county.STATE_FEATURES_SQL),
    (county.train_test_split, county.TRAIN_TEST_SPLIT_SQL),
    (county.index_categories, county.INDEX_CATEGORIES_SQL),
    (county.county_weekly_change, county.COUNTY_WEEKLY_CHANGE_SQL),
    (county.top_counties_per_state, county.TOP_COUNTIES_PER_STATE_SQL),
    (county.state_daily_summary, county.STATE_DAILY_SUMMARY_SQL),
    (county.feed_quality_summary, county.FEED_QUALITY_SUMMARY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_county_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_county_job_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_state_area_counts_within_bound(spark, sf001):
    got = {r["province_state"]: (r["rows"], r["approx_areas"])
           for r in county.approx_state_area_counts(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT province_state, COUNT(*), COUNT(DISTINCT uid) "
                                  "FROM county_reports GROUP BY province_state")
    assert len(got) == len(exact)
    for state, rows, areas in exact:
        g_rows, g_areas = got[state]
        assert g_rows == rows
        assert abs(g_areas - areas) <= max(0.05 * areas, 2)


def test_split_test_share_near_one_fifth(spark, sf001):
    df = county.train_test_split(spark, "%s" % sf001.replace("sf0.01", "sf0.1"))
    total = df.count()
    test = df.where("split = 'test'").count()
    assert total >= 10_000
    assert abs(test / total - 0.2) <= 0.01
