"""Country snapshot jobs against their reference SQL at sf0.01."""

import pytest

from epiframe.plans import country
from tests.oracle import assert_same_rows

CASES = [
    (country.country_rates, country.COUNTRY_RATES_SQL),
    (country.region_summary, country.REGION_SUMMARY_SQL),
    (country.total_weekly_change, country.TOTAL_WEEKLY_CHANGE_SQL),
    (country.avg_weekly_increase, country.AVG_WEEKLY_INCREASE_SQL),
    (country.avg_deaths_hundreds, country.AVG_DEATHS_HUNDREDS_SQL),
    (country.avg_recovered_hundreds, country.AVG_RECOVERED_HUNDREDS_SQL),
    (country.most_confirmed, country.MOST_CONFIRMED_SQL),
    (country.most_deaths, country.MOST_DEATHS_SQL),
    (country.most_recovered, country.MOST_RECOVERED_SQL),
    (country.highest_fatality_rate, country.HIGHEST_FATALITY_RATE_SQL),
    (country.highest_recovery_rate, country.HIGHEST_RECOVERY_RATE_SQL),
    (country.largest_weekly_change, country.LARGEST_WEEKLY_CHANGE_SQL),
    (country.top_regions_by_weekly_change, country.TOP_REGIONS_BY_WEEKLY_CHANGE_SQL),
    (country.snapshot_consistency_check, country.SNAPSHOT_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_country_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_country_job_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)
