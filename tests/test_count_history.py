"""The table of published counts: against SQL, late records, order of batches."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from epiframe.plans import loading
from epiframe.sources.count_history import counts_as_of, merge_counts, read_count_history
from epiframe.sources.tables import county_reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(loading.county_count_history(spark, tables), tables, loading.COUNTY_COUNT_HISTORY_SQL)


def test_batches_in_any_order_and_twice(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    path = f"{scratch}/counts"
    odd = F.col("record_id") % 2 == 1
    for batch in (feed.where(odd), feed.where(~odd), feed.where(odd), feed.limit(0)):
        merge_counts(batch, path)
    assert_same_rows(read_count_history(spark, path), sf0001, loading.COUNTY_COUNT_HISTORY_SQL)


def _published(spark, *rows):
    """Made-up feed rows of one area for one date: record_id, hour of publication, count."""
    return spark.createDataFrame(
        [(n, 1, "County", "State", "Country", datetime(2021, 1, 2).date(), datetime(2021, 1, 2, hour), count, 0)
         for n, hour, count in rows],
        "record_id long, uid long, admin2 string, province_state string, country_region string, report_date date, "
        "updated_at timestamp, confirmed long, deaths long")


def test_a_late_record_splits_a_span_of_repeated_counts(spark, scratch):
    path = f"{scratch}/counts"

    def spans():
        return [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.confirmed)
                for r in read_count_history(spark, path).orderBy("valid_from").collect()]

    merge_counts(_published(spark, (1, 1, 10), (2, 5, 10), (3, 8, 30)), path)
    assert spans() == [(1, 8, 10), (8, None, 30)]
    merge_counts(_published(spark, (4, 3, 20)), path)
    assert spans() == [(1, 3, 10), (3, 5, 20), (5, 8, 10), (8, None, 30)]
    history = read_count_history(spark, path)
    assert [counts_as_of(history, datetime(2021, 1, 2, hour)).first() and
            counts_as_of(history, datetime(2021, 1, 2, hour)).first().confirmed for hour in (0, 3, 5, 9)] == [None, 20, 10, 30]
