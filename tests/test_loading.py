"""Batch loaders: results against SQL, idempotent reruns, batch order."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.plans import loading
from epiframe.sources import loaders
from epiframe.sources.tables import COUNTRY_SNAPSHOT_SCHEMA, county_reports
from tests.oracle import assert_same_rows


def test_load_county_reports_statuses(spark, sf0001):
    assert_same_rows(loading.load_county_reports(spark, sf0001), sf0001, loading.LOAD_COUNTY_REPORTS_SQL)


def test_county_load_rerun_and_overlap_add_nothing_twice(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    tables = loaders.FeedTables(os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine"))
    first = feed.where(F.col("report_date") < "2020-09-01")
    overlap = feed.where(F.col("report_date") >= "2020-06-01")
    loaders.load_county_feed(first, tables)
    loaders.load_county_feed(overlap, tables)
    loaders.load_county_feed(feed, tables)
    got = loaders.feed_statuses(spark, tables)
    assert got.count() == got.select("record_id").distinct().count()
    assert_same_rows(got, sf0001, loading.LOAD_COUNTY_REPORTS_SQL)


def test_upsert_county_latest_matches_sql(spark, sf0001):
    assert_same_rows(loading.upsert_county_latest(spark, sf0001), sf0001, loading.UPSERT_COUNTY_LATEST_SQL)


def test_upsert_batches_in_any_order_or_twice(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    late = feed.where(F.col("loaded_at") >= "2020-08-01")
    early = feed.where(F.col("loaded_at") < "2020-08-01")
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for batch in (late, early, late):
        loaders.upsert_latest(batch, a)
    for batch in (early, late):
        loaders.upsert_latest(batch, b)
    ra = sorted(map(tuple, loaders.read_latest(spark, a).collect()))
    rb = sorted(map(tuple, loaders.read_latest(spark, b).collect()))
    assert ra == rb
    assert_same_rows(loaders.read_latest(spark, a), sf0001, loading.UPSERT_COUNTY_LATEST_SQL)


def test_invalid_revision_does_not_replace_valid_value(spark, scratch):
    # Two rows of one area and day, made up for the test: the later one has no deaths.
    import datetime as dt
    from epiframe.sources.tables import COUNTY_REPORT_SCHEMA
    day = dt.date(2020, 5, 1)
    rows = [
        (1, 7, "C", "S", "L", 1.0, 1.0, "C, S, L", day, 10, 1, dt.datetime(2020, 5, 1, 8), dt.datetime(2020, 5, 1, 9), "f"),
        (2, 7, "C", "S", "L", 1.0, 1.0, "C, S, L", day, 12, None, dt.datetime(2020, 5, 1, 10), dt.datetime(2020, 5, 1, 11), "f"),
    ]
    table = os.path.join(scratch, "latest")
    loaders.upsert_latest(spark.createDataFrame(rows[:1], COUNTY_REPORT_SCHEMA), table)
    loaders.upsert_latest(spark.createDataFrame(rows[1:], COUNTY_REPORT_SCHEMA), table)
    got = loaders.read_latest(spark, table).collect()
    assert [(r["record_id"], r["confirmed"]) for r in got] == [(1, 10)]


# Snapshot files with published headers -----------------------------------------

_HEADER = ",".join(h for h, _ in loaders.PUBLISHED_HEADERS)


def _write_snapshot_files(root, rows_by_date):
    for date, lines in rows_by_date.items():
        folder = os.path.join(root, f"snapshot_date={date}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
            fh.write(_HEADER + "\n" + "\n".join(lines) + "\n")
        with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
            fh.write("not data\n")


def test_snapshot_files_load_with_quarantine_and_rerun(spark, scratch):
    # Snapshot rows made up for the test: an infinity, a copy, a row without a
    # country and a name with an accent and a comma.
    src = os.path.join(scratch, "landing")
    _write_snapshot_files(src, {
        "2020-07-26": [
            "Ardlor,100,5,0,95,3,1,0,5.0,0.0,inf,90,10,11.11,Boreal Zone",
            "Ardlor,100,5,0,95,3,1,0,5.0,0.0,inf,90,10,11.11,Boreal Zone",
            ",7,0,0,7,0,0,0,0.0,0.0,0.0,7,0,,Boreal Zone",
            '"Sào, Tomé",8,1,,,0,0,,12.5,,,8,0,,Austral Zone',
        ],
        "2020-08-02": ["Ardlor,120,6,10,104,20,1,10,5.0,8.33,60.0,100,20,20.0,Boreal Zone"],
    })
    table, quarantine = os.path.join(scratch, "snapshots"), os.path.join(scratch, "quarantine")
    loaders.load_snapshot_files(spark, src, table, quarantine)
    loaders.load_snapshot_files(spark, src, table, quarantine)
    got = {(r["country"], str(r["snapshot_date"])): r for r in loaders.read_snapshot_table(spark, table).collect()}
    assert set(got) == {("Ardlor", "2020-07-26"), ("Sào, Tomé", "2020-07-26"), ("Ardlor", "2020-08-02")}
    assert got[("Ardlor", "2020-07-26")]["deaths_per_100_recovered"] == float("inf")
    assert got[("Sào, Tomé", "2020-07-26")]["recovered"] is None
    assert [f.name for f in loaders.read_snapshot_table(spark, table).schema.fields] == \
        [f.name for f in COUNTRY_SNAPSHOT_SCHEMA.fields]
    assert spark.read.parquet(quarantine).count() == 1
    later = os.path.join(scratch, "later")
    _write_snapshot_files(later, {"2020-08-09": [",9,0,0,9,0,0,0,0.0,0.0,0.0,7,0,,Boreal Zone"],
                                  "__HIVE_DEFAULT_PARTITION__": ["Ardlor,9,0,0,9,0,0,0,0.0,0.0,0.0,7,0,,Boreal Zone"]})
    other = os.path.join(scratch, "other")
    _write_snapshot_files(other, {"__HIVE_DEFAULT_PARTITION__": ["Zura,9,0,0,9,0,0,0,0.0,0.0,0.0,7,0,,Boreal Zone"]})
    for folder in (later, other, later):
        loaders.load_snapshot_files(spark, folder, table, quarantine)
    kept = loaders.read_snapshot_table(spark, quarantine).collect()
    assert sorted((str(r["snapshot_date"]), str(r["country"])) for r in kept) == [
        ("2020-07-26", "None"), ("2020-08-09", "None"), ("None", "Ardlor"), ("None", "Zura")]


def test_snapshot_files_with_wrong_header_fail(spark, scratch):
    src = os.path.join(scratch, "landing")
    folder = os.path.join(src, "snapshot_date=2020-07-26")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(_HEADER.replace("WHO Region", "Region") + "\n" + "A,1,0,0,1,0,0,0,0,0,0,1,0,,R\n")
    with pytest.raises(Exception):
        loaders.read_snapshot_files(spark, src).collect()
