"""Streaming jobs: final results against SQL, restarts, arrival order."""

import os

from pyspark.sql import functions as F

from epiframe.operators.counties import clean_for_county_model
from epiframe.operators.county_model import fit_county_model
from epiframe.plans import streams
from epiframe.sources.loaders import FeedTables
from epiframe.sources.tables import COUNTY_REPORT_SCHEMA, country_snapshots, county_reports, model_predictions
from epiframe.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_rows


def _land(df, folder, name):
    """Write one landing file (a single Parquet part) into ``folder``."""
    tmp = f"{folder}/_staging_{name}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_county_feed_stream_matches_sql(spark, sf0001):
    assert_same_rows(streams.county_feed_stream(spark, sf0001), sf0001, streams.COUNTY_FEED_STREAM_SQL)


def test_county_feed_survives_restart_with_late_files_and_copies(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    _land(feed.where(F.col("loaded_at") >= "2020-10-01"), landing, "late_first")
    source = jobs.StreamSource(landing, glob="*.parquet", max_files_per_trigger=1)
    tables = FeedTables(os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine"))
    ckpt = os.path.join(scratch, "ckpt")
    jobs.county_feed_stream(spark, source, tables, ckpt).awaitTermination()
    _land(feed.where(F.col("loaded_at") < "2020-10-01"), landing, "early_second")
    _land(feed.where(F.col("report_date") < "2020-05-01"), landing, "copies_third")
    jobs.county_feed_stream(spark, source, tables, ckpt).awaitTermination()
    jobs.county_feed_stream(spark, source, tables, ckpt).awaitTermination()
    got = spark.read.schema(COUNTY_REPORT_SCHEMA).parquet(tables.valid)
    assert got.count() == got.select("record_id").distinct().count()
    assert_same_rows(got, sf0001, streams.COUNTY_FEED_STREAM_SQL)


def test_country_rankings_stream_matches_sql(spark, sf001):
    assert_same_rows(streams.stream_country_rankings(spark, sf001), sf001, streams.STREAM_COUNTRY_RANKINGS_SQL)


def test_country_rankings_do_not_depend_on_arrival_order(spark, sf001, scratch):
    snaps = country_snapshots(spark, sf001)
    results = []
    for run, order in enumerate([("a", "b"), ("b", "a")]):
        landing = os.path.join(scratch, f"landing{run}")
        parts = {"a": snaps.where(F.col("country") < "M"), "b": snaps.where(F.col("country") >= "M")}
        table = os.path.join(scratch, f"rank{run}")
        ckpt = os.path.join(scratch, f"ckpt{run}")
        for name in order:
            _land(parts[name], landing, name)
            src = jobs.StreamSource(landing, glob="*.parquet")
            jobs.country_rankings_stream(spark, src, table, ckpt).awaitTermination()
        results.append(sorted(map(tuple, jobs.read_rankings(spark, table).collect())))
    assert results[0] == results[1]


def test_model_metrics_stream_counts_files_once_across_restarts(spark, sf001, scratch):
    preds = model_predictions(spark, sf001)
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "metrics"), os.path.join(scratch, "ckpt")
    src = jobs.StreamSource(landing, glob="*.parquet")
    _land(preds.where(F.col("actual") < 500), landing, "small")
    jobs.model_metrics_stream(spark, src, table, ckpt).awaitTermination()
    jobs.model_metrics_stream(spark, src, table, ckpt).awaitTermination()
    _land(preds.where(F.col("actual") >= 500), landing, "large")
    jobs.model_metrics_stream(spark, src, table, ckpt).awaitTermination()
    assert_same_rows(jobs.read_metrics(spark, table), sf001, streams.STREAM_MODEL_METRICS_SQL)


def test_state_totals_stream_matches_sql(spark, sf0001):
    assert_same_rows(streams.stream_state_totals(spark, sf0001), sf0001, streams.STREAM_STATE_TOTALS_SQL)


def test_state_totals_take_revisions_in_any_order(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    tables = jobs.TotalsTables(os.path.join(scratch, "latest"), os.path.join(scratch, "totals"))
    ckpt = os.path.join(scratch, "ckpt")
    src = jobs.StreamSource(landing, glob="*.parquet")
    _land(feed.where(F.col("updated_at") >= "2020-07-01"), landing, "newer")
    jobs.state_totals_stream(spark, src, tables, ckpt).awaitTermination()
    _land(feed.where(F.col("updated_at") < "2020-07-01"), landing, "older")
    jobs.state_totals_stream(spark, src, tables, ckpt).awaitTermination()
    assert_same_rows(jobs.read_totals(spark, tables.totals), sf0001, streams.STREAM_STATE_TOTALS_SQL)


def test_county_feed_streams_csv_landing_files(spark, sf0001, scratch):
    # CSV keeps names exactly only with trimming off; timestamps keep microseconds.
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    feed = county_reports(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    for name, part in (("one", feed.where(F.col("report_date") < "2020-08-01")),
                       ("two", feed.where(F.col("report_date") >= "2020-07-01"))):
        (part.coalesce(1).write.option("header", True).option("timestampFormat", micros)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(landing, name)))
    source = jobs.StreamSource(os.path.join(landing, "*"), fmt="csv", glob="*.csv",
                               options={"timestampFormat": micros})
    tables = FeedTables(os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine"))
    jobs.county_feed_stream(spark, source, tables, os.path.join(scratch, "ckpt")).awaitTermination()
    got = spark.read.schema(COUNTY_REPORT_SCHEMA).parquet(tables.valid)
    assert_same_rows(got, sf0001, streams.COUNTY_FEED_STREAM_SQL)


def test_streams_read_tables_of_several_part_files(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/model_predictions.parquet")
    table.repartition(3).write.parquet(f"{scratch}/model_predictions.parquet")
    found = streams.stream_model_metrics(spark, scratch)
    assert found.count() == table.select("model").distinct().count()


def _scores(spark, scratch, name, files, model):
    """Scores after landing the files one by one, with a restart after each."""
    landing, table = os.path.join(scratch, f"landing-{name}"), os.path.join(scratch, f"scores-{name}")
    for i, df in enumerate(files):
        _land(df, landing, f"file{i}")
        for _ in range(2):
            jobs.county_scores_stream(spark, jobs.StreamSource(landing, glob="*.parquet"), model, table,
                                      os.path.join(scratch, f"ckpt-{name}"), streams.NEW_SINCE).awaitTermination()
    return {r.record_id: (r.actual, r.prediction) for r in jobs.read_scores(spark, table).collect()}


def test_new_reports_are_scored_once_by_the_saved_model(spark, sf0001, scratch):
    rows = streams.score_new_reports(spark, sf0001).collect()
    _, expected = duckdb_rows(sf0001, """
        SELECT DISTINCT record_id, CAST(confirmed AS DOUBLE) FROM county_reports
        WHERE loaded_at >= '2020-12-01' AND province_state IS NOT NULL AND admin2 IS NOT NULL AND deaths IS NOT NULL
          AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)""")
    assert sorted((r.record_id, r.actual) for r in rows) == sorted(expected)
    _, ((mean,),) = duckdb_rows(sf0001, """
        SELECT AVG(confirmed) FROM county_reports
        WHERE loaded_at < '2020-12-01' AND province_state IS NOT NULL AND admin2 IS NOT NULL AND deaths IS NOT NULL
          AND NOT isnan(lat) AND NOT isnan(lon)""")
    known = [r for r in rows if r.actual is not None]
    assert sum((r.actual - r.prediction) ** 2 for r in known) < sum((r.actual - mean) ** 2 for r in known)


def test_scores_do_not_depend_on_arrival_order_copies_or_restarts(spark, sf0001, scratch):
    feed = county_reports(spark, sf0001)
    model = os.path.join(scratch, "model")
    fit_county_model(clean_for_county_model(feed.where("loaded_at < '2020-07-01'"))
                     .withColumn("label", F.col("confirmed"))).save(model)
    parts = [feed.where("report_date < '2021-01-01'"), feed.where("report_date >= '2021-01-01'")]
    one = _scores(spark, scratch, "one", parts, model)
    two = _scores(spark, scratch, "two", [*reversed(parts), parts[0].limit(500)], model)
    assert one and one == two
