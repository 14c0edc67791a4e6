"""Structured Streaming jobs over landing folders of files.

Every job reads files with an explicit schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with an idempotent
merge, so a restart that replays the last micro-batch changes nothing:

* ``county_feed_stream``      - feed files into the valid and quarantine
  tables (records already loaded are skipped; late rows are kept).
* ``country_rankings_stream`` - the three largest weekly risers per snapshot
  date, merged into a table partitioned by snapshot_date.
* ``model_metrics_stream``    - per-model R-squared and RMSE from a stateful
  streaming aggregate; each batch replaces the updated models' rows.
* ``county_scores_stream``    - predictions of a saved county model for records
  loaded since a given time; each batch has a folder of its own, which a replay
  replaces.
* ``state_totals_stream``     - latest value per area and day merged into a
  state table, then totals recomputed for the report dates a batch touched.

Jobs run with ``trigger(availableNow=True)`` by default: each start takes
what has landed and stops; start again later to pick up new files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiframe.operators.cleaning import drop_missing
from epiframe.operators.county_model import load_county_model
from epiframe.operators.ranking import top_k
from epiframe.operators.sizing import bounded_broadcast
from epiframe.sources.loaders import (FeedTables, rows_on_dates, load_county_feed, read_latest,
                                      read_table_if_exists, upsert_latest, write_by_partition)
from epiframe.functions import unix_micros
from epiframe.sources.tables import COUNTRY_SNAPSHOT_SCHEMA, COUNTY_REPORT_SCHEMA, MODEL_PREDICTION_SCHEMA


@dataclass
class StreamSource:
    """A landing folder of files: its path, file format, name filter and
    reader options (for CSV, say, a ``timestampFormat``)."""
    path: str
    fmt: str = "parquet"
    glob: str | None = None
    max_files_per_trigger: int | None = None
    options: dict[str, str] | None = None


def _read_stream(spark: SparkSession, source: StreamSource, schema: T.StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).format(source.fmt)
    if source.fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    for key, value in (source.options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source.path)


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# County feed -----------------------------------------------------------------

def county_feed_stream(spark: SparkSession, source: StreamSource, tables: FeedTables, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Ingest feed files into the valid and quarantine tables."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        load_county_feed(batch, tables)
    return _start(_read_stream(spark, source, COUNTY_REPORT_SCHEMA), handle, checkpoint,
                  available_now=available_now)


# Country rankings ------------------------------------------------------------------

RANKING_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("week_change", T.LongType()),
])


def merge_rankings(batch: DataFrame, table: str, k: int = 3) -> None:
    """Merge a batch of snapshot rows into the per-date top-``k`` table.

    The top k of all rows equals the top k of (the stored top k plus the new
    rows), so only the dates a batch touches are recomputed and rewritten.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col("week_change").isNotNull()).select("snapshot_date", "country", "week_change")
    existing = read_table_if_exists(spark, table, RANKING_SCHEMA)
    if existing is not None:
        rows = rows.unionByName(rows_on_dates(existing, rows, "snapshot_date")
                                .select("snapshot_date", "country", "week_change"))
    rows = rows.distinct()
    ranked = top_k(rows, ["snapshot_date"], [F.col("week_change").desc(), F.col("country").asc()], k)
    staged = ranked.select(*[f.name for f in RANKING_SCHEMA.fields]).checkpoint()
    write_by_partition(staged, table, "snapshot_date", ["rank"], mode="overwrite")


def country_rankings_stream(spark: SparkSession, source: StreamSource, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the three largest weekly risers per snapshot date current."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_rankings(batch, table)
    return _start(_read_stream(spark, source, COUNTRY_SNAPSHOT_SCHEMA), handle, checkpoint,
                  available_now=available_now)


def read_rankings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RANKING_SCHEMA).parquet(table).select(*[f.name for f in RANKING_SCHEMA.fields])


# Model metrics ---------------------------------------------------------------------

METRICS_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("model", T.StringType()),
])


def model_metrics_stream(spark: SparkSession, source: StreamSource, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-model rows, R-squared and RMSE over every prediction row seen.

    The aggregate (count, sum of squared errors, variance of the label) is
    kept in the checkpointed state store, so files are counted once across
    restarts; each batch rewrites only the models it updated.
    """
    preds = _read_stream(spark, source, MODEL_PREDICTION_SCHEMA)
    err = F.col("prediction") - F.col("actual")
    agg = (preds.groupBy("model")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"),
                F.var_pop("actual").alias("var_actual")))

    def handle(batch: DataFrame, _epoch: int) -> None:
        sst = F.col("var_actual") * F.col("rows")
        out = batch.select("rows", F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
                           F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"), "model")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("model").parquet(table))
    return _start(agg, handle, checkpoint, output_mode="update", available_now=available_now)


def read_metrics(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(table).select("model", "rows", "r2", "rmse")


# State totals ----------------------------------------------------------------------

TOTALS_SCHEMA = T.StructType([
    T.StructField("province_state", T.StringType()),
    T.StructField("areas", T.LongType()),
    T.StructField("total_confirmed", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("report_date", T.DateType()),
])


@dataclass
class TotalsTables:
    latest: str
    totals: str


def merge_state_totals(batch: DataFrame, tables: TotalsTables) -> None:
    """Merge a batch into the latest-value table, then recompute the state
    totals of every report date the batch touched from that table."""
    spark = batch.sparkSession
    touched = bounded_broadcast(upsert_latest(batch, tables.latest).select("report_date").distinct())
    latest = read_latest(spark, tables.latest).join(touched, "report_date", "left_semi")
    totals = (latest.groupBy("province_state", "report_date")
              .agg(F.count(F.lit(1)).alias("areas"), F.sum("confirmed").alias("total_confirmed"),
                   F.sum("deaths").alias("total_deaths")))
    write_by_partition(totals.select(*[f.name for f in TOTALS_SCHEMA.fields]), tables.totals,
                       "report_date", ["province_state"], mode="overwrite")


def state_totals_stream(spark: SparkSession, source: StreamSource, tables: TotalsTables, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep state totals per report date current as feed rows and revisions
    arrive, however late."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_state_totals(batch, tables)
    return _start(_read_stream(spark, source, COUNTY_REPORT_SCHEMA), handle, checkpoint,
                  available_now=available_now)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(TOTALS_SCHEMA).parquet(table)
            .select("province_state", "report_date", "areas", "total_confirmed", "total_deaths"))


# Scores of new county records --------------------------------------------------------

SCORES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

MODEL_INPUTS = ["province_state", "admin2", "lat", "lon", "deaths"]


def county_scores_stream(spark: SparkSession, source: StreamSource, model_folder: str, table: str, checkpoint: str,
                         since: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Score records loaded at or after ``since`` (UTC) that have all inputs of the
    county model saved in ``model_folder``. A new checkpoint needs a new table."""
    model = load_county_model(spark, model_folder)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = drop_missing(batch.where(F.unix_micros("loaded_at") >= unix_micros(since)), MODEL_INPUTS)
        rows = fresh.select("record_id", F.col("confirmed").cast("double").alias("actual"), "province_state", "admin2",
                            "lat", "lon", F.col("deaths").cast("double").alias("deaths")).distinct()
        model.predict(rows).select("record_id", "actual", "prediction").write.mode("overwrite").parquet(f"{table}/batch={epoch}")
    return _start(_read_stream(spark, source, COUNTY_REPORT_SCHEMA), handle, checkpoint, available_now=available_now)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per scored record; equal records get equal scores, whatever batch they came in."""
    scores = read_table_if_exists(spark, table, SCORES_SCHEMA)
    return (spark.createDataFrame([], SCORES_SCHEMA) if scores is None
            else scores.select(*SCORES_SCHEMA.fieldNames()).distinct())
