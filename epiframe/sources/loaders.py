"""Batch loaders that keep Parquet tables current.

* ``load_county_feed``  - valid feed records appended to a table partitioned
  by report_date, invalid ones to a quarantine table with their reason;
  records already loaded are skipped, so reruns and overlapping batches
  add nothing twice.
* ``upsert_latest``     - merge valid rows into a table holding the latest
  value per (uid, report_date); only the report dates a batch touches are
  rewritten (dynamic partition overwrite), and rows are never deleted.
* ``load_snapshot_files`` - snapshot CSV files with published headers into a
  table keyed by country and snapshot date, with a quarantine.

Staged results are cut from their inputs with ``checkpoint()`` (the
session's reliable checkpoint folder) before they are written back into a
table they were read from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators.counties import LATEST_COLUMNS, is_valid, latest_per_area_day
from epiframe.operators.sizing import bounded_broadcast
from epiframe.sources.tables import COUNTRY_SNAPSHOT_SCHEMA, COUNTY_REPORT_SCHEMA


def read_table_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_by_partition(df: DataFrame, path: str, partition_col: str, tie_cols: list[str],
                       mode: str = "append") -> None:
    """Write ``df`` partitioned by ``partition_col``.

    Rows are first range-partitioned on the partition column and ``tie_cols``:
    each task then writes a contiguous band of partition values (few files),
    and one heavy value can still be split over several tasks. With mode
    ``overwrite`` only the partition values present are replaced.
    """
    writer = (df.repartitionByRange(F.col(partition_col), *[F.col(c) for c in tie_cols])
              .write.mode(mode).partitionBy(partition_col))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def rows_on_dates(existing: DataFrame, batch: DataFrame, date_col: str) -> DataFrame:
    """Rows of ``existing`` on the dates present in ``batch``.

    The batch's dates (one row per calendar day) are broadcast after a size
    check, so the semi join neither shuffles the table by date (one task per
    day) nor stops Spark from pruning the other date partitions.
    """
    return existing.join(bounded_broadcast(batch.select(date_col).distinct()), date_col, "left_semi")


# County feed ---------------------------------------------------------------

def feed_rules() -> list[tuple[str, Column]]:
    """Quarantine reasons, checked in this order; the first failing rule wins."""
    return [
        ("missing_confirmed", F.col("confirmed").isNull()),
        ("negative_confirmed", F.col("confirmed") < 0),
        ("missing_deaths", F.col("deaths").isNull()),
        ("missing_place", F.col("admin2").isNull() | F.col("province_state").isNull()
         | F.col("country_region").isNull()),
    ]


def feed_status() -> Column:
    """The first failing rule of a feed row, else ``'valid'``."""
    status = F.lit("valid")
    for name, cond in reversed(feed_rules()):
        status = F.when(cond, F.lit(name)).otherwise(status)
    return status


QUARANTINE_SCHEMA = T.StructType(COUNTY_REPORT_SCHEMA.fields + [T.StructField("status", T.StringType())])


@dataclass
class FeedTables:
    valid: str
    quarantine: str


def load_county_feed(batch: DataFrame, tables: FeedTables) -> None:
    """Append a batch of raw feed rows to the valid and quarantine tables.

    Copies in the batch collapse to one row per record_id; records already
    in either table are skipped. The new records are checkpointed once and
    both tables are appended from that copy.
    """
    spark = batch.sparkSession
    cols = [f.name for f in COUNTY_REPORT_SCHEMA.fields]
    records = batch.select(*cols).distinct()
    for path, schema in ((tables.valid, COUNTY_REPORT_SCHEMA), (tables.quarantine, QUARANTINE_SCHEMA)):
        existing = read_table_if_exists(spark, path, schema)
        if existing is not None:
            seen = rows_on_dates(existing.select("record_id", "report_date"), records, "report_date")
            records = records.join(seen, ["record_id", "report_date"], "left_anti")
    staged = records.withColumn("status", feed_status()).checkpoint()
    write_by_partition(staged.where(F.col("status") == "valid").select(*cols), tables.valid,
                       "report_date", ["record_id"])
    write_by_partition(staged.where(F.col("status") != "valid").select(*cols, "status"), tables.quarantine,
                       "report_date", ["record_id"])


def feed_statuses(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """One row per loaded record_id: uid, report_date and status."""
    parts = []
    valid = read_table_if_exists(spark, tables.valid, COUNTY_REPORT_SCHEMA)
    if valid is not None:
        parts.append(valid.select("record_id", "uid", "report_date", F.lit("valid").alias("status")))
    quarantine = read_table_if_exists(spark, tables.quarantine, QUARANTINE_SCHEMA)
    if quarantine is not None:
        parts.append(quarantine.select("record_id", "uid", "report_date", "status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Latest value per area and day ---------------------------------------------

LATEST_SCHEMA = T.StructType(
    [COUNTY_REPORT_SCHEMA[c] for c in ["uid", "report_date"] + LATEST_COLUMNS])


def upsert_latest(batch: DataFrame, table: str) -> DataFrame:
    """Merge the valid rows of ``batch`` into the latest-value table.

    Per (uid, report_date) the row with the greatest (updated_at, record_id)
    wins, so loading batches in any order, or one twice, gives the same
    table; invalid rows never replace a valid one. Returns the rewritten
    partitions' rows.
    """
    spark = batch.sparkSession
    cols = [f.name for f in LATEST_SCHEMA.fields]
    cand = latest_per_area_day(batch.where(is_valid()), LATEST_COLUMNS).select(*cols)
    existing = read_table_if_exists(spark, table, LATEST_SCHEMA)
    if existing is not None:
        cand = latest_per_area_day(cand.unionByName(rows_on_dates(existing, cand, "report_date").select(*cols)),
                                   LATEST_COLUMNS).select(*cols)
    staged = cand.checkpoint()
    write_by_partition(staged, table, "report_date", ["uid"], mode="overwrite")
    return staged


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    cols = [f.name for f in LATEST_SCHEMA.fields]
    return spark.read.schema(LATEST_SCHEMA).parquet(table).select(*cols)


# Country snapshot files ------------------------------------------------------

# Published snapshot headers, in file order, and the column each becomes.
PUBLISHED_HEADERS = [
    ("Country/Region", "country"),
    ("Confirmed", "confirmed"),
    ("Deaths", "deaths"),
    ("Recovered", "recovered"),
    ("Active", "active"),
    ("New cases", "new_cases"),
    ("New deaths", "new_deaths"),
    ("New recovered", "new_recovered"),
    ("Deaths / 100 Cases", "deaths_per_100_cases"),
    ("Recovered / 100 Cases", "recovered_per_100_cases"),
    ("Deaths / 100 Recovered", "deaths_per_100_recovered"),
    ("Confirmed last week", "confirmed_last_week"),
    ("1 week change", "week_change"),
    ("1 week % increase", "week_pct_increase"),
    ("WHO Region", "who_region"),
]

SNAPSHOT_FILE_SCHEMA = T.StructType(
    [T.StructField(header, COUNTRY_SNAPSHOT_SCHEMA[name].dataType) for header, name in PUBLISHED_HEADERS]
    + [T.StructField("snapshot_date", T.DateType())])

REQUIRED_SNAPSHOT_FIELDS = ["country", "snapshot_date", "confirmed", "deaths", "who_region"]


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot CSV files laid out as ``<path>/snapshot_date=<date>/*.csv``
    with published headers and an explicit schema (no inference); ``inf``
    reads as +Infinity. Columns are renamed to snake_case."""
    raw = (spark.read.option("header", True).option("enforceSchema", False)
           .option("positiveInf", "inf").option("negativeInf", "-inf")
           .option("pathGlobFilter", "*.csv").schema(SNAPSHOT_FILE_SCHEMA).csv(path))
    renamed = raw.select(*[F.col(f"`{h}`").alias(n) for h, n in PUBLISHED_HEADERS], "snapshot_date")
    return renamed.select(*[f.name for f in COUNTRY_SNAPSHOT_SCHEMA.fields])


def load_snapshot_files(spark: SparkSession, path: str, table: str, quarantine: str) -> None:
    """Load snapshot files into ``table`` (partitioned by snapshot_date, the
    dates present overwritten on rerun) and rows missing a required field
    into ``quarantine``. Copies of a (country, snapshot_date) load once.

    Quarantined rows of other dates stay; those without a date add up."""
    rows = read_snapshot_files(spark, path)
    missing = F.lit(False)
    for c in REQUIRED_SNAPSHOT_FIELDS:
        missing = missing | F.col(c).isNull()
    flagged = rows.withColumn("_missing", missing).checkpoint()
    write_by_partition(flagged.where(~F.col("_missing")).drop("_missing")
                       .distinct(),
                       table, "snapshot_date", ["country"], mode="overwrite")
    bad = flagged.where(F.col("_missing")).drop("_missing")
    known = read_table_if_exists(spark, quarantine, COUNTRY_SNAPSHOT_SCHEMA)
    if known is not None:
        bad = bad.unionByName(known.where(F.col("snapshot_date").isNull())).checkpoint()
    write_by_partition(bad.distinct(), quarantine, "snapshot_date", ["country"], mode="overwrite")


def read_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(COUNTRY_SNAPSHOT_SCHEMA).parquet(table)
            .select(*[f.name for f in COUNTRY_SNAPSHOT_SCHEMA.fields]))
