"""A table of every count published per area and report date.

The table keeps one row per area, report date and moment of publication, also
when the counts were repeated unchanged. Only so can a record that arrives late
split the time before and after it correctly. ``read_count_history`` joins
unchanged counts to spans. A merge rewrites the report dates of its batch alone,
and the order of batches, or loading one again, makes no difference.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.operators.counties import valid_rows
from epiframe.sources.loaders import read_table_if_exists, rows_on_dates, write_by_partition
from epiframe.sources.tables import COUNTY_REPORT_SCHEMA

VERSION = ["uid", "report_date", "updated_at"]
VERSION_SCHEMA = type(COUNTY_REPORT_SCHEMA)(
    [COUNTY_REPORT_SCHEMA[c] for c in [*VERSION, "record_id", "confirmed", "deaths"]])


def merge_counts(batch: DataFrame, path: str) -> None:
    """Merge the valid rows of a batch of feed rows into the table at ``path``.

    Of an area's rows for one date and moment, that with the greatest record_id counts.
    """
    versions = valid_rows(batch).select(VERSION_SCHEMA.fieldNames())
    existing = read_table_if_exists(batch.sparkSession, path, VERSION_SCHEMA)
    if existing is not None:
        versions = versions.unionByName(rows_on_dates(existing, versions, "report_date"))
    merged = versions.groupBy(*VERSION).agg(
        F.max("record_id").alias("record_id"),
        *[F.max_by(c, "record_id").alias(c) for c in ("confirmed", "deaths")]).checkpoint()
    write_by_partition(merged, path, "report_date", ["uid", "updated_at"], "overwrite")


def read_count_history(spark: SparkSession, path: str) -> DataFrame:
    """Spans (uid, report_date, valid_from, valid_to, confirmed, deaths) in which
    an area's counts for a date stood unchanged; the current one has no end."""
    in_time = Window.partitionBy("uid", "report_date").orderBy("updated_at")
    counts = F.struct("confirmed", "deaths")
    changes = (spark.read.schema(VERSION_SCHEMA).parquet(path)
               .withColumn("_before", F.lag(counts).over(in_time))
               .where(~counts.eqNullSafe(F.col("_before"))))
    return changes.select("uid", "report_date", F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(in_time).alias("valid_to"), "confirmed", "deaths")


def counts_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Counts per area and report date as they were published at ``moment``."""
    return (history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
            .select("uid", "report_date", "confirmed", "deaths"))
