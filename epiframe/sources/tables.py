"""Parquet tables of the three inputs and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTRY_SNAPSHOTS = "country_snapshots"
COUNTY_REPORTS = "county_reports"
MODEL_PREDICTIONS = "model_predictions"

COUNTRY_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("active", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("new_recovered", T.LongType()),
    T.StructField("deaths_per_100_cases", T.DoubleType()),
    T.StructField("recovered_per_100_cases", T.DoubleType()),
    T.StructField("deaths_per_100_recovered", T.DoubleType()),
    T.StructField("confirmed_last_week", T.LongType()),
    T.StructField("week_change", T.LongType()),
    T.StructField("week_pct_increase", T.DoubleType()),
    T.StructField("who_region", T.StringType()),
])

COUNTY_REPORT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("admin2", T.StringType()),
    T.StructField("province_state", T.StringType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("combined_key", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

MODEL_PREDICTION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("part_file", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    COUNTRY_SNAPSHOTS: COUNTRY_SNAPSHOT_SCHEMA,
    COUNTY_REPORTS: COUNTY_REPORT_SCHEMA,
    MODEL_PREDICTIONS: MODEL_PREDICTION_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def country_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTRY_SNAPSHOTS)


def county_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTY_REPORTS)


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_PREDICTIONS)
