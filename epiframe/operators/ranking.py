"""Ranking helpers: top-1 per group as one aggregate, top-k per group as a
limited window.

Top-1 is ``min(struct(-measure, tie_breakers...))``: a hash aggregate with a
map-side partial step, so a group that holds a third of all rows still costs
one small buffer per task. Top-k uses ``row_number() <= k``; Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.session import checkpoint_root


def top_one(df: DataFrame, group_cols: Sequence[str], measure: str,
            label_cols: Sequence[str], largest: bool = True) -> DataFrame:
    """Per group, the row with the largest (or smallest) non-NULL ``measure``.

    Ties go to the smallest ``label_cols`` in order (strings by code point).
    Returns the group columns, the label columns and the measure.
    """
    key = -F.col(measure) if largest else F.col(measure)
    best = F.min(F.struct(key.alias("_key"), *[F.col(c) for c in label_cols],
                          F.col(measure).alias("_measure"))).alias("_best")
    return (df.where(F.col(measure).isNotNull())
            .groupBy(*group_cols).agg(best)
            .select(*group_cols, *[F.col(f"_best.{c}").alias(c) for c in label_cols],
                    F.col("_best._measure").alias(measure)))


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Number all rows 0, 1, 2, ... under ``order`` without a single-task window.

    Rows are range-partitioned and sorted, each row takes its position inside
    its partition from ``monotonically_increasing_id`` (partition index in the
    upper bits, position in the lower 33), and a table of per-partition counts,
    one row per partition, gives the offsets. The sorted rows are checkpointed
    so that positions stay fixed when a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local)
            .drop("_part", "_mono", "_offset"))


def running_total(df: DataFrame, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add up ``amount`` over all rows in the order of the columns ``order``, which
    no two rows may share, each row included, without a single-task window.

    Like ``global_row_number``: a range-partitioned copy is checkpointed, rows are
    added up within each partition, and the partitions' sums give the offsets.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("_part").agg(F.sum(amount).alias("_sum"))
               .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (spread.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.sum(amount).over(within)).drop("_part", "_offset"))
