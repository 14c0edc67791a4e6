"""Broadcasts behind an explicit size check.

Per-model or per-day tables are tiny next to the rows they are joined to,
but a shuffle join on such a key sends each key's rows to one task: with
three models, a third of all rows each. ``bounded_broadcast`` collects the
small side once, checks its row count against a bound, and hands back a
broadcast relation built from those rows; above the bound it returns the
input unchanged, so the join falls back to Spark's own strategy (AQE
broadcasts from measured sizes, or splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast relation if it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
