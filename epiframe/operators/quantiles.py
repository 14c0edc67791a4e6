"""Exact medians of groups of any number and size.

Spark's ``median`` is exact but keeps every distinct value of a group in one
buffer, which fails for a few models that each hold a third of all prediction
rows. Here equal values are counted first, the distinct ones are sorted over
all tasks by group and value, and running counts tell which of them hold the
middle ranks of their group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators.ranking import running_total
from epiframe.operators.sizing import bounded_broadcast


def _join_groups(df: DataFrame, groups: DataFrame, group_cols: Sequence[str], how: str) -> DataFrame:
    """Join on the group columns, NULL groups included; a short table is broadcast."""
    renamed = bounded_broadcast(groups.withColumnsRenamed({c: f"_group_{c}" for c in group_cols}))
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return df.join(renamed, same, how).drop(*[f"_group_{c}" for c in group_cols])


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median", extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values
    for an even count); NULLs are ignored and NaN is not expected.

    ``extra`` names further aggregates over the group's rows (all rows, NULLs
    included) to return beside it; with them, groups without any value have a
    row with a NULL median.
    """
    group_cols = list(group_cols)
    values = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
              .agg(F.count("*").alias("_c")))
    ranked = running_total(values, [*group_cols, "_v"], "_c", "_upto")
    spans = ranked.groupBy(*group_cols).agg(F.min(F.col("_upto") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))

    def holds(rank: str) -> Column:
        at = F.col("_start") + F.expr(rank)
        return (F.col("_upto") - F.col("_c") <= at) & (at < F.col("_upto"))

    middle = _join_groups(ranked, spans, group_cols, "inner").groupBy(*group_cols).agg(
        ((F.max(F.when(holds("(_n - 1) div 2"), F.col("_v"))) + F.max(F.when(holds("_n div 2"), F.col("_v")))) / 2)
        .alias(out_col))
    if not extra:
        return middle
    others = df.groupBy(*group_cols).agg(*[agg.alias(name) for name, agg in extra.items()])
    return _join_groups(others, middle, group_cols, "left")
