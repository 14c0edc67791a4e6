"""Seeded splits and samples that do not depend on partitioning.

``randomSplit`` and ``rand`` draw per partition, so the same seed picks other
rows when the layout changes. Here every decision is a function of a seed
and a key (``seeded_uniform``), so copies of a record always fall on the
same side and a rerun on any layout repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions import seeded_uniform
from epiframe.operators.ranking import top_k


def split_side(seed: int, key: str | Column, train_weight: float = 0.8) -> Column:
    """``'train'`` when the key's seeded uniform is below ``train_weight``."""
    return F.when(seeded_uniform(seed, key) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                     key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test) by a seeded hash of ``key``.

    Sizes are approximate; the side of a row depends only on seed and key.
    """
    share = weights[0] / (weights[0] + weights[1])
    u = seeded_uniform(seed, key)
    return df.where(u < F.lit(share)), df.where(u >= F.lit(share))


def split_assignment(df: DataFrame, seed: int = 1234, key: str = "record_id",
                     train_weight: float = 0.8) -> DataFrame:
    """One row per distinct key with its side, ``'train'`` or ``'test'``."""
    return (df.select(key).distinct()
            .select(key, split_side(seed, key, train_weight).alias("split")))


def fold_of(seed: int, key: str | Column, folds: int) -> Column:
    """Fold number 0..folds-1 from a seeded hash of the key."""
    return F.least(F.floor(seeded_uniform(seed, key) * F.lit(folds)), F.lit(folds - 1)).cast("int")


def row_hash(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit hash of the seed and the row's values (copies hash alike)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_per_group(df: DataFrame, group_cols: Sequence[str], n: int = 500, seed: int = 42) -> DataFrame:
    """Per group, ``min(n, rows)`` rows without replacement, ranked by a seeded
    hash of each row's values and its number among its exact copies.

    So copies are drawn independently, and the result does not depend on
    partitioning. Copies are counted map-side; of the ranking, each task ships
    at most ``n`` rows a group (``WindowGroupLimit``).
    """
    cols = list(df.columns)
    copies = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    rows = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    order = [row_hash(seed, [*cols, "_copy"]).asc()] + [F.col(c).asc_nulls_last() for c in [*cols, "_copy"]]
    return top_k(rows, group_cols, order, n, rank_col="_draw").select(*cols)
