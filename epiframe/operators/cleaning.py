"""Column-level cleaning steps: casts, missing values, sign filters,
projections and labels. The county cleaning profiles are built from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = {"int": T.IntegerType(), "integer": T.IntegerType(), "long": T.LongType(),
             "bigint": T.LongType(), "short": T.ShortType(), "byte": T.ByteType()}
_FRACTIONAL = {"float": T.FloatType(), "double": T.DoubleType()}


def lenient_cast(c: Column, source: T.DataType, target: str) -> Column:
    """Cast that yields NULL instead of failing on bad input.

    Text that is no whole number becomes an integer through a double, so
    ``'12.7'`` gives 12 and ``'abc'`` gives NULL.
    """
    if target in _INTEGRAL:
        if isinstance(source, T.StringType):
            whole = _INTEGRAL[target]
            return F.coalesce(c.try_cast(whole), c.try_cast(T.DoubleType()).try_cast(whole))
        return c.try_cast(_INTEGRAL[target])
    if target in _FRACTIONAL:
        return c.try_cast(_FRACTIONAL[target])
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns in place (``{"confirmed": "double", ...}``)."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({name: lenient_cast(F.col(name), schema[name], t) for name, t in types.items()})


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL, or NaN for floating-point
    columns; infinities stay."""
    cond = F.lit(False)
    for name in cols:
        cond = cond | _missing(df, name)
    return df.where(~cond)


def keep_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is >= 0 (NULL is dropped too)."""
    return df.where(F.col(col) >= 0)


def project(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns, renaming with a mapping ``{source: target}``; source
    names may contain spaces, ``/`` or ``%``."""
    if isinstance(names, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items()])
    return df.select(*[F.col(f"`{n}`") for n in names])


def with_label(df: DataFrame, col: str, label: str = "label") -> DataFrame:
    """Copy the target column into ``label`` as a double."""
    return df.withColumn(label, F.col(col).cast("double"))
