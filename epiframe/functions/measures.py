"""Scalar measures: case rates, prediction errors, rounding, formatting and a
seeded uniform number derived from a key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_per_hundred(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator * 100`` when the denominator is above 0, else 0.0.

    A zero, negative or NULL denominator gives 0.0 even when the numerator is
    NULL; a NULL numerator over a positive denominator gives NULL.
    """
    n, d = _col(numerator), _col(denominator)
    return (F.when(d > 0, n.cast("double") / d.cast("double") * F.lit(100.0))
            .otherwise(F.lit(0.0)))


def fatality_rate(deaths: ColumnOrName = "deaths",
                  confirmed: ColumnOrName = "confirmed") -> Column:
    """Deaths per hundred confirmed cases (0.0 without confirmed cases)."""
    return rate_per_hundred(deaths, confirmed)


def recovery_rate(recovered: ColumnOrName = "recovered",
                  confirmed: ColumnOrName = "confirmed") -> Column:
    """Recoveries per hundred confirmed cases (0.0 without confirmed cases)."""
    return rate_per_hundred(recovered, confirmed)


def residual(actual: ColumnOrName = "actual",
             prediction: ColumnOrName = "prediction") -> Column:
    """Signed error, prediction minus actual: positive means over-prediction."""
    return _col(prediction) - _col(actual)


def absolute_error(actual: ColumnOrName = "actual",
                   prediction: ColumnOrName = "prediction") -> Column:
    """Size of the prediction error, ``|actual - prediction|``."""
    return F.abs(_col(actual) - _col(prediction))


def round_measure(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of the double.

    Spark's ``round`` reads a double through its shortest decimal string, so
    1.005 rounds to 1.01 and 0.125 to 0.13.
    """
    return F.round(_col(c), digits)


def format_fixed(c: ColumnOrName, digits: int = 6, null_text: str = "NULL") -> Column:
    """Fixed notation with ``digits`` decimals and no thousands separator.

    The value is rounded half away from zero first; adding 0.0 turns a
    rounded negative zero into zero. NULL prints as ``null_text``.
    """
    value = _col(c).cast("double")
    rounded = F.round(value, digits) + F.lit(0.0)
    # format_string renders NULL as the text "null", so NULL is handled first.
    return F.when(value.isNull(), F.lit(null_text)).otherwise(F.format_string(f"%.{digits}f", rounded))


def seeded_uniform(seed: int, key: ColumnOrName) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key`` alone.

    The first 8 hex digits of ``md5("<seed>:<key>")`` divided by 2^32. It does
    not depend on partitioning or row order, and DuckDB can compute the same
    value. A NULL key hashes the text ``"<seed>"``, which no key can produce.
    """
    text = F.coalesce(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def unix_micros(moment: dt.datetime) -> int:
    """Microseconds since 1970 of a UTC time without a zone, whatever the session's zone."""
    return (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
