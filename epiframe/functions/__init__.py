"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from epiframe.functions.measures import (
    absolute_error,
    fatality_rate,
    format_fixed,
    rate_per_hundred,
    recovery_rate,
    residual,
    round_measure,
    seeded_uniform,
    unix_micros,
)

__all__ = [
    "absolute_error",
    "fatality_rate",
    "format_fixed",
    "rate_per_hundred",
    "recovery_rate",
    "residual",
    "round_measure",
    "seeded_uniform",
    "unix_micros",
]
