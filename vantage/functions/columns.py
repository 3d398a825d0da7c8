"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or either side is NULL; negative divisors divide."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def known(x: Column) -> Column:
    """NULL for NaN, so that aggregates skip it like a missing value."""
    return F.when(~F.isnan(x), x)


def false_if_null(cond: Column) -> Column:
    """A comparison with a NULL operand counts as false."""
    return F.coalesce(cond, F.lit(False))


def utc_wall_clock(instant: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp"))


def date_midnight(d: Column) -> Column:
    """A DATE as the TIMESTAMP_NTZ of its midnight."""
    return d.cast("timestamp_ntz")