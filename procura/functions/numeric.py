"""Guarded arithmetic that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, fractional days floored: one hour
    early is -1, one hour late is 0. Exact integer arithmetic on microseconds;
    null when either side is null."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when either side is null or
    the denominator is zero."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def sum_or_zero(col: Column) -> Column:
    """Sum over non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def double_sum_or_zero(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def null_if_nan(col: Column) -> Column:
    """NaN compares above every number and poisons sums in Spark; treat it
    as missing."""
    return F.nanvl(col, F.lit(None).cast("double"))
