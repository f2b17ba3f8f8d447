"""The Gold star schema: dimensions, calendar and fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.dates import date_key, midnight
from procura.functions.numeric import ratio_or_zero
from procura.schemas import DATE_COLUMNS, DIMENSIONS, FACT_COLUMNS


def dimension(silver: DataFrame, name: str) -> DataFrame:
    """Distinct (key, attributes) tuples of dimension ``name``; natural keys,
    no history, null keys and null attributes kept as values."""
    return silver.select(*DIMENSIONS[name]).distinct()


def dim_supplier(silver: DataFrame) -> DataFrame:
    return dimension(silver, "dim_supplier")


def dim_product(silver: DataFrame) -> DataFrame:
    return dimension(silver, "dim_product")


def dim_warehouse(silver: DataFrame) -> DataFrame:
    return dimension(silver, "dim_warehouse")


def date_bounds(silver: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """First and last day touched by any of ``columns``, at midnight; both
    null when there is no date. One scan, one global aggregate."""
    cols = [F.col(c) for c in columns]
    lo = F.least(*cols) if len(cols) > 1 else cols[0]
    hi = F.greatest(*cols) if len(cols) > 1 else cols[0]
    return silver.agg(midnight(F.min(lo)).alias("first_day"), midnight(F.max(hi)).alias("last_day"))


def calendar(bounds: DataFrame) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` inclusive, with the
    calendar attributes. The week is the ISO-8601 week paired with the
    calendar year (2024-12-30 is year 2024, week 1). Empty without bounds.

    The day count follows the date range, not the data volume.
    """
    lo, hi = F.to_date("first_day"), F.to_date("last_day")
    # One row per calendar year first, spread over the cluster, then the
    # days of each year: no single task generates a long range alone.
    years = bounds.select(
        lo.alias("lo"), hi.alias("hi"), F.explode(F.when(lo <= hi, F.sequence(F.year(lo), F.year(hi)))).alias("y")
    ).repartition("y")
    start = F.greatest(F.make_date("y", F.lit(1), F.lit(1)), F.col("lo"))
    end = F.least(F.make_date("y", F.lit(12), F.lit(31)), F.col("hi"))
    days = years.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_id"),
        d.cast("timestamp_ntz").alias("date"),
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def dim_date(silver: DataFrame) -> DataFrame:
    return calendar(date_bounds(silver))


def fact_procurement(silver: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row per Silver row with natural keys, the ``yyyyMMdd`` date key
    and the defect rate (0 when undefined, not capped). A projection only:
    no join, no filter, no shuffle. ``columns`` limits the fact to these
    columns; ``silver`` then needs no others than they are made of."""
    derived = {
        "date_id": date_key(F.col("order_date")),
        "defect_rate": ratio_or_zero(F.col("defect_count"), F.col("quantity_received")),
    }
    return silver.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


date_spine = calendar


def add_date_key(df: DataFrame) -> DataFrame:
    """``date_id``: the order date as a ``yyyyMMdd`` integer, null stays null."""
    return df.withColumn("date_id", date_key(F.col("order_date")))


def add_defect_rate(df: DataFrame) -> DataFrame:
    """``defect_rate``: defects over quantity received, 0 when undefined."""
    return df.withColumn("defect_rate", ratio_or_zero(F.col("defect_count"), F.col("quantity_received")))
