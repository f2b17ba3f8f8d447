"""Data-quality flags. Each rule adds a boolean column and never drops a
row; a comparison with a missing operand is false, never null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.schemas import ISSUE_FLAGS

# Inspection outcomes that count as a rejection for the defect check.
REJECTED_STATUSES = ("Rejected", "Rejection")
# As first written, only this spelling was tested for the defect check.
LITERAL_REJECTED_STATUSES = ("Rejection",)


def _flag(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def quality_flag_columns(literal: bool = False, issue_flags: Sequence[str] = ISSUE_FLAGS) -> dict[str, Column]:
    """The eleven flags as named expressions, in Silver order."""
    rejected = LITERAL_REJECTED_STATUSES if literal else REJECTED_STATUSES
    flags = {
        "quantity_issue": _flag(F.col("quantity_received") > F.col("quantity_ordered")),
        "invalid_unit_cost": _flag(F.col("unit_cost") <= 0),
        "invalid_shipping_cost": _flag(F.col("shipping_cost") < 0),
        "date_issue": _flag(F.col("actual_delivery") < F.col("order_date")),
        "is_delayed": _flag(F.col("actual_delivery") > F.col("expected_delivery")),
        "supplier_missing": F.col("supplier_name").isNull(),
        "warehouse_missing": F.col("warehouse_city").isNull(),
        "product_missing": F.col("product_name").isNull(),
        "defect_mismatch": _flag(F.col("inspection_status").isin(*rejected) & (F.col("defect_count") == 0)),
        "inspection_failed": _flag(F.col("inspection_status") == "Rejected"),
    }
    any_issue = F.lit(False)
    for name in issue_flags:
        any_issue = any_issue | flags[name]
    flags["has_quality_issue"] = any_issue
    return flags


def add_quality_flags(df: DataFrame, literal: bool = False, issue_flags: Sequence[str] = ISSUE_FLAGS) -> DataFrame:
    """Append the eleven flags; ``has_quality_issue`` is the OR of
    ``issue_flags`` (every flag except ``warehouse_missing`` by default)."""
    return df.withColumns(quality_flag_columns(literal, issue_flags))


def add_flag(df: DataFrame, name: str, literal: bool = False) -> DataFrame:
    """Append one flag by name (see :func:`quality_flag_columns`)."""
    return df.withColumn(name, quality_flag_columns(literal)[name])


def flag_quantity(df: DataFrame) -> DataFrame:
    """``quantity_issue``: more received than ordered."""
    return add_flag(df, "quantity_issue")


def flag_unit_cost(df: DataFrame) -> DataFrame:
    """``invalid_unit_cost``: zero or negative unit cost."""
    return add_flag(df, "invalid_unit_cost")


def flag_shipping_cost(df: DataFrame) -> DataFrame:
    """``invalid_shipping_cost``: negative shipping cost (zero is valid)."""
    return add_flag(df, "invalid_shipping_cost")


def flag_date_order(df: DataFrame) -> DataFrame:
    """``date_issue``: delivered before it was ordered."""
    return add_flag(df, "date_issue")


def flag_delayed(df: DataFrame) -> DataFrame:
    """``is_delayed``: delivered after the promised time (full timestamps)."""
    return add_flag(df, "is_delayed")


def flag_missing_names(df: DataFrame) -> DataFrame:
    """``supplier_missing``, ``warehouse_missing``, ``product_missing``."""
    flags = quality_flag_columns()
    return df.withColumns({n: flags[n] for n in ("supplier_missing", "warehouse_missing", "product_missing")})


def flag_inspection(df: DataFrame) -> DataFrame:
    """``inspection_failed``: inspection status ``Rejected``."""
    return add_flag(df, "inspection_failed")


def flag_defect_mismatch(df: DataFrame, literal: bool = False) -> DataFrame:
    """``defect_mismatch``: rejected with no defect recorded."""
    return add_flag(df, "defect_mismatch", literal)


def flag_any_issue(df: DataFrame, flags: Sequence[str] = ISSUE_FLAGS) -> DataFrame:
    """``has_quality_issue``: OR of the given flag columns already on ``df``."""
    any_issue = F.lit(False)
    for name in flags:
        any_issue = any_issue | F.col(name)
    return df.withColumn("has_quality_issue", any_issue)
