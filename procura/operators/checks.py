"""Integrity checks, profiles and the gates that stop a publish.

Checks return small report DataFrames; gates evaluate a check and raise
:class:`GateError` before any Gold table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.cleaning import record_hashes
from procura.operators.findings import describe_findings
from procura.operators.quality import add_quality_flags
from procura.schemas import DIMENSIONS, FLAG_COLUMNS, ORDER_COLUMNS


class GateError(RuntimeError):
    """A publish gate failed; nothing downstream may be written."""


def _count_if(predicate) -> F.Column:
    return F.count_if(predicate).cast("bigint")


KEY_COLUMNS = ("supplier_id", "product_id", "warehouse_id")


def null_key_check(silver: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows with a null supplier, product or warehouse id (empty text is a
    value), and whether all counts are zero. One global aggregate."""
    counted = silver.agg(*[_count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys])
    passed = F.lit(True)
    for k in keys:
        passed = passed & (F.col(f"null_{k}") == 0)
    return counted.withColumn("passed", passed)


def assert_no_null_keys(silver: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> None:
    row = null_key_check(silver, keys).first()
    if not row["passed"]:
        found = ", ".join(f"{k}: {row[f'null_{k}']}" for k in keys if row[f"null_{k}"])
        raise GateError(f"Silver has rows with null dimension keys ({found})")


def key_conflicts(dims: Mapping[str, DataFrame], dimensions: Mapping[str, Sequence[str]] = DIMENSIONS) -> DataFrame:
    """Ids that appear in more than one row of their (already distinct)
    dimension, with the number of versions."""
    parts = []
    for name, dim in dims.items():
        key = dimensions[name][0]
        versions = dim.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
        parts.append(
            versions.select(
                F.lit(name).alias("dimension"),
                F.col(key).cast("string").alias("key_value"),
                F.col("versions").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dimension_key_conflicts(silver: DataFrame, dimensions: Mapping[str, Sequence[str]] = DIMENSIONS) -> DataFrame:
    """Ids that carry more than one distinct attribute tuple after cleaning.

    Each dimension is reduced to its distinct tuples first (copies collapse
    map-side), then counted per id, so a hot id costs one row per task.
    """
    return key_conflicts({name: silver.select(*cols).distinct() for name, cols in dimensions.items()}, dimensions)


def assert_unique_keys(conflicts: DataFrame) -> None:
    """Raise when a conflicts report (see :func:`key_conflicts`) has rows."""
    listed = describe_findings(conflicts, "key-conflicts", lambda r: f"{r.dimension}[{r.key_value}] x{r.versions}")
    if listed:
        raise GateError(f"dimension keys carry conflicting attributes: {listed}")


def assert_unique_dimension_keys(silver: DataFrame, dimensions: Mapping[str, Sequence[str]] = DIMENSIONS) -> None:
    assert_unique_keys(dimension_key_conflicts(silver, dimensions))


def invalid_date_count(silver: DataFrame) -> DataFrame:
    """Rows without a usable order date (kept, but with no date key)."""
    return silver.agg(
        _count_if(F.col("order_date").isNull()).alias("invalid_order_dates"),
        F.count(F.lit(1)).alias("silver_rows"),
    )


def grain_report(fact: DataFrame) -> DataFrame:
    """Rows, distinct non-null order ids, and repeats: every null id after
    the first counts as a repeat (A, A, null, null gives 4, 1, 2)."""
    counted = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
        _count_if(F.col("order_id").isNull()).alias("_nulls"),
    )
    repeated = F.col("fact_rows") - F.col("distinct_order_ids") - F.when(F.col("_nulls") > 0, 1).otherwise(0)
    return counted.select("fact_rows", "distinct_order_ids", repeated.cast("bigint").alias("repeated_order_ids"))


def foreign_key_nulls(fact: DataFrame) -> DataFrame:
    keys = ("supplier_id", "product_id", "warehouse_id", "date_id")
    return fact.agg(*[_count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys])


TOTALLED_COLUMNS = (
    "quantity_ordered", "quantity_received", "procurement_cost", "shipping_cost", "total_cost", "defect_count", "has_quality_issue"
)


def business_totals(fact: DataFrame) -> DataFrame:
    """Control totals; they need not reconcile, since a null quantity or
    unit cost nulls total_cost while its shipping cost still counts."""
    return fact.agg(
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("bigint").alias("total_quantity_ordered"),
        F.coalesce(F.sum("quantity_received"), F.lit(0)).cast("bigint").alias("total_quantity_received"),
        F.coalesce(F.sum("procurement_cost"), F.lit(0.0)).alias("total_procurement_cost"),
        F.coalesce(F.sum("shipping_cost"), F.lit(0.0)).alias("total_shipping_cost"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("defect_count"), F.lit(0)).cast("bigint").alias("total_defects"),
        _count_if(F.col("has_quality_issue")).alias("quality_issue_rows"),
    )


def duplicate_report(cleaned: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows before deduplication, distinct records after, and rows removed
    (never negative). One shuffle: copies are counted per distinct record,
    of which only hashes are held, then summed."""
    per_record = cleaned.groupBy(*record_hashes(columns)).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", (F.col("rows_before") - F.col("rows_after")).cast("bigint"))


def quality_flag_counts(silver: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Rows raising each flag, with the Silver row count, one row per flag.
    One global aggregate, unpivoted."""
    wide = silver.agg(
        *[_count_if(F.col(f)).alias(f) for f in flags], F.count(F.lit(1)).alias("silver_rows")
    )
    return wide.unpivot("silver_rows", list(flags), "flag", "flagged_rows").select(
        "flag", "flagged_rows", "silver_rows"
    )


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null fact keys that no row of their dimension carries, with the
    number of fact rows per orphan value.

    The four keys of a fact row become (dimension, key) rows, which are
    counted in one aggregate and anti-joined once with all known keys.
    """
    keys = {"dim_supplier": "supplier_id", "dim_product": "product_id", "dim_warehouse": "warehouse_id", "dim_date": "date_id"}
    keys = {name: key for name, key in keys.items() if name in dimensions}
    pair = lambda name, key: F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"))
    used = (
        fact.select(F.explode(F.array(*[pair(*x) for x in keys.items()])).alias("used")).select("used.*")
        .where(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value").agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    known = [dimensions[name].select(pair(name, key).alias("known")).select("known.*") for name, key in keys.items()]
    return used.join(reduce(DataFrame.unionByName, known), ["dimension", "key_value"], "left_anti")


def upload_run_report(uploads: DataFrame, cleaned: DataFrame, literal: bool = False) -> DataFrame:
    """Per upload, what a Silver run over that file alone would see: raw
    rows, distinct cleaned records within the file, repeats removed,
    records without an order date, and flagged records.

    ``cleaned`` carries ``file_id`` and the 25 cleaned columns. Records are
    distinct per (file, record), so a file holding most of the rows is
    still spread over many tasks; the per-file totals are then partial
    aggregates joined to the upload list (uploads without rows get zeros).
    """
    records = cleaned.groupBy("file_id", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = add_quality_flags(records, literal=literal)
    per_file = flagged.groupBy("file_id").agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _count_if(F.col("order_date").isNull()).alias("invalid_order_dates"),
        _count_if(F.col("has_quality_issue")).alias("quality_issue_rows"),
    )
    counts = ["raw_rows", "distinct_rows", "invalid_order_dates", "quality_issue_rows"]
    joined = uploads.select("file_id", "file_name", "uploaded_at").join(per_file, "file_id", "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in counts})
    return filled.select(
        "file_id",
        "file_name",
        "uploaded_at",
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("rows_removed"),
        "invalid_order_dates",
        "quality_issue_rows",
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table given, one small aggregate
    per table unioned together."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unique_key_check(dim: DataFrame, key: str) -> DataFrame:
    """Key values that occur on more than one row of ``dim``, with counts."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
