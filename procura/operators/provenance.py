"""Results traced back to the uploads that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.enrich import add_procurement_cost
from procura.schemas import DIMENSIONS, ORDER_COLUMNS


def dimension_rows(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row once per dimension: dimension, key_value (the id),
    name and detail (null for warehouses), beside all other columns."""
    no_text = F.lit(None).cast("string")
    parts = []
    for dimension, (key, name, *detail) in DIMENSIONS.items():
        parts.append(F.struct(
            F.lit(dimension).alias("dimension"), F.col(key).alias("key_value"), F.col(name).alias("name"),
            (F.col(detail[0]) if detail else no_text).alias("detail"),
        ))
    return cleaned.select("file_id", "row_no", F.explode(F.array(*parts)).alias("d")).select("file_id", "row_no", "d.*")


def gate_failure_sources(cleaned: DataFrame) -> DataFrame:
    """The uploads whose rows make a Gold gate fail.

    ``missing_key`` are rows without an id; ``conflicting_key`` are all
    versions of an id with more than one (name, detail), since none is known
    to be right. Rows are counted by version and upload first, so a
    frequent id sends few rows to the comparison of its versions.
    """
    version = ["dimension", "key_value", "name", "detail"]
    counted = dimension_rows(cleaned).groupBy(*version, "file_id").agg(F.count(F.lit(1)).alias("source_rows"))
    attributes = F.struct("name", "detail")
    conflicting = (
        counted.where(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value").agg(F.min(attributes).alias("least"), F.max(attributes).alias("greatest"))
        .where(~F.col("least").eqNullSafe(F.col("greatest"))).select("dimension", "key_value")
    )
    columns = [*version, "file_id", "source_rows"]
    missing = counted.where(F.col("key_value").isNull()).select(F.lit("missing_key").alias("issue"), *columns)
    return missing.unionByName(
        counted.join(conflicting, ["dimension", "key_value"]).select(F.lit("conflicting_key").alias("issue"), *columns)
    )


def spend_restatements(uploads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What the uploads of each month added to the spend of each order month.

    A record arrives with the first upload that holds it; later copies add
    nothing. Rows of unknown uploads and records without an order date are
    left out. ``cost_so_far`` runs over upload months, of which an order
    month has few.
    """
    arrived = (
        cleaned.where(F.col("order_date").isNotNull())
        .join(uploads.select("file_id", "uploaded_at"), "file_id")
        .groupBy(*ORDER_COLUMNS).agg(F.min("uploaded_at").alias("arrived_at"))
    )
    month = lambda c: F.date_format(c, "yyyy-MM")
    added = add_procurement_cost(arrived).groupBy(month("order_date").alias("order_month"), month("arrived_at").alias("upload_month")).agg(
        F.count(F.lit(1)).alias("new_records"), F.coalesce(F.sum("procurement_cost"), F.lit(0.0)).alias("added_cost")
    )
    so_far = Window.partitionBy("order_month").orderBy("upload_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("cost_so_far", F.sum("added_cost").over(so_far))


def dimension_history(uploads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The versions of every supplier, product and warehouse id over time.

    After each upload time an id has the last non-null name and detail so
    far, by time, file and row. Equal neighbours form one version, valid
    until the next begins (null for the latest). Each upload time is reduced
    to one row per id before the versions are found, so an id on many rows
    costs one row per upload. The result depends only on what was uploaded
    when, not on when it was processed.
    """
    key = ["dimension", "key_value"]
    place = F.struct("file_id", "row_no")
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c)
    seen = (
        dimension_rows(cleaned).where(F.col("key_value").isNotNull())
        .join(uploads.select("file_id", "uploaded_at"), "file_id")
        .groupBy(*key, "uploaded_at").agg(last("name"), last("detail"))
    )
    in_time = Window.partitionBy(*key).orderBy("uploaded_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = seen.select(*key, "uploaded_at", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("name", "detail")])
    attributes = F.struct("name", "detail")
    starts = known.withColumn("before", F.lag(attributes).over(in_time)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(attributes))
    return starts.select(
        *key, F.row_number().over(in_time).alias("version"), "name", "detail", F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(in_time).alias("valid_to"),
    )
