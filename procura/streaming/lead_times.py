"""Lead-time percentiles per supplier, kept current as uploads arrive.

A lead time is a whole number of days, so the number of records per supplier
and day count says all about its percentiles. Each micro-batch stores these
counts for its new records only; counts of all batches add up, and no lead
time is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.streaming.uploads import read_incremental_batch, start_silver_incremental

_COUNTS = "supplier_id string, lead_time_days bigint, records bigint"


def _path(root: str) -> str:
    return f"{root.rstrip('/')}/_stream_state/lead_times"


def lead_time_counts(silver: DataFrame) -> DataFrame:
    """Records per supplier and lead time in days; records without a lead time are left out."""
    return silver.where("lead_time_days is not null").groupBy("supplier_id", "lead_time_days").agg(F.count(F.lit(1)).alias("records"))


def percentiles(counts: DataFrame) -> DataFrame:
    """``lead_times``, ``p50_days`` and ``p90_days`` per supplier: the least
    lead time that at least half, or nine tenths, of its records don't
    exceed. Counts of separate batches may be given together."""
    total = counts.groupBy("supplier_id", "lead_time_days").agg(F.sum("records").alias("records"))
    supplier = Window.partitionBy("supplier_id")
    so_far = supplier.orderBy("lead_time_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = total.select("supplier_id", "lead_time_days", F.sum("records").over(so_far).alias("upto"), F.sum("records").over(supplier).alias("lead_times"))
    # Whole numbers, so that a tenth is exact.
    least = lambda tenths: F.min(F.when(10 * F.col("upto") >= tenths * F.col("lead_times"), F.col("lead_time_days")))
    return placed.groupBy("supplier_id", "lead_times").agg(least(5).alias("p50_days"), least(9).alias("p90_days"))


def start_lead_times(
    spark: SparkSession, orders_source: str, aliases: DataFrame, root: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Stream purchase-order rows into the incremental Silver and the lead-time counts under ``root``."""

    def count(epoch: int) -> None:
        lead_time_counts(read_incremental_batch(spark, root, epoch)).write.mode("overwrite").parquet(f"{_path(root)}/epoch={epoch}")

    return start_silver_incremental(spark, orders_source, aliases, root, checkpoint, files_per_trigger=files_per_trigger, after_batch=count)


def read_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """The percentiles of all records so far."""
    return percentiles(spark.read.schema(_COUNTS).parquet(_path(root)))
