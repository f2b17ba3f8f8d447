"""Gold aggregates kept current as purchase-order rows arrive.

Each micro-batch first stores its new Silver records. These alone are
reduced to parts per aggregate table, group and order, and added to the
totals; the four tables are written from the totals. Earlier records are
never read again, except to see which orders a group has already counted.

Every step writes to a place named after the micro-batch, so a replay after
a failure repeats its work with the same outcome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.operators import running_totals
from procura.operators.model import fact_procurement
from procura.sources.layers import path_exists, read_layer, write_layers
from procura.streaming.uploads import read_incremental_batch, start_silver_incremental


def _parts_path(root: str) -> str:
    return f"{root.rstrip('/')}/_stream_state/gold_parts"


def _totals_path(root: str, epoch: int) -> str:
    """Two places take turns, so the totals before a micro-batch outlast its replay."""
    return f"{root.rstrip('/')}/_stream_state/gold_totals/turn={epoch % 2}"


def _store_parts(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """Store the parts of micro-batch ``epoch``; ``total_orders`` is 1 for an order that its group counts for the first time."""
    parts = running_totals.order_parts(fact_procurement(read_incremental_batch(spark, root, epoch)))
    counts = F.col("order_id").isNotNull()
    if epoch and path_exists(spark, _parts_path(root)):
        # Files are sorted by order, so this range skips most of what is stored.
        first, last = read_incremental_batch(spark, root, epoch).agg(F.min("order_id"), F.max("order_id")).first()
        earlier = spark.read.parquet(_parts_path(root)).where(
            (F.col("epoch") < epoch) & (F.col("total_orders") > 0) & F.col("order_id").between(F.lit(first), F.lit(last))
        )
        known = earlier.select(F.col("table_name").alias("known_table"), F.col("group_key").alias("known_group"), F.col("order_id").alias("known_order"))
        same = (F.col("table_name") == F.col("known_table")) & F.col("group_key").eqNullSafe(F.col("known_group")) & (F.col("order_id") == F.col("known_order"))
        parts = parts.join(known, same, "left")
        counts = counts & F.col("known_order").isNull()
    path = f"{_parts_path(root)}/epoch={epoch}"
    columns = ["table_name", "group_key", "order_id", *running_totals.SUMS]
    parts = parts.select(*columns, counts.cast("bigint").alias("total_orders"))
    parts.sortWithinPartitions("order_id").write.mode("overwrite").parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


def _totals_before(spark: SparkSession, root: str, epoch: int) -> DataFrame | None:
    """The totals of all earlier micro-batches; added up again from their parts if they aren't stored."""
    if not epoch:
        return None
    path = _totals_path(root, epoch - 1)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).where(F.col("epoch") == epoch - 1)
        if not stored.isEmpty():
            return stored.drop("epoch")
    if not path_exists(spark, _parts_path(root)):
        return None
    return running_totals.add_up(spark.read.parquet(_parts_path(root)).where(F.col("epoch") < epoch))


def merge_batch(spark: SparkSession, root: str, epoch: int) -> None:
    """Add the new Silver records of micro-batch ``epoch`` to the four aggregate tables."""
    batches = [running_totals.add_up(_store_parts(spark, root, epoch)), _totals_before(spark, root, epoch)]
    totals = running_totals.add_up(reduce(DataFrame.unionByName, [b for b in batches if b is not None]))
    path = _totals_path(root, epoch)
    totals.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(path)
    write_layers(running_totals.finish(spark.read.schema(totals.schema).parquet(path)), root)


def start_gold_incremental(
    spark: SparkSession,
    orders_source: str,
    aliases: DataFrame,
    root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream purchase-order rows from ``orders_source`` into the incremental
    Silver and the four Gold aggregates under ``root``.

    A record counts once however often it arrives, an order once per group,
    and late rows correct the months they belong to. Neither the order of
    arrival nor the split into micro-batches matters (sums of doubles may
    differ in their last digits). Progress is kept in ``checkpoint``.
    """
    return start_silver_incremental(
        spark, orders_source, aliases, root, checkpoint, files_per_trigger=files_per_trigger, available_now=available_now,
        after_batch=lambda epoch: merge_batch(spark, root, epoch),
    )


def shared_measures(spark: SparkSession, root: str) -> DataFrame:
    """The written aggregate tables as one: table_name, group_key and the measures that all four have."""
    tables = [
        read_layer(spark, root, name).select(F.lit(name).alias("table_name"), F.col(key).alias("group_key"), *running_totals.SHARED_MEASURES)
        for name, (key, _, _) in running_totals.TABLES.items()
    ]
    return reduce(DataFrame.unionByName, tables)
