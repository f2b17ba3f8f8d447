"""Distributed ranking of result rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    limit: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position ``name`` following ``order``.

    ``order`` must be a total order (break ties on a key), so the position
    has no gaps or repeats. With ``limit`` only the first ``limit`` rows are
    kept, using a top-k sort that never sorts the whole input.

    Without a limit the rows are range-partitioned and sorted in parallel;
    each partition numbers its rows locally, and the offset of a partition
    is the number of rows in the partitions before it. Offsets come from a
    table with one row per partition, so no task ever holds all rows. The
    locally numbered rows are saved in the shared checkpoint folder first:
    range boundaries are sampled, so positions and offsets must come from
    one and the same run of the exchange.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(int(limit))
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), _PART_BITS))
        .checkpoint()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_rid") - F.shiftleft(F.col("_part"), _PART_BITS) + 1
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, position.cast("int"))
        .drop("_rid", "_part", "_offset")
    )
