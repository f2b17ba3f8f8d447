"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory, by seeded
hashes; the second shuffles each bucket (Fisher-Yates) and writes it. A
shard is a row of buckets. Which shard a record belongs to depends only on
its key and the number of shards: of one hash per shard, the largest wins,
so one more shard takes records only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import store

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose hash of ``key`` is largest."""
    hashes = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("h"), F.lit(i).alias("i")) for i in range(shards)]
    return (F.greatest(*hashes) if shards > 1 else hashes[0])["i"]


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Write all documents to ``path``, partitioned by ``shard``, in random order within each shard.

    The files hold ``id``, ``text``, ``shard``, ``bucket`` and ``place`` (the
    row's position in its bucket). Null and empty texts are written as they
    are. Records with the same key share a shard; copies of a key spread
    over the shard's buckets by their text. The same seed gives the same
    order, also when lost tasks run again.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 8
    total = docs.select(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), shard_of(F.col(id_column), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), id_column, text_column), F.lit(buckets)).cast("int").alias("bucket"),
    )

    def shuffled(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # Rows arrive in any order: sort them first, so that the seed alone decides.
        table = table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")]))
        order = np.random.default_rng([seed, *(x.as_py() for x in key)]).permutation(len(table))
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(table))))

    schema = T.StructType([*rows.schema, T.StructField("place", T.LongType())])
    # A task per bucket, so that no task has to hold several.
    rows.repartition(shards * buckets, "shard", "bucket").groupBy("shard", "bucket").applyInArrow(shuffled, schema).sortWithinPartitions(
        "shard", "bucket", "place"
    ).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The written records with their ``shard`` and ``slot``, the position in
    the shard from 0; ``id_type`` is the type of the keys. No rows if an
    empty table was written."""
    rows = spark.read.schema(f"id {id_type}, text string, bucket int, place long, shard int").parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    # Stored, so that the planner knows it is small and does not shuffle the texts for it.
    return rows.join(store(bases, "shard-bases"), ["shard", "bucket"]).select("id", "text", "shard", (F.col("base") + F.col("place")).alias("slot"))
