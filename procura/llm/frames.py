"""Shared steps of the operators: stored intermediates, batch slicing and connected components."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.words import string_buffers
from procura.session import run_folder

# Working through a slice takes up to fifty times its size.
PIECE_BYTES = 1 << 20


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared run folder and read it back.

    The stored table cuts the lineage, survives lost executors, and gives
    the planner its true size, so it decides on broadcasts by itself.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``most`` bytes in ``column``; a longer row is a slice of its own."""
    for batch in batches:
        offsets = string_buffers(batch.column(column))[1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for later stages, whose tasks need it."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only in the GNU C library
        ctypes.CDLL(None).malloc_trim(0)


def hashed_share(rows: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` of ``rows``, rather a few more, chosen by a hash of their ``id``.

    Each row is decided by itself, so a sort and limit to exactly ``most``
    afterwards has only that many rows to gather, however large the table.
    """
    share = min(1.0, (most + 8 * most**0.5 + 8) / max(1, rows.count()))
    return rows.where(F.xxhash64("id", F.lit(seed)) <= int(share * (2**64 - 1)) - 2**63 if share < 1 else F.lit(True))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the edges (a, b); root is the component's smallest node.

    Large-star and small-star steps alternate until nothing changes: every
    node ends up linked to the smallest node it can reach. Each step is a
    minimum per node and a join, so a node with very many neighbours never
    has to fit into one task, and no links pass through the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, last = store(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        last = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = store(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("x")).select("x.*").where("a > b").distinct()
        links = store(small, "links")


class Forest:
    """Union-find over positions 0..n-1, used inside one task."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(self, x: int, y: int) -> bool:
        """Join two trees; false if they were one already."""
        x, y = self.root(x), self.root(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True
