"""Near-duplicate embeddings with randomised-rotation binary codes.

A vector is rotated at random and reduced to the signs of its coordinates.
Short runs of signs bring similar vectors together; within such a bucket the
code and a stored correction factor give an unbiased estimate of the cosine
with a confidence bound. Pairs whose bound stays below the threshold are
done; the others are computed exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import Forest, connected_components, store

BUCKET_ROWS = 64  # unrelated vectors per bucket, on average
BLOCK_ROWS = 2048
CONFIDENCE = 5.0  # standard deviations of the estimate's error
CHUNK_ROWS = 16_384


def plan_tables(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per bucket key and number of tables, so that a pair at the threshold meets with chance ``recall``."""
    bits = min(30, max(6, round(math.log2(max(1, rows) / BUCKET_ROWS))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def rotation(dims: int, number: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims, number]).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # avoids overflow and underflow of the norm
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def bucket_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table: ``bits`` signs of rotated coordinates each."""
    dims = unit.shape[1]
    signs = np.concatenate(
        [unit @ rotation(dims, i + 1) > 0 for i in range(-(-bits * tables // dims))], axis=1
    )[:, : bits * tables].reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _keyed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    def work(batches):
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                keys = bucket_keys(_unit(_matrix(part.column("vector"))), bits, tables).astype(np.int32)
                ends = pa.array(np.arange(len(part) + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], [*part.schema.names, "keys"]
                )

    return vectors.mapInArrow(work, T.StructType([*vectors.schema, T.StructField("keys", T.ArrayType(T.IntegerType()))]))


def near_pairs(unit: np.ndarray, groups: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of rows in the same group (equal neighbours) with cosine >= threshold."""
    dims = unit.shape[1]
    rotated = (unit @ rotation(dims, 0)).astype(np.float32)
    code = np.where(rotated > 0, np.float32(1), np.float32(-1))
    # The code's own inner product with its vector corrects the estimate.
    factor = (np.abs(rotated).sum(axis=1) / math.sqrt(dims)).clip(1e-6, 1)
    spread = CONFIDENCE * np.sqrt((1 - factor**2).clip(0)) / factor / math.sqrt(max(1, dims - 1))
    scale = 1 / (factor * math.sqrt(dims))
    left, right = [], []
    rows = np.arange(len(unit))
    for gap in range(1, len(unit)):
        rows = rows[rows + gap < len(unit)]
        rows = rows[groups[rows] == groups[rows + gap]]
        if not len(rows):
            break
        estimate = np.einsum("ij,ij->i", code[rows], rotated[rows + gap]) * scale[rows]
        open_ = rows[estimate + spread[rows] + 1e-5 >= threshold]
        exact = open_[np.einsum("ij,ij->i", unit[open_], unit[open_ + gap]) >= threshold]
        left.append(exact)
        right.append(exact + gap)
    empty = np.zeros(0, np.int64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def _linked(cells: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b, links): partial numbers of links of a (b null), and links a-b that span what was found."""

    def solve(batch: pa.Table) -> pa.RecordBatch:
        node, weight, keys = (batch.column(n).to_numpy() for n in ("node", "weight", "table"))
        cell, part, dims = (batch.column(n).to_numpy() for n in ("cell", "part", "dims"))
        cross = batch.column("cross").to_numpy()
        out = [np.zeros(0, np.int64)] * 3
        found = []
        for size in np.unique(dims):
            rows = np.flatnonzero(dims == size)
            piece = batch.take(pa.array(rows))
            vectors = _matrix(piece.column("vector").combine_chunks())
            i, j = near_pairs(_unit(vectors), cell[rows], threshold)
            if not len(i):
                continue
            # Blocks of two parts compare across them, and a pair counts in the first table it meets in.
            used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
            codes = np.array(piece.column("keys").take(pa.array(used)).to_pylist(), dtype=np.int32)
            same = codes[at[: len(i)]] == codes[at[len(i) :]]
            i, j = rows[i], rows[j]
            ok = (same.argmax(axis=1) == keys[i]) & (~cross[i] | (part[i] != part[j]))
            found.append((i[ok], j[ok]))
        if found:
            i, j = (np.concatenate(x) for x in zip(*found, strict=True))
            nodes, at = np.unique(np.concatenate([node[i], node[j]]), return_inverse=True)
            number = np.bincount(at, np.concatenate([weight[j], weight[i]]), len(nodes)).astype(np.int64)
            forest = Forest(len(nodes))
            links = [k for k, (x, y) in enumerate(zip(at[: len(i)].tolist(), at[len(i) :].tolist(), strict=True)) if forest.link(x, y)]
            out = [np.concatenate([nodes, node[i[links]]]), np.concatenate([nodes, node[j[links]]]),
                   np.concatenate([number, np.zeros(len(links), np.int64)])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["a", "b", "links"])

    def work(batches):
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= CHUNK_ROWS:
                table = pa.Table.from_batches(waiting)
                cell = table.column("cell").to_numpy()
                # The last cell may go on in the next batch.
                cut = int(np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))[-1])
                if cut:
                    yield solve(table.slice(0, cut))
                waiting, rows = table.slice(cut).to_batches(), len(table) - cut
        if rows:
            yield solve(pa.Table.from_batches(waiting))

    return cells.mapInArrow(work, "a long, b long, links long")


def near_duplicate_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9,
    recall: float = 0.995,
) -> DataFrame:
    """Link all vectors with cosine of at least ``threshold`` and group them.

    Returns per row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (the
    row is its component's smallest id). A pair exactly at the threshold is
    found with chance ``recall``, closer pairs more surely; every link
    reported is exact. Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once, as one vector with a weight.
    """
    vector = F.col("vector")
    fine = F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        & F.exists(vector, lambda x: x != 0), F.lit(False),
    )
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).select(
        "id", "vector", F.when(fine, F.xxhash64(vector)).alias("node")
    )
    distinct = store(
        rows.where("node is not null").groupBy("node").agg(
            F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("id").alias("least")
        ).withColumn("dims", F.size("vector")), "vectors",
    )
    bits, tables = plan_tables(distinct.count(), threshold, recall)
    keyed = store(_keyed(distinct, bits, tables), "vector-keys")
    spots = keyed.select("node", "dims", F.posexplode("keys").alias("table", "key"))
    crowded = store(
        spots.groupBy("dims", "table", "key").agg(F.ceil(F.count("*") / (BLOCK_ROWS / 2)).cast("int").alias("parts"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "vector-buckets",
    )
    # A crowded bucket is cut into parts; every two of them make a cell, and every part makes one of its own.
    others = F.when(F.col("parts") <= 2, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (
        spots.join(crowded, ["dims", "table", "key"])
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(others))
        .select(
            "node", "table", "part", ((F.col("other") >= 0) & (F.col("other") != F.col("part"))).alias("cross"),
            F.when(F.col("other") < 0, F.xxhash64("dims", "table", "key")).otherwise(
                F.xxhash64("dims", "table", "key", F.least("part", "other"), F.greatest("part", "other"))
            ).alias("cell"),
        )
        .join(keyed.select("node", "vector", "weight", "dims", "keys"), "node")
    )
    found = store(_linked(cells.repartition("cell").sortWithinPartitions("cell"), threshold), "vector-links")
    numbers = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = store(connected_components(found.where("a != b").select("a", "b")), "vector-roots").join(distinct.select("node", "least"), "node")
    component = roots.join(roots.groupBy("root").agg(F.min("least").alias("component")), "root").select("node", "component")
    labels = store(
        distinct.select("node", "least", "weight").join(numbers, "node", "left").join(component, "node", "left").select(
            "node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "least").alias("component")
        ), "vector-labels",
    )
    return rows.select("id", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
