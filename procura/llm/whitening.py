"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Tasks sum up the vectors and their products; the driver gets one matrix of
the vectors' dimension. Its eigenvectors are found in single precision and
corrected to double precision by matrix products alone (Ogita and Aishima),
which is cheap since every step doubles the number of right digits.
Eigenvalues too close to be told apart at a step are solved among
themselves, in the small space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Entries become whole numbers, so that sums are exact and don't depend on the order of the rows.
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
_LARGEST = 2.0**62


def _levels(column: pa.Array, length: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column by their length: (row numbers, whole-number matrix)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    found = {}
    for size in [length] if length else np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[offsets[:-1][rows][:, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        steps = np.clip(np.floor(STEPS_PER_UNIT * matrix[usable]), -_LARGEST, _LARGEST)
        found[size] = rows[usable], steps.astype(np.int64) + OFFSET
    return found


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length: the number of vectors and their exact sums by dimension."""

    def work(batches):
        totals: dict[int, list] = {}
        for batch in batches:
            for size, (_, levels) in _levels(batch.column("vector")).items():
                total = totals.setdefault(size, [0, np.zeros(size, np.int64)])
                total[0] += len(levels)
                total[1] += levels.sum(axis=0)
        for size, (n, sums) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([n]), pa.array([sums.tolist()], pa.list_(pa.int64()))], ["size", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(work, "size long, n long, sums array<long>")
    rows = parts.select("size", "n", F.posexplode("sums").alias("dimension", "part")).groupBy("size", "dimension").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")
    ).where("n > 0").orderBy("size", "dimension").collect()
    found: dict[int, tuple[int, list]] = {}
    for row in rows:
        found.setdefault(row["size"], (row["n"], []))[1].append(row["total"])
    return {size: (n, np.array(sums, dtype=np.int64)) for size, (n, sums) in found.items()}


def _covariance(vectors: DataFrame, length: int, n: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance (divisor ``n``) of ``values`` of all vectors; they are to be centred, or nearly so."""

    def work(batches):
        products = 0.0
        for batch in batches:
            centred = values(_levels(batch.column("vector"), length)[length][1])
            # The column of ones gives the sums of what is left of the means.
            centred = np.column_stack([centred, np.ones(len(centred))])
            products = products + centred.T @ centred
        if np.ndim(products):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(products))), pa.array(products.tolist(), pa.list_(pa.float64()))], ["i", "products"]
            )

    parts = vectors.select("vector").mapInArrow(work, "i long, products array<double>")
    sums = parts.select("i", F.posexplode("products").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("total")).toArrow()
    i, j, total = (sums.column(x).to_numpy() for x in ("i", "j", "total"))
    products = np.zeros((i.max() + 1, j.max() + 1))
    products[i, j] = total
    rest = products[:-1, -1] / n
    return products[:-1, :-1] / n - np.outer(rest, rest)


def eigenvectors(matrix: np.ndarray, most_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, of a symmetric matrix."""
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a, one = matrix / size, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm = np.linalg.norm(a, 2)
    noise = len(a) * np.finfo(float).eps * norm
    largest = np.inf
    for _ in range(most_steps):
        rest, seen = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(seen) / (1 - np.diag(rest))
        # Values closer than this can't be told apart by the present vectors.
        close = max(noise, 2 * (np.linalg.norm(seen - np.diag(values), 2) + norm * np.linalg.norm(rest, 2)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (seen + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
        x = x + x @ change
        order = np.argsort(values)
        groups = [g for g in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1) if len(g) > 1]
        solved = 0
        for group in groups:
            own = x[:, group]
            small = own.T @ (a @ own - values[group].mean() * own)
            mixed = np.abs(small - np.diag(np.diag(small))).max()
            if mixed > noise:
                turn = np.linalg.eigh((small / np.abs(small).max()).astype(np.float32))[1].astype(np.float64)
                for _ in range(2):  # a single-precision rotation keeps the vectors at right angles only after this
                    turn = turn @ (3 * np.eye(len(turn)) - turn.T @ turn) / 2
                x[:, group] = own @ turn
                solved += 1
        # Rounding sets an end to the corrections: they stop shrinking.
        last, largest = largest, np.abs(change).max()
        if not solved and largest > last / 4:
            break
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    signs = np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return values[order] * size, x * signs


@dataclass
class Whitening:
    """A fitted whitening: what to take off and what to multiply by."""

    n: int
    sums: np.ndarray
    projection: np.ndarray  # dimensions x components, each already over its standard deviation
    explained: list[float]  # share of the total variance of each component
    identity_error: float = 0.0

    def whiten(self, levels: np.ndarray) -> np.ndarray:
        # Whole numbers first: what is left of the mean is below one half.
        near = np.rint(self.sums / self.n).astype(np.int64)
        return ((levels - near) - (self.sums - self.n * near) / self.n) @ self.projection

    def deviation(self, levels: np.ndarray) -> pa.Array:
        """The sum of (n * level - sum)**2 over the dimensions, null if it is no 64-bit integer."""
        with np.errstate(over="ignore"):
            exact = ((self.n * levels - self.sums) ** 2).sum(axis=1)
        rough = ((self.n * levels.astype(np.float64) - self.sums) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=rough > _LARGEST)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all usable vectors of the most common length (``vector``); None if there are none."""
    sums = _sums(vectors)
    if not sums:
        return None
    length = max(sums, key=lambda size: (sums[size][0], size))
    n, total = sums[length]
    near = np.rint(total / n).astype(np.int64)
    covariance = _covariance(vectors, length, n, lambda levels: (levels - near).astype(np.float64))
    values, axes = eigenvectors(covariance)
    kept = min(components, length)
    varies = values[:kept] > 1e-12 * max(values[0], 0)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values[:kept], 1)), 0)
    variance = np.trace(covariance)
    shares = np.where(varies, values[:kept] / variance, 0) if variance else np.zeros(kept)
    model = Whitening(n, total, axes[:, :kept] * scale, shares.tolist())
    if varies.any():
        error = _covariance(vectors, length, n, model.whiten) - np.diag(varies.astype(float))
        model.identity_error = float(np.abs(error).max())
    return model


def whiten_vectors(
    vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding", model: Whitening | None = None
) -> DataFrame:
    """Project vectors on the strongest components of their covariance.

    Returns per usable vector: the id, ``deviation`` (exact squared distance
    from the mean, times n squared, in steps of 1/64; null beyond 64 bits),
    and the array ``whitened``; with the columns ``n``, ``explained`` (share
    of the variance by component) and ``identity_error`` (largest deviation
    of the whitened vectors' covariance from the identity), equal in all
    rows. Left out: null and empty vectors, those with null or non-finite
    entries, and those of another length than the most common one.
    Components without any variance are 0. Repeated rows and ids count each;
    other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    model = model or fit_whitening(rows, components)
    schema = rows.select("id").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))

    def work(batches):
        for batch in batches:
            at, levels = _levels(batch.column("vector"), len(model.sums))[len(model.sums)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), model.deviation(levels), pa.array(model.whiten(levels).tolist(), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    found = rows.mapInArrow(work, schema) if model else rows.sparkSession.createDataFrame([], schema)
    n, shares, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    return found.select(
        F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
