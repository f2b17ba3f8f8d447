"""Exact n-gram Jaccard join by blocked sparse products of the document by n-gram incidence matrix.

Texts with equal n-gram sets collapse into one set first. Two sets of
similarity t share one of the first n - ceil(t n) + 1 n-grams of each in
any common order of n-grams, so sets are brought together by these leading
n-grams. Widespread n-grams come last in the order, so a licence line or a
menu in millions of documents brings nothing together. Sets that meet are
multiplied in blocks: overlap counts come from the incidence matrix times
its transpose, after rows that can't reach the overlap their size demands
are discarded. A block reports a spanning forest of its links, never all
pairs, and the forests are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import Forest, connected_components, pieces, store
from procura.llm.words import SPACED, hash_words, mix, ngram_hashes

BLOCK_ROWS = 4096
BLOCK_BYTES = 24 << 20
# Only the order of n-grams depends on the list of widespread ones, so its
# length bounds what is sent to tasks and never changes a result.
WIDESPREAD = 100_000
WIDESPREAD_COUNT = 16
# Hashes of many small slices of text are counted together.
COUNTED_GRAMS = 1_500_000
_HALF = np.uint64(1 << 63)


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    words = hash_words(texts, SPACED)
    for i in range(len(texts)):
        row = words.row(i)
        yield np.unique(ngram_hashes(row, min(n, len(row)))) if len(row) else np.zeros(0, np.uint64)


def _needed(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _widespread(texts: DataFrame, n: int) -> np.ndarray:
    """The n-grams met most often. Every text is counted; n-grams seen once in a slice are left out there."""

    def count(batches):
        def counted() -> pa.RecordBatch:
            grams, times = np.unique(np.concatenate(waiting), return_counts=True)
            keep = times > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(grams[keep].view(np.int64)), pa.array(times[keep].astype(np.int64))], ["gram", "times"]
            )

        waiting, size = [], 0
        for piece in pieces(batches, "text"):
            grams = ngram_hashes(hash_words(piece.column("text"), SPACED).hashes, n)
            waiting.append(grams[grams < _HALF])
            size += len(waiting[-1])
            if size >= COUNTED_GRAMS:
                yield counted()
                waiting, size = [], 0
        if size:
            yield counted()

    rows = (
        texts.select("text").mapInArrow(count, "gram long, times long")
        .groupBy("gram").agg(F.sum("times").alias("times")).where(F.col("times") >= WIDESPREAD_COUNT)
        .orderBy(F.desc("times"), "gram").limit(WIDESPREAD).select("gram").toArrow()
    )
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _shingled(texts: DataFrame, n: int, percent: int, last: np.ndarray) -> DataFrame:
    """Per text its number of n-grams, a key of its set and the leading n-grams that any partner must share."""

    def work(batches):
        for piece in pieces(batches, "text"):
            sizes, keys, lead, ends = [], [], [], [0]
            for grams in _sets(piece.column("text"), n):
                size = len(grams)
                sizes.append(size)
                keys.append(int(mix(grams ^ np.uint64(size)).sum().view(np.int64)) if size else None)
                if size:
                    first = size - _needed(size, percent) + 1
                    if len(last):
                        late = last[np.minimum(np.searchsorted(last, grams), len(last) - 1)] == grams
                        grams = np.concatenate([grams[~late][:first], grams[late]])
                    lead.append(grams[:first])
                    ends.append(ends[-1] + len(lead[-1]))
                else:
                    ends.append(ends[-1])
            leading = np.concatenate(lead).view(np.int64) if lead else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leading))],
                ["id", "text_key", "size", "set_key", "leading"],
            )

    schema = T.StructType([
        texts.schema["id"], T.StructField("text_key", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("set_key", T.LongType()), T.StructField("leading", T.ArrayType(T.LongType())),
    ])
    return texts.mapInArrow(work, schema)


def block_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of ``sets`` whose Jaccard similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    alive = np.flatnonzero(sizes)
    # A link needs percent of the larger set in common, so a row needs that
    # many columns that another row has too. Dropped rows free columns.
    while len(alive) > 1:
        rows = np.repeat(np.arange(len(alive)), sizes[alive])
        grams, column, times = np.unique(
            np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True
        )
        shared = times[column] > 1
        enough = np.bincount(rows[shared], minlength=len(alive)) * 100 >= percent * sizes[alive]
        if enough.all():
            break
        alive = alive[enough]
    if len(alive) < 2:
        return []
    numbers = np.cumsum(times > 1) - 1
    rows, column = rows[shared], numbers[column[shared]]
    width, n = int(numbers[-1]) + 1, sizes[alive]
    forest, links = Forest(len(alive)), []
    by_column = np.argsort(column, kind="stable")
    rows, column = rows[by_column], column[by_column]
    step, strip = 2048, 1024
    for at in range(0, len(alive), strip):
        upto = min(at + strip, len(alive))
        overlap = np.zeros((upto - at, len(alive)), dtype=np.float32)
        for left in range(0, width, step):
            a, b = np.searchsorted(column, [left, left + step])
            part = np.zeros((len(alive), min(step, width - left)), dtype=np.float32)
            part[rows[a:b], column[a:b] - left] = 1
            overlap += part[at:upto] @ part.T
        common = overlap.astype(np.int64)
        union = n[at:upto, None] + n[None, :] - common
        for x, y in np.argwhere(100 * common >= percent * union).tolist():
            if at + x < y and forest.link(at + x, y):
                links.append((int(alive[at + x]), int(alive[y])))
    return links


def _linked(meetings: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys within each block of ``meetings`` (block, set_key, text), sorted by block."""

    def solve(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        distinct = dict(zip(keys, sets, strict=True))
        keys = list(distinct)
        links = block_links(list(distinct.values()), percent)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[x] for x, _ in links], pa.int64()), pa.array([keys[y] for _, y in links], pa.int64())],
            ["a", "b"],
        )

    def work(batches):
        block, keys, sets = None, [], []
        for piece in pieces(batches, "text"):
            for at, key, grams in zip(piece.column("block").to_pylist(), piece.column("set_key").to_pylist(),
                                      _sets(piece.column("text"), n), strict=True):
                if at != block:
                    if len(keys) > 1:
                        yield solve(keys, sets)
                    block, keys, sets = at, [], []
                keys.append(key)
                sets.append(grams)
        if len(keys) > 1:
            yield solve(keys, sets)

    return meetings.mapInArrow(work, "a long, b long")


def _meetings(shingled: DataFrame, percent: int) -> DataFrame:
    """Which sets are compared in which block: rows (block, set_key, id, text_key).

    Along the sets of one leading n-gram, in order of size, a gap wider than
    the similarity allows starts a new run; the first set of a run names the
    block, so n-grams shared by the same sets mostly name the same block.
    Blocks too large for one task are cut into parts, and every pair of
    parts becomes a block of its own.
    """
    sets = shingled.where("size > 0").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("text_of"), F.first("size").alias("size"),
        F.first("leading").alias("leading"),
    )
    sets = store(sets, "ngram-sets")
    order = Window.partitionBy("gram").orderBy("size", "set_key")
    near = lambda small, large: F.coalesce(F.lit(100) * small >= F.lit(percent) * large, F.lit(False))
    after, before = near(F.lag("size").over(order), F.col("size")), near(F.col("size"), F.lead("size").over(order))
    runs = (
        sets.select("set_key", "size", F.explode("leading").alias("gram"))
        .withColumns({"after": after, "before": before})
        .where("after or before")
        .withColumn("home", F.last(F.when(~F.col("after"), F.col("set_key")), ignorenulls=True).over(order))
        .groupBy("home", "set_key").agg(F.first("size").alias("size"))
    )
    runs = store(runs, "ngram-runs")
    parts = runs.groupBy("home").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") * 8 / BLOCK_BYTES)).cast("int").alias("parts")
    ).where("parts > 1")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit("0"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.concat_ws("-", F.least(other, F.col("part")), F.greatest(other, F.col("part"))),
    ))
    return (
        runs.join(store(parts, "ngram-parts"), "home", "left")
        .withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
        .select("set_key", "home", F.explode(cells).alias("cell"))
        .select("set_key", F.xxhash64("home", "cell").alias("block"))
        .join(sets.select("set_key", "text_of.*"), "set_key")
    )


def ngram_jaccard_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by n-gram Jaccard similarity of at least ``percent`` / 100.

    Words are runs of non-white-space, A-Z counts as a-z, and a text of
    fewer than ``n`` words is one n-gram. Returns one row per input row:
    the id, ``n_shingles`` (distinct n-grams) and ``component_id``, the
    smallest id reachable over links. Null, empty and blank texts have no
    n-grams and stay alone under their own id; equal texts are linked; a
    null id gets the component of its text. Other columns are ignored, and
    an empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key")
    )
    shingled = store(_shingled(texts, n, percent, _widespread(texts, n)), "ngrams")
    meetings = _meetings(shingled, percent)
    blocks = texts.join(
        meetings.groupBy("id", "text_key", "set_key").agg(F.collect_set("block").alias("blocks"))
        .withColumnRenamed("id", "own").withColumnRenamed("text_key", "own_key"),
        F.col("id").eqNullSafe(F.col("own")) & (F.col("text_key") == F.col("own_key")),
    ).select(F.explode("blocks").alias("block"), "set_key", "text")
    links = _linked(blocks.repartition("block").sortWithinPartitions("block"), n, percent)
    roots = store(connected_components(links), "ngram-roots")

    smallest = shingled.where("size > 0").groupBy(F.col("set_key").alias("node")).agg(F.min("id").alias("least"))
    joined = roots.join(smallest, "node")
    of_root = joined.groupBy("root").agg(F.min("least").alias("component"))
    labels = smallest.join(joined.select("node", "root").join(of_root, "root").drop("root"), "node", "left").select(
        F.col("node").alias("set_key"), F.coalesce("component", "least").alias("component")
    )
    return shingled.select("id", "size", "set_key").join(store(labels, "ngram-labels"), "set_key", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
