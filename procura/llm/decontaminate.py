"""Benchmark decontamination with winnowed fingerprints.

Of every run of neighbouring k-gram hashes in a text, winnowing keeps the
smallest. Texts that share ``window`` words share a whole run of k-grams
and so its smallest hash: no shared window is missed. Documents keep
fingerprints that the benchmark may have (by a bit map of fixed size), the
kept ones are joined with the benchmark's, and each hit is extended to the
benchmark windows that cover it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import pieces, store
from procura.llm.words import ALPHANUMERIC, hash_words, mix, ngram_hashes

GRAM = 5
MAP_BITS = 24  # the bit map sent to every task: 2 MB at most, whatever the benchmark's size


def winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Which hashes are the smallest of some ``run`` neighbours (all of them, if there are fewer)."""
    if len(grams) <= run:
        return grams == grams.min() if len(grams) else np.zeros(0, bool)
    count = len(grams) - run + 1
    least = grams[:count].copy()
    for i in range(1, run):
        np.minimum(least, grams[i : i + count], out=least)
    # A hash is kept if it equals the minimum of some run that holds it.
    greatest = np.zeros(len(grams), dtype=np.uint64)
    for i in range(run):
        np.maximum(greatest[i : i + count], least, out=greatest[i : i + count])
    return grams == greatest


def _sized(grams: np.ndarray, length: int) -> np.ndarray:
    return mix(grams + np.uint64(length))


def _bit(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Rows (item, fingerprint, before, covering, length): each window with one of its fingerprints.

    ``before`` is how many words of the window precede the fingerprint and
    ``covering`` is the window's own hash. An item shorter than a window is
    one window, and its whole hash is its fingerprint.
    """

    def work(batches):
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), ALPHANUMERIC)
            ids = piece.column("item")
            at, prints, before, covering, lengths = [], [], [], [], []
            for i in range(len(piece)):
                row = words.row(i)
                if not len(row):
                    continue
                if len(row) < window:
                    whole = _sized(ngram_hashes(row, len(row)), len(row))
                    parts = [(whole, np.zeros(1, np.int64), whole)]
                else:
                    grams = _sized(ngram_hashes(row, GRAM), GRAM)
                    wholes = _sized(ngram_hashes(row, window), window)
                    run = window - GRAM + 1
                    inside = np.lib.stride_tricks.sliding_window_view(grams, run)
                    first = inside.argmin(axis=1)
                    parts = [(inside[np.arange(len(wholes)), first], first, wholes)]
                for a, b, c in parts:
                    at += [i] * len(a)
                    prints.append(a)
                    before.append(b)
                    covering.append(c)
                    lengths += [min(len(row), window)] * len(a)
            join = lambda x, kind: np.concatenate(x).astype(kind, copy=False) if x else np.zeros(0, kind)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at, pa.int64())), pa.array(join(prints, np.uint64).view(np.int64)),
                 pa.array(join(before, np.int64)), pa.array(join(covering, np.uint64).view(np.int64)),
                 pa.array(lengths, pa.int64())],
                ["item", "fingerprint", "before", "covering", "length"],
            )

    return items.mapInArrow(work, "item string, fingerprint long, before long, covering long, length long")


def _bit_map(windows: DataFrame) -> np.ndarray:
    """Marks for all benchmark fingerprints, by their leading bits."""
    rows = (
        windows.select(F.shiftrightunsigned("fingerprint", 64 - MAP_BITS).alias("bit"))
        .selectExpr("bit div 32 as at", "shiftleft(1L, cast(bit % 32 as int)) as bits")
        .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    marks = np.zeros(1 << (MAP_BITS - 5), dtype=np.uint32)
    marks[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return marks


def _candidates(docs: DataFrame, window: int, short: list[int], marks: np.ndarray) -> DataFrame:
    """Per document its words and the windows around fingerprints that the benchmark may have.

    ``hits`` holds (fingerprint, before, covering, starts): ``starts`` are
    the word positions of all occurrences of that window in the document.
    """

    def marked(prints: np.ndarray) -> np.ndarray:
        bit = _bit(prints)
        return (marks[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1

    def within(words, length: int) -> np.ndarray:
        """Whether a run of ``length`` words from each position stays in its text."""
        ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        count = max(0, len(words.hashes) - length + 1)
        return np.arange(count) + length <= ends[:count]

    def work(batches):
        run = window - GRAM + 1
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), ALPHANUMERIC)
            found = []  # rows of (start, fingerprint, before, covering)
            valid = within(words, GRAM)
            grams = _sized(ngram_hashes(words.hashes, GRAM), GRAM)
            # Runs of k-grams over the border of two texts may keep more hashes, never fewer.
            at = np.flatnonzero(winnow(grams, run) & valid)
            at = at[marked(grams[at])]
            if len(at):
                wholes = _sized(ngram_hashes(words.hashes, window), window)
                fits = within(words, window)
                text_of = np.searchsorted(words.offsets, at, side="right")
                for before in range(run):
                    start = at - before
                    ok = (start >= words.offsets[text_of - 1]) & (start < len(wholes))
                    ok[ok] = fits[start[ok]]
                    found.append((start[ok], grams[at[ok]], np.full(ok.sum(), before), wholes[start[ok]]))
            for length in short:
                grams = _sized(ngram_hashes(words.hashes, length), length)
                at = np.flatnonzero(within(words, length))
                at = at[marked(grams[at])]
                found.append((at, grams[at], np.zeros(len(at), np.int64), grams[at]))
            start, prints, before, covering = (
                np.concatenate(x) for x in zip(*found, strict=True)
            ) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
            text = np.searchsorted(words.offsets, start, side="right") - 1
            order = np.lexsort((start, before, prints, covering, text))
            start, prints, before, covering, text = (x[order] for x in (start, prints, before, covering, text))
            new = np.ones(len(start), dtype=bool)
            if len(start):
                new[1:] = ((text[1:] != text[:-1]) | (covering[1:] != covering[:-1])
                           | (prints[1:] != prints[:-1]) | (before[1:] != before[:-1]))
            first = np.flatnonzero(new)
            starts = pa.ListArray.from_arrays(
                pa.array(np.append(first, len(start)), pa.int32()), pa.array(start - words.offsets[text], pa.int64())
            )
            hits = pa.StructArray.from_arrays(
                [pa.array(prints[first].view(np.int64)), pa.array(before[first].astype(np.int64)),
                 pa.array(covering[first].view(np.int64)), starts],
                ["fingerprint", "before", "covering", "starts"],
            )
            of_text = np.searchsorted(text[first], np.arange(len(piece) + 1))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text_key"), pa.array(np.diff(words.offsets)),
                 pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), hits)],
                ["id", "text_key", "n_words", "hits"],
            )

    found = T.StructType.fromDDL(
        "n_words long, hits array<struct<fingerprint:long,before:long,covering:long,starts:array<long>>>"
    )
    schema = T.StructType([*docs.select("id", "text_key").schema, *found])
    return docs.mapInArrow(work, schema)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10,
) -> DataFrame:
    """Find every benchmark passage of ``window`` words inside the documents.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z.
    An item of fewer words, but not none, is one window. Returns one row per
    document: the id, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (sorted ids, as strings, of the items with such
    windows) and ``contaminated``. Null and empty texts have no words; items
    without words or text match nothing; an item without an id counts for
    the hit words but is not listed. Results depend on the text alone, so
    repeated rows and ids are fine; other columns are ignored.
    """
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} words")
    windows = store(_benchmark_windows(
        benchmark.select(F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text")), window
    ), "benchmark-windows")
    short = sorted(x[0] for x in windows.where(F.col("length") < window).select("length").distinct().collect())
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_key"),
    )
    scanned = store(_candidates(texts, window, short, _bit_map(windows)), "benchmark-candidates")

    key = ["fingerprint", "before", "covering"]
    known = store(windows.groupBy(*key, "length").agg(F.array_sort(F.collect_set("item")).alias("items")), "benchmark-items")
    # Copies of a text bring the same hits; they collapse here.
    hits = scanned.select("text_key", F.explode("hits").alias("hit")).select("text_key", "hit.*")
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1)))
    by_text = (
        hits.join(known, key).groupBy("text_key", "covering", "length")
        .agg(F.first("starts").alias("starts"), F.first("items").alias("items"))
        .select("text_key", "items", covered.alias("covered"))
        .groupBy("text_key")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).cast("long").alias("n_hit"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return scanned.select("id", "text_key", "n_words").join(store(by_text, "benchmark-hits"), "text_key", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
