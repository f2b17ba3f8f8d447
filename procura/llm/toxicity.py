"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled text is a mix of
toxic (the class prior) and clean text, so the loss of clean text is the
unlabelled loss minus the toxic part of it, held at zero or above so that
the model can't gain by overfitting the confirmed examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import hashed_share, pieces, store
from procura.llm.words import ALPHANUMERIC, hash_words, mix

BUCKETS = 1 << 20
STEM_BYTES = 8


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text's words and word stems, and the offsets of the texts."""
    whole = hash_words(texts, ALPHANUMERIC)
    stems = hash_words(texts, ALPHANUMERIC, STEM_BYTES).hashes
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(whole.offsets))
    bucket = lambda x: (x >> np.uint64(44)).astype(np.int64)
    rows = np.unique(np.concatenate([text * BUCKETS + bucket(whole.hashes), text * BUCKETS + bucket(mix(stems + np.uint64(1)))]))
    return rows % BUCKETS, np.searchsorted(rows, np.arange(len(texts) + 1) * BUCKETS)


@dataclass
class PositiveUnlabelledModel:
    """A linear score over hashed words."""

    weights: np.ndarray  # float32, one per bucket
    bias: float

    def score(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(sums[offsets[1:]] - sums[offsets[:-1]] + self.bias, -500, 500)))


@dataclass
class TellingWords:
    """The words that lead: their buckets, in order, and the size of each one's input."""

    buckets: np.ndarray
    scale: np.ndarray

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """The telling words of each text, as positions in ``buckets``."""
        found, offsets = _features(texts)
        at = np.searchsorted(self.buckets, found)
        hit = np.append(self.buckets, -1)[at] == found
        ends = np.concatenate([[0], np.cumsum(hit)])[offsets]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[hit], pa.int32()))


def telling_words(in_pos: np.ndarray, n_pos: int, in_corpus: np.ndarray, n_corpus: int, smoothing: float = 3.0) -> TellingWords:
    """Words that are typical of the confirmed examples, by document frequency.

    Each word's input is the log ratio of the examples that hold it to the
    number expected from the whole corpus. ``smoothing`` examples are added
    to both, so a word that few examples hold counts for little.
    """
    ratio = np.log(in_pos + smoothing) - np.log(n_pos * (in_corpus / n_corpus) + smoothing)
    telling = np.flatnonzero(ratio > 0.7)
    return TellingWords(telling, ratio[telling])


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()


def fit_positive_unlabelled(
    positive: pa.ListArray, unlabelled: pa.ListArray, times: np.ndarray, prior: float, scale: np.ndarray,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-4,
) -> np.ndarray:
    """The weight of every telling word, then the bias, that minimise the non-negative risk by Adam.

    Each list holds a text's telling words; an unlabelled one stands for ``times`` texts.
    """
    (rp, cp), (ru, cu) = _entries(positive), _entries(unlabelled)
    n_pos, n_all, share = len(positive), len(unlabelled), times / times.sum()
    weights = np.zeros(len(scale) + 1)
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    weights[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -60, 60)))
    for step in range(1, steps + 1):
        w, bias = weights[:-1] * scale, weights[-1]
        zp = np.bincount(rp, w[cp], n_pos) + bias
        zu = np.bincount(ru, w[cu], n_all) + bias
        # Logistic losses: log(1 + exp(-z)) for toxic, log(1 + exp(z)) for clean.
        clean = share @ np.logaddexp(0, zu) - prior * np.logaddexp(0, zp).mean()
        gp, gu = -prior * sigmoid(-zp) / n_pos, np.zeros(n_all)
        if clean >= 0:
            gp -= prior * sigmoid(zp) / n_pos
            gu = sigmoid(zu) * share
        else:
            gp, gu = prior * sigmoid(zp) / n_pos, -sigmoid(zu) * share
        slope = np.append(
            (np.bincount(cp, gp[rp], len(scale)) + np.bincount(cu, gu[ru], len(scale))) * scale + decay * weights[:-1],
            gp.sum() + gu.sum(),
        )
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        weights -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return np.append(weights[:-1] * scale, weights[-1])


def _blocks(texts: DataFrame, telling: TellingWords, blocks: int) -> DataFrame:
    """Rows (block, words, times): all texts by their telling words, spread evenly over the blocks.

    Texts with the same telling words are one row in each block, so
    neither copies nor the many texts without such words weigh on one block.
    """

    def work(batches):
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([telling.lists(piece.column("text"))], ["words"])

    sets = texts.select("text").mapInArrow(work, "words array<int>").groupBy("words").agg(F.count("*").alias("n"))
    parts = F.least("n", F.lit(blocks))
    return sets.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.pmod(F.xxhash64("words") + F.col("part"), F.lit(blocks)).alias("block"), "words",
        (F.floor(F.col("n") / F.col("parts")) + (F.col("part") < F.col("n") % F.col("parts")).cast("long")).alias("times"),
    )


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The number of documents per bucket, and of all documents."""

    def work(batches):
        counts = np.zeros(BUCKETS + 1, np.int64)  # the last one counts the documents
        for piece in pieces(batches, "text"):
            counts[:-1] += np.bincount(_features(piece.column("text"))[0], minlength=BUCKETS)
            counts[-1] += len(piece)
        found = np.flatnonzero(counts)
        for at in range(0, len(found), 1 << 16):
            some = found[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts[:-1], int(counts[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    most_positive: int = 6_000, block_texts: int = 20_000,
) -> PositiveUnlabelledModel:
    """Fit on confirmed toxic documents and on all documents as unlabelled ones.

    At most about ``most_positive`` confirmed documents are used, chosen by a
    hash of the id. All documents are split into blocks of about
    ``block_texts``; each block fits a model of its own in a Spark task, and
    the models are averaged. Only positive labels and the labelled share of
    positives (the class prior) are used. Labels without a value are left
    out; with no positive label every text gets the same low score.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label is not null and id is not null")
    seen = known.agg(F.count("*"), F.sum((F.col("label") == 1).cast("int"))).first()
    prior = min(0.95, max(1e-3, (seen[1] or 0) / max(1, seen[0])))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = hashed_share(known.where("label = 1").select("id"), most_positive).distinct().orderBy(F.xxhash64("id", F.lit(0)), "id").limit(most_positive)
    # An id on many rows counts once.
    confirmed = store(texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text")), "confirmed-toxic")
    weights, bias = np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior)))
    in_pos, n_pos = _document_frequencies(confirmed)
    if not n_pos:
        return PositiveUnlabelledModel(weights, bias)
    in_corpus, n_corpus = _document_frequencies(texts)
    telling = telling_words(in_pos, n_pos, in_corpus, n_corpus)
    positive = _blocks(confirmed, telling, 1).select(F.explode(F.array_repeat("words", F.col("times").cast("int"))).alias("words")).toArrow()
    positive = positive.column("words").combine_chunks()

    def fit(block: pa.Table) -> pa.Table:
        found = fit_positive_unlabelled(
            positive, block.column("words").combine_chunks(), block.column("times").to_numpy().astype(float), prior, telling.scale
        )
        return pa.table({"word": np.arange(len(found)), "weight": found})

    fitted = _blocks(texts, telling, -(-n_corpus // block_texts)).groupBy("block").applyInArrow(fit, "word long, weight double")
    averaged = fitted.groupBy("word").agg(F.avg("weight").alias("weight")).orderBy("word").toArrow().column("weight").to_numpy()
    weights[telling.buckets] = averaged[:-1]
    return PositiveUnlabelledModel(weights, float(averaged[-1]))


def score_toxicity(
    docs: DataFrame, model: PositiveUnlabelledModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows (id, score) for every document; null and empty texts get the score of a text without telling words."""

    def work(batches):
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(model.score(*_features(piece.column("text"))))], ["id", "score"]
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(work, schema).withColumnRenamed("id", id_column)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold``: the CRC-32 of its key's text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
