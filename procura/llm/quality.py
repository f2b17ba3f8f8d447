"""Quality scores by attention over passages.

A document is a bag of passages with one label for the bag. Each passage is
encoded from its characters and words; gated attention learns from the
document labels how much each passage counts; the weighted sum of the
encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import hashed_share, pieces
from procura.llm.words import SPACED, hash_words, mix, string_buffers

PASSAGE_WORDS = 100
PAIRS = 64

# Kinds of bytes whose shares describe a passage.
_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), (32, 9, 13), (10,), b".,;:'-", b"!?"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 8
WIDTH = 9 + PAIRS + 6


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (of about PASSAGE_WORDS words), and the offsets of the texts.

    A text without words is one passage of zeros.
    """
    raw, at = string_buffers(texts)
    words = hash_words(texts, SPACED)
    counts = np.diff(words.offsets)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    total = int(offsets[-1])
    text = np.repeat(np.arange(len(texts)), counts)
    of_word = offsets[text] + (np.arange(len(text)) - words.offsets[text]) // PASSAGE_WORDS
    # A passage's bytes go from its first word to the next passage.
    first = np.flatnonzero(np.diff(of_word, prepend=-1))
    passage, begin = of_word[first], words.starts[first]
    end = np.minimum(np.append(begin[1:], len(raw)), at[1:][text[first]])
    byte_passage = np.repeat(passage, end - begin)
    used = raw[begin[0] :] if len(begin) else raw[:0]
    if len(byte_passage) != len(used):
        keep = np.zeros(len(raw) + 1, dtype=np.int64)
        np.add.at(keep, begin, 1)
        np.add.at(keep, end, -1)
        used = raw[np.cumsum(keep[:-1]) > 0]
    size = np.maximum(1, np.bincount(byte_passage, minlength=total))[:, None]
    kinds = np.bincount(byte_passage * 9 + _KINDS[used], minlength=total * 9).reshape(-1, 9) / size
    pair = used.astype(np.uint32)
    pair[:-1] = (pair[:-1] * np.uint32(0x9E37) + pair[1:] * np.uint32(0x79B9)) >> np.uint32(7)
    pairs = np.bincount(byte_passage * PAIRS + pair % PAIRS, minlength=total * PAIRS).reshape(-1, PAIRS) / size
    number = np.maximum(1, np.bincount(of_word, minlength=total))
    length = (words.ends - words.starts).astype(np.float64)
    mean = np.bincount(of_word, length, total) / number
    spread = np.sqrt(np.maximum(0, np.bincount(of_word, length**2, total) / number - mean**2))
    _, one = np.unique(mix(words.hashes + of_word.astype(np.uint64)), return_index=True)
    distinct = np.bincount(of_word[one], minlength=total) / number
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    repeated = np.bincount(of_word[again], minlength=total) / number
    _, one = np.unique(mix(words.hashes + text.astype(np.uint64)), return_index=True)
    new = np.bincount(of_word[one], minlength=total) / number
    shape = np.stack([mean / 10, spread / 10, distinct, repeated, new, np.log1p(number) / 5], axis=1)
    return np.concatenate([np.sqrt(kinds), np.sqrt(pairs), shape], axis=1).astype(np.float32), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer; ``mean`` and ``scale`` standardise the features."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        x = np.clip((x - self.mean) * self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode0"])
        t, g = np.tanh(h @ p["view"]), _sigmoid(h @ p["gate"])
        e = (t * g) @ p["attend"]
        bag = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        e = np.exp(e - np.maximum.reduceat(e, offsets[:-1])[bag])
        a = e / np.add.reduceat(e, offsets[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, offsets[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "s": _sigmoid(z @ p["score"] + p["score0"])}

    def score(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.forward(x, offsets)["s"] if len(offsets) > 1 else np.zeros(0)

    def slopes(self, f: dict[str, np.ndarray], labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss."""
        p, bag = self.parts, f["bag"]
        d = weights * (f["s"] - labels)
        dz = d[:, None] * p["score"]
        da = (dz[bag] * f["h"]).sum(axis=1)
        mean = np.bincount(bag, f["a"] * da, len(d))
        de = f["a"] * (da - mean[bag])
        dt = de[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz[bag] + dt @ p["view"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dh, "encode0": dh.sum(axis=0), "view": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ d, "score0": np.array(d.sum()),
        }


def fit_attention(
    x: np.ndarray, offsets: np.ndarray, labels: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 128,
    rate: float = 0.004, decay: float = 1e-4, seed: int = 0,
) -> AttentionModel:
    """Fit by Adam on batches of documents; both classes weigh the same in sum."""
    random = np.random.default_rng(seed)
    some = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    parts = {
        "encode": some(x.shape[1], width), "encode0": np.zeros(width), "view": some(width, width),
        "gate": some(width, width), "attend": some(width), "score": some(width), "score0": np.array(0.0),
    }
    model = AttentionModel(x.mean(axis=0), 1 / (x.std(axis=0) + 1e-3), parts)
    share = min(0.95, max(0.05, labels.mean()))
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    m, v = ({k: np.zeros_like(p) for k, p in parts.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            sizes = offsets[docs + 1] - offsets[docs]
            own = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.repeat(offsets[docs] - own[:-1], sizes) + np.arange(own[-1])
            slopes = model.slopes(model.forward(x[rows], own), labels[docs], weights[docs] / len(docs))
            step += 1
            for k, g in slopes.items():
                g = g + decay * parts[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g**2
                parts[k] = parts[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    most: int = 6_000,
) -> AttentionModel | None:
    """Fit on at most ``most`` labelled documents, chosen by a hash of the id.

    Labels without a value or document are left out. Without any labelled
    document there is no model.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label is not null and id is not null")
    chosen = hashed_share(known, most).groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id", F.lit(0)), "id").limit(most)

    def work(batches):
        for piece in pieces(batches, "text"):
            x, offsets = encode_passages(piece.column("text"))
            flat = pa.array((offsets * WIDTH).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("label"), pa.ListArray.from_arrays(flat, pa.array(x.ravel()))], ["label", "features"]
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    # An id on many rows counts once.
    texts = texts.groupBy("id").agg(F.max("label").alias("label"), F.min("text").alias("text"))
    rows = texts.select(F.col("label").cast("double").alias("label"), "text").mapInArrow(
        work, "label double, features array<float>"
    ).toArrow()
    if not len(rows):
        return None
    lists = rows.column("features").combine_chunks()
    offsets = (lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()) // WIDTH
    return fit_attention(lists.flatten().to_numpy().reshape(-1, WIDTH), offsets, rows.column("label").to_numpy())


def score_quality(
    docs: DataFrame, model: AttentionModel | None, text_column: str = "text", score_column: str = "score"
) -> DataFrame:
    """Add the score (0 to 1, higher is better) to every row; all other columns are kept.

    Null and empty texts are scored as one empty passage. Without a model
    every score is 1.
    """
    docs = docs.drop(score_column)

    def work(batches):
        for piece in pieces(batches, text_column):
            score = model.score(*encode_passages(piece.column(text_column))) if model else np.ones(len(piece))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score, pa.float64())], [*piece.schema.names, score_column])

    return docs.mapInArrow(work, T.StructType([*docs.schema, T.StructField(score_column, T.DoubleType())]))
