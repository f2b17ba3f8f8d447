"""Align the tokens of two tokenizers and count which ids stand for the same bytes.

Texts that occur many times are tokenized once: documents are grouped by
their exact text, each distinct text is aligned, its id pairs count as many
times as it has copies, and the measures go back to every copy.

Tokenizer A is byte-level BPE with the usual split into words, numbers and
marks; B is SentencePiece BPE, which marks a space by U+2581. Where both
have a token end, a group of tokens ends; tokens of one group are linked.
"""

from __future__ import annotations

import json
import os
import zlib
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.frames import pieces, store

# Links of a group that are listed one by one; groups with more are counted by distinct ids.
WIDE_GROUP = 4096
# Id pairs that are joined by broadcast, the most common ones; all others are joined by a shuffle.
COMMON_PAIRS = 1 << 20
# Byte-level BPE merges bytes within these stretches only.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_aligners: dict[int, Aligner] = {}


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level BPE: printable bytes stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Token ids of both tokenizers and the groups they form."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Ids follow the order of the merges, so the vocabulary alone defines the encoding.
        alphabet = _byte_level_alphabet()
        definition = json.loads(a_definition)
        special = {x["content"] for x in definition["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in special}
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) else piece.replace("\u2581", " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Every id as text with what may follow it: another id of its side, the other side, or the next group.
        self.names = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    @classmethod
    def of(cls, a_definition: str, b_model: bytes) -> Aligner:
        """One aligner per Python worker and pair of tokenizers."""
        key = zlib.crc32(b_model, zlib.crc32(a_definition.encode()))
        if key not in _aligners:
            _aligners[key] = cls(a_definition, b_model)
        return _aligners[key]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of a space and ``text`` by A and B; None if B, which adds the space itself, doesn't give their bytes back."""
        b = self.b.encode(text)
        whole = b"".join([self.b_bytes[i] for i in b]) == b" " + text.encode()
        return (self.a.encode_ordinary(" " + text), b) if whole else None

    def groups(self, encoded: list[tuple[list[int], list[int]]]) -> Groups:
        """Cut the tokens of several texts into groups that end where both tokenizers end a token."""
        a, b = (np.array(list(chain.from_iterable(x)), np.int64) for x in zip(*encoded))
        a_text, b_text = (np.repeat(np.arange(len(encoded)), [len(x) for x in side]) for side in zip(*encoded))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_last, b_last = (_among(x, y) for x, y in ((a_ends, b_ends), (b_ends, a_ends)))
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        a_before, b_before = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size

        # Ids in the order of their groups, A before B, each with the mark that follows it.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = 3 * a + a_last
        order[np.arange(len(b)) + (a_before + a_size)[b_group]] = 3 * b + 2 * b_last
        per_text = [np.bincount(x, minlength=len(encoded)) for x in (a_text, b_text, a_text[a_last])]
        names, at, hashes = self.names, 0, []
        for n in (per_text[0] + per_text[1]).tolist():
            hashes.append(sha256("".join([names[i] for i in order[at : at + n].tolist()])[:-1].encode()).hexdigest())
            at += n

        # Links: every A token meets all B tokens of its group. Wide groups are counted by distinct ids.
        wide = a_size * b_size > WIDE_GROUP
        meets = np.where(wide, 0, b_size)[a_group]
        left = np.repeat(np.arange(len(a)), meets)
        right = np.arange(len(left)) - np.repeat(np.cumsum(meets) - meets - b_before[a_group], meets)
        a_ids, b_ids = len(self.a_bytes), len(self.b_bytes)
        keys, links = np.unique((a_text[left] * a_ids + a[left]) * b_ids + b[right], return_counts=True)
        for g in np.flatnonzero(wide):
            x, n = np.unique(a[a_before[g] : a_before[g] + a_size[g]], return_counts=True)
            y, m = np.unique(b[b_before[g] : b_before[g] + b_size[g]], return_counts=True)
            keys = np.concatenate([keys, ((a_text[a_before[g]] * a_ids + x)[:, None] * b_ids + y).ravel()])
            links = np.concatenate([links, (n[:, None] * m).ravel()])
        if wide.any():
            keys, at = np.unique(keys, return_inverse=True)
            links = np.bincount(at, links).astype(np.int64)
        text, pair = np.divmod(keys, a_ids * b_ids)
        n_links = np.bincount(a_text, b_size[a_group], len(encoded)).astype(np.int64)
        return Groups([*per_text, n_links], hashes, np.bincount(text, minlength=len(encoded)), *np.divmod(pair, b_ids), links)


@dataclass
class Groups:
    """Aligned texts: four counts and a hash for each, and their distinct id pairs one text after the other."""

    counts: list[np.ndarray]  # tokens of A, tokens of B, groups, links
    hashes: list[str]
    pairs: np.ndarray  # pairs of each text
    a: np.ndarray
    b: np.ndarray
    links: np.ndarray  # links of each pair


def _among(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    found = np.zeros(max(ends[-1], others[-1]) + 1, dtype=bool)
    found[others] = True
    return found[ends]


_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(texts: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """Align each row's ``text``; rows that can't be aligned are left out.

    Returns ``text_hash`` and ``copies`` as given, the four counts,
    ``groups_hash`` (SHA-256 of the groups' text form), and the distinct id
    pairs as the arrays ``a`` and ``b`` with the number of links of each.
    """
    def work(batches):
        aligner = Aligner.of(a_definition, b_model)
        for piece in pieces(batches, "text"):
            encoded = [aligner.encode(text) if text else None for text in piece.column("text").to_pylist()]
            rows = pa.array([i for i, x in enumerate(encoded) if x], pa.int64())
            if not len(rows):
                continue
            found = aligner.groups([x for x in encoded if x])
            offsets = pa.array(np.cumsum([0, *found.pairs]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("text_hash").take(rows), piece.column("copies").take(rows), *map(pa.array, found.counts), pa.array(found.hashes)]
                + [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((found.a, pa.int32()), (found.b, pa.int32()), (found.links, pa.int64()))],
                ["text_hash", "copies", *_MEASURES, "groups_hash", "a", "b", "links"],
            )

    schema = "text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_hash string, a array<int>, b array<int>, links array<long>"
    return texts.select("text_hash", "copies", "text").mapInArrow(work, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked id pair (a, b) with ``n``, the documents that hold it, and ``best``: no other pair of ``a`` has more."""
    counts = store(
        aligned.select("copies", F.explode(F.arrays_zip("a", "b")).alias("x")).groupBy("x.a", "x.b").agg(F.sum("copies").alias("n")), "pair-counts"
    )
    # One row per id of the vocabulary, however many documents there are.
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _common_from(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*")).collect())
    power, pairs = max(sizes, default=0) + 1, 0
    while power and pairs + sizes.get(power - 1, 0) <= most:
        power -= 1
        pairs += sizes.get(power, 0)
    return 1 << power


def align_tokenizers(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None,
    id_column: str = "doc_id", text_column: str = "text", common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Align two tokenizers over all documents.

    ``byte_level_file`` and ``piece_file`` (default: byte_bpe_50k.json and
    piece_bpe_32k.model in $TOKENIZER_DIR) are read once by the driver.
    Returns per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links of pairs that no other pair
    of their A id exceeds), ``count_sum`` (documents that hold the pair,
    summed over the links) and ``groups_hash``. Texts that are null, empty
    or not given back by a tokenizer have zeros and an empty hash. Repeated
    rows and ids count each; other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_definition = file.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        b_model = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    text_hash = F.unhex(F.sha2(F.col("text"), 256))
    texts = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_hash", text_hash)
    aligned = store(align_texts(texts, a_definition, b_model), "aligned-texts")
    counts = store(pair_counts(aligned), "best-pairs")

    pair = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    least = _common_from(counts, common_pairs)
    keyed = counts.select(pair.alias("pair"), "n", "best")
    linked = aligned.select("text_hash", F.explode(F.arrays_zip("a", "b", "links")).alias("x")).select("text_hash", "x.*").select(
        "text_hash", pair.alias("pair"), "links"
    )
    common = F.broadcast(keyed.where(F.col("n") >= least))
    found = linked.join(common, "pair")
    if least > 1:
        rare = keyed.where(F.col("n") < least)
        found = found.unionByName(linked.join(common, "pair", "left_anti").join(rare, "pair").select(found.columns))
    sums = found.groupBy("text_hash").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    measures = aligned.select("text_hash", *_MEASURES, "groups_hash").join(sums, "text_hash")
    names = [*_MEASURES, "n_best", "count_sum"]
    return rows.select("id", text_hash.alias("text_hash")).join(measures, "text_hash", "left").select(
        F.col("id").alias(id_column), *[F.coalesce(c, F.lit(0)).alias(c) for c in names], F.coalesce("groups_hash", F.lit("")).alias("groups_hash")
    )
