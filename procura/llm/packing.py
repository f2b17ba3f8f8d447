"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized and cut into pieces no longer than a sequence.
Shortest-pack-first works on the histogram of piece lengths alone: lengths
are placed longest first, each into the packs that hold the fewest tokens
so far, and a whole group of equal packs is updated at once. Pieces then
find their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import bisect
import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.frames import pieces, store

CACHED_WORDS = 700_000
CACHED_LENGTH = 64
JOINED_WORDS = 500
# Marks that end a run of letters and form a token run of their own; the apostrophe may join letters, so it is not here.
MARKS = ".,;:!?#$%&*|"
_tokenizers: dict[int, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of whole texts for lower-casing tokenizers with word-end tokens.

    No token of such a vocabulary spans white space, so the ids of a text
    are those of its words in a row, and each known word costs one lookup.
    New words of letters alone are encoded many at a time: every word ends
    with a token that carries the word-end suffix.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        """One tokenizer per Python worker and definition."""
        key = zlib.crc32(definition.encode())
        if key not in _tokenizers:
            _tokenizers[key] = cls(definition)
        return _tokenizers[key]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if "\u03a3" not in text:  # a capital sigma is lower-cased by its place in the word
            text = unicodedata.normalize("NFC", text).lower()
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            self._learn(new)
        ids = b"".join([known[w] for w in words])
        for word in new:
            if len(word) > CACHED_LENGTH:
                known.pop(word, None)
                known.pop(word.rstrip(MARKS) or word, None)
        return ids

    def _learn(self, words: list[str]) -> None:
        known = self.known
        cores = [(w, w.rstrip(MARKS)) for w in words]
        cores = [(w, core if core.isalpha() else w) for w, core in cores]
        known |= self._letters(list({core for _, core in cores if core.isalpha() and core not in known}))
        others = {core for _, core in cores if not core.isalpha()} | {w[len(core) :] for w, core in cores}
        known |= self._separately([w for w in others if w not in known])
        for word, core in cores:
            if word is not core:
                known[word] = known[core] + known[word[len(core) :]]

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) != len(part):
                found |= self._separately(part)
                continue
            ids = ids.tobytes()
            found.update((w, ids[a:b]) for w, a, b in zip(part, [0, *ends], ends, strict=False))
        return found

    def _separately(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            for word, encoding in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                found[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        return found


def tokenize_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Rows (id, start, length, ids_crc32, doc_tokens, ids) of at most ``capacity`` tokens; ``ids`` is binary.

    Every document ends with ``end_id``; a null text is that id alone.
    """

    def work(batches):
        tokenizer = WordTokenizer.of(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        for piece in pieces(batches, "text"):
            at, start, length, crc, total, ids = [], [], [], [], [], []
            for i, text in enumerate(piece.column("text").to_pylist()):
                tokens = tokenizer.encode(text or "") + end
                for left in range(0, len(tokens), 4 * capacity):
                    part = tokens[left : left + 4 * capacity]
                    at.append(i)
                    start.append(left // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    total.append(len(tokens) // 4)
                    ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(at, pa.int64()))]
                + [pa.array(x, pa.int64()) for x in (start, length, crc, total)] + [pa.array(ids, pa.binary())],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    schema = docs.select("id").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens"):
        schema = schema.add(name, "long")
    return docs.select("id", "text").mapInArrow(work, schema.add("ids", "binary"))


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where pieces of each length go.

    Packs with the same free room are kept as groups (first sequence,
    count), so the work depends on the lengths, not on the number of pieces.
    New packs are opened only for tokens that the open ones can't hold.
    """
    groups: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []  # keys of groups, ascending
    placed, sequences = [], 0
    waiting = sum(length * count for length, count in histogram.items())
    room_left = 0

    def put(room: int, first: int, count: int) -> None:
        if room not in groups:
            groups[room] = []
            bisect.insort(free, room)
        groups[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank, moved = histogram[length], 0, []
        while left:
            if free and free[-1] >= length:
                room = free[-1]
                first, count = groups[room].pop()
            else:
                count = min(left, max(1, -(-(waiting - room_left) // capacity)))
                room, first = capacity, sequences
                sequences += count
                room_left += count * capacity
            used = min(left, count)
            waiting -= used * length
            room_left -= used * length
            placed.append((length, rank, first, capacity - room))
            moved.append((room - length, first, used))
            if used < count:
                groups[room].append((first + used, count - used))
            elif room in groups and not groups[room]:
                del groups[room]
                free.remove(room)
            rank, left = rank + used, left - used
            if not left or not (free and free[-1] >= length):
                # Packs of this round may take the same length again, after all others had one.
                for group in moved:
                    put(*group)
                moved = []
    return np.array(placed, dtype=np.int64).reshape(-1, 4)


def _ranked(rows: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in parallel even if one length is very common."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    order = Window.partitionBy("length", "part").orderBy("id", "start")
    return rows.withColumn("row", F.row_number().over(order)).join(offsets, ["length", "part"]).withColumn(
        "rank", F.col("base") + F.col("row") - 1
    ).drop("part", "row", "base")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = 4096, end_id: int = 2, keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` (default: word_bpe_49k.json in $TOKENIZER_DIR) is read
    once by the driver. Returns one row per piece: the id, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``, and with ``keep_ids`` the token ids
    (little-endian unsigned 32-bit integers). Null and empty texts are one
    ``end_id``; repeated rows and null ids are packed like any other; other
    columns are ignored; an empty table gives no pieces.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = tokenize_pieces(texts, definition, end_id, capacity)
    stored = store(rows.withColumn("piece", F.monotonically_increasing_id()) if keep_ids else rows.drop("ids"), "token-pieces")
    rows = stored.drop("ids")
    histogram = {x["length"]: x["n"] for x in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = shortest_pack_first(histogram, capacity)
    keys = (placed[:, 0] << 44) + placed[:, 1] if len(placed) else np.zeros(0, np.int64)
    order = np.argsort(keys)
    keys, placed = keys[order], placed[order]

    def place(batches):
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            sequence = placed[at, 2] + rank - placed[at, 1]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence), pa.array(placed[at, 3])], [*kept, "sequence_id", "offset"]
            )

    ranked = _ranked(rows)
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    packed = ranked.mapInArrow(place, schema)
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if keep_ids:
        # Only now do the token ids move, once, past a hash table of the small rows.
        packed = stored.select("piece", "ids").join(packed.hint("shuffle_hash"), "piece")
        columns.append("ids")
    return packed.select(F.col("id").alias(id_column), *columns)
