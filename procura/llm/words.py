"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are read straight from the Arrow buffer as bytes, so no Python object
is made per word. Words are runs of "word bytes"; a 64-bit polynomial hash
of each run comes from one prefix sum over the bytes. Long columns are
worked through in segments, so memory stays near ten times SEGMENT_BYTES
plus the hashes themselves, whatever the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


# Words between white space: space and the controls 9 to 13 separate.
SPACED = _table([32, *range(9, 14)])
# Words of digits, letters and every non-ASCII character.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BYTE_VALUES = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n."""
    ahead = np.full(n, _BASE, dtype=np.uint64)
    back = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    ahead[0] = back[0] = 1
    return np.multiply.accumulate(ahead), np.multiply.accumulate(back)


_POWERS: tuple[np.ndarray, np.ndarray] | None = None


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if large else np.int32
    if len(texts) == 0 or data is None or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]
    return raw, at - at[0]


@dataclass
class WordRuns:
    """Hashes of all words of a column, in order, with their byte spans."""

    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # byte position of each word in the column's buffer
    ends: np.ndarray
    offsets: np.ndarray  # words of row i: offsets[i]:offsets[i + 1]

    def row(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i] : self.offsets[i + 1]]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, first_bytes: int | None = None) -> WordRuns:
    """Hash every word of every row, or only its ``first_bytes``; A-Z count as a-z."""
    global _POWERS
    raw, offsets = string_buffers(texts)
    is_word = word_bytes[raw]
    before = np.empty(len(raw), dtype=bool)
    after = np.empty(len(raw), dtype=bool)
    if len(raw):
        before[0] = after[-1] = False
        before[1:] = is_word[:-1]
        after[:-1] = is_word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(raw))]
        before[inner] = False
        after[inner - 1] = False
    starts = np.flatnonzero(is_word & ~before)
    ends = np.flatnonzero(is_word & ~after) + 1
    del before, after, is_word
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        # At least one word, and as many more as end within the segment.
        stop = max(done + 1, int(np.searchsorted(ends, first + SEGMENT_BYTES, side="right")))
        last = ends[stop - 1]
        size = int(last - first)
        if _POWERS is None or len(_POWERS[0]) < size + 1:
            _POWERS = _powers(max(size, SEGMENT_BYTES) + 1)
        ahead, back = _POWERS
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LOWER_VALUES[raw[first:last]] * ahead[:size], out=sums[1:])
        a, b = starts[done:stop] - first, ends[done:stop] - first
        if first_bytes:
            b = np.minimum(b, a + first_bytes)
        hashes[done:stop] = (sums[b] - sums[a]) * back[a]
        done = stop
    return WordRuns(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


_PLACES = np.array([pow(0xD6E8FEB86659FD93, i, 1 << 64) for i in range(64)], dtype=np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, one per start; the hash of a run depends on its words only."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total += words[i : i + count] * _PLACES[i]
    return mix(total)
