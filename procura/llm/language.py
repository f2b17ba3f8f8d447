"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with
every dictionary; the one that saves most is that of its language, since
it holds most of the text's syllables and words.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from procura.llm.frames import pieces

UNDETERMINED = "und"
LEVEL = 6
# Texts are compressed in blocks, so that the dictionary matters from start to end.
BLOCK_BYTES = 4096
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> str:
    """Lower-case words alone: marks and digits belong to no language."""
    return _NO_LETTERS.sub(" ", text.lower())


def _compressors(dictionaries: dict[str, bytes], level: int = LEVEL) -> dict:
    from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

    found = {}
    for language, content in dictionaries.items():
        dictionary = ZstdCompressionDict(content, dict_type=DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        found[language] = ZstdCompressor(dict_data=dictionary, write_content_size=False)
    return found


def _sizes(compressors: dict, text: bytes) -> dict[str, int]:
    blocks = [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
    return {language: sum(len(c.compress(block)) for block in blocks) for language, c in compressors.items()}


def train_dictionaries(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", dictionary_bytes: int = 1 << 16, slice_chars: int = 1024
) -> dict[str, bytes]:
    """A dictionary for each language of the labelled texts.

    Each holds at most ``dictionary_bytes`` of sample text: one slice of up
    to ``slice_chars`` from each of as many different texts as that takes,
    chosen by hash. The driver gets at most about four times the
    dictionaries' size. A first third of the slices then judges the others:
    those that suit another language better, such as passages quoted from
    it, are left out.
    """
    hashed = F.xxhash64("text")
    labelled = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where(
        "language is not null and length(text) > 0"
    )
    wanted = 3 * dictionary_bytes // slice_chars
    texts = labelled.groupBy("language").agg(F.approx_count_distinct(hashed).alias("texts"))
    share = F.least(F.lit(1.0), F.lit(1.25 * wanted) / F.col("texts"))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - slice_chars)).cast("int") + 1
    chosen = (
        labelled.join(F.broadcast(texts), "language")
        .where((hashed / 2.0**64 + 0.5) <= share)
        .select("language", F.substring("text", start, F.lit(slice_chars)).alias("slice"))
        .distinct()
    )
    slices: dict[str, list[bytes]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r["language"], hash_order(r["slice"]))):
        slices.setdefault(row["language"], []).append(_plain(row["slice"]).encode() + b" ")
    first = {language: found[: max(1, len(found) // 3)] for language, found in slices.items()}
    judges = _compressors({language: b"".join(found) for language, found in first.items()})
    dictionaries = {}
    for language, found in slices.items():
        own = [x for x in found[len(first[language]) :] if (sizes := _sizes(judges, x))[language] == min(sizes.values())]
        dictionaries[language] = b"".join(own or found)[:dictionary_bytes]
    return dictionaries


def hash_order(text: str) -> int:
    """An order of texts that has nothing to do with their beginnings."""
    from zlib import crc32

    return crc32(text.encode())


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", least_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_certain`` to every row.

    ``lang_score`` is the share by which the best dictionary's result is
    smaller than the next one's, from 0 to 1. Below ``least_margin`` the
    language is a guess, and ``lang_certain`` is false. Null texts, texts
    without a letter, and all texts if no language was learned, are ``und``
    with a score of 0. Columns of these three names are replaced; all others
    pass through.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_certain")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])

    def judge(compressors: dict, text: str | None) -> tuple[str, float]:
        plain = _plain(text or "")
        if not compressors or not any(c.isalpha() for c in plain):
            return UNDETERMINED, 0.0
        sizes = _sizes(compressors, plain.encode())
        best = min(sizes, key=sizes.get)
        others = [size for language, size in sizes.items() if language != best]
        return best, 1 - sizes[best] / min(others) if others else 1.0

    def work(batches):
        compressors = _compressors(dictionaries)
        for piece in pieces(batches, text_column):
            found = [judge(compressors, text) for text in piece.column(text_column).to_pylist()]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*piece.schema.names, "lang_pred", "lang_score"]
            )

    return kept.mapInArrow(work, schema).withColumn("lang_certain", F.col("lang_score") >= least_margin)
