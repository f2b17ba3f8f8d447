"""Every operator over its whole table, as functions of (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.alignment import align_tokenizers
from procura.llm.decontaminate import benchmark_overlap
from procura.llm.embeddings import near_duplicate_vectors
from procura.llm.extraction import extract_main_text
from procura.llm.jaccard import ngram_jaccard_components
from procura.llm.language import identify_language, train_dictionaries
from procura.llm.lines import drop_site_boilerplate
from procura.llm.packing import pack_documents
from procura.llm.quality import score_quality, train_quality
from procura.llm.sharding import read_shards, shard_of, write_shards
from procura.llm.toxicity import in_fold, score_toxicity, train_toxicity
from procura.llm.warc import read_archives, write_archives
from procura.llm.whitening import whiten_vectors
from procura.session import run_folder
from procura.sources.tables import table_path

SHARDS = 24


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = train_quality(docs.select("doc_id", "text"), _read(spark, folder, "labels").where(~held_out))
    return _judged(score_quality(docs.select("doc_id", "text"), model), held_out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096."""
    return pack_documents(_read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    path = run_folder(spark, "archives")
    write_archives(_read(spark, folder, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in the documents."""
    return benchmark_overlap(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many pages of their source share."""
    return drop_site_boilerplate(_read(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared five-word shingles, at a Jaccard similarity of 0.8."""
    return ngram_jaccard_components(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = train_toxicity(docs, _read(spark, folder, "labels").where(~held_out))
    return _judged(score_toxicity(docs, model), held_out)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9."""
    return near_duplicate_vectors(_read(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards, with the shard each would have among 25."""
    path = run_folder(spark, "shards")
    write_shards(_read(spark, folder, "documents"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path).select(
        F.col("id").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("id"), SHARDS + 1, 0).cast("int").alias("grown_shard"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all embeddings, one row per component."""
    found = whiten_vectors(_read(spark, folder, "embeddings"))
    return found.select("*", F.posexplode(F.arrays_zip("whitened", F.col("explained").alias("share"))).alias("at", "x")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("x.whitened").alias("whitened"),
        F.col("x.share").alias("explained"), "identity_error",
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(_read(spark, folder, "documents")).withColumnRenamed("groups_hash", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    dictionaries = train_dictionaries(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_certain").alias("certain")
    )
