"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.decontaminate import benchmark_overlap
from procura.llm.frames import store
from procura.llm.jaccard import ngram_jaccard_components
from procura.llm.lines import drop_site_boilerplate
from procura.llm.packing import pack_documents
from procura.llm.quality import score_quality, train_quality
from procura.sources.tables import table_path


# Numbers the rows from the first stage on: ids may be missing or repeated.
ROW = "__corpus_row"


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row number is not among ``rows``, a single column."""
    gone = store(rows.toDF("__gone"), "dropped-documents")
    return docs.join(gone, docs[ROW] == gone["__gone"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, rejects, and number the others."""
    model = train_quality(docs.select("doc_id", "text"), spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model, score_column="__score").where("__score >= 0.5").drop("__score").withColumn(
        ROW, F.monotonically_increasing_id()
    )


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that many pages of their source share."""
    return drop_site_boilerplate(docs).drop("dropped_lines").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of similar documents."""
    groups = store(ngram_jaccard_components(docs, id_column=ROW).select(ROW, "component_id"), "similar-documents")
    ids = docs.select(ROW, "doc_id")
    # A group is named after one of its rows, so groups of one have no other row.
    several = groups.where(F.col(ROW) != F.col("component_id")).select("component_id").distinct()
    members = groups.join(several, "component_id").join(ids, ROW)
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("kept"))
    return _without(docs, members.join(kept, "component_id").where(F.col(ROW) != F.col("kept")).select(ROW))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, benchmark_overlap(docs, benchmark, id_column=ROW).where("contaminated").select(ROW))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
