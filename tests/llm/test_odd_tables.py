"""Every corpus operator on a table without rows and on tables with columns named like its own."""

from __future__ import annotations

import numpy as np
import pytest

from procura.llm.alignment import align_tokenizers
from procura.llm.decontaminate import benchmark_overlap
from procura.llm.embeddings import near_duplicate_vectors
from procura.llm.extraction import extract_main_text
from procura.llm.jaccard import ngram_jaccard_components
from procura.llm.language import identify_language
from procura.llm.lines import drop_site_boilerplate
from procura.llm.packing import pack_documents
from procura.llm.quality import score_quality
from procura.llm.sharding import read_shards, write_shards
from procura.llm.toxicity import BUCKETS, PositiveUnlabelledModel, score_toxicity
from procura.llm.warc import read_archives, write_archives
from procura.llm.whitening import whiten_vectors


MODEL = PositiveUnlabelledModel(np.linspace(-1, 1, BUCKETS, dtype=np.float32), 0.0)


def _sharded(docs, folder):
    write_shards(docs, folder, 3)
    return read_shards(docs.sparkSession, folder)


def _archived(docs, folder):
    write_archives(docs, folder, id_column="doc_id", url_column="source", payload_column="text")
    return read_archives(docs.sparkSession, folder)


OPERATORS = {
    "alignment": lambda docs, _: align_tokenizers(docs),
    "archives": _archived,
    "boilerplate": lambda docs, _: drop_site_boilerplate(docs),
    "decontamination": lambda docs, _: benchmark_overlap(docs, docs.selectExpr("cast(doc_id as string) as item_id", "text")),
    "extraction": lambda docs, _: extract_main_text(docs.selectExpr("doc_id as page_id", "source as url", "text as html")),
    "jaccard": lambda docs, _: ngram_jaccard_components(docs),
    "language": lambda docs, _: identify_language(docs, {"xx": b"some sample text"}),
    "packing": lambda docs, _: pack_documents(docs),
    "packing with ids": lambda docs, _: pack_documents(docs, keep_ids=True),
    "quality": lambda docs, _: score_quality(docs, None),
    "sharding": _sharded,
    "toxicity": lambda docs, _: score_toxicity(docs, MODEL),
    "vectors": lambda docs, _: near_duplicate_vectors(docs.selectExpr("doc_id as vec_id", "array(1.0f, 2.0f) as embedding")),
    "whitening": lambda docs, _: whiten_vectors(docs.selectExpr("doc_id as vec_id", "array(1.0f, 2.0f) as embedding")),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table(spark, workdir, name):
    assert OPERATORS[name](spark.createDataFrame([], "doc_id long, text string, source string"), f"{workdir}/out").count() == 0


CLASHES = ["id", "score", "dropped_lines", "length", "rank", "ids", "piece", "component_id", "shard", "lang_pred", "copies", "site", "page", "node", "original"]


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_clashing_columns_change_nothing(spark, workdir, name):
    rows = [(i, f"text number {i} and some more words" if i else None, "s") for i in range(4)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clashing = plain.selectExpr("*", *[f"'clash' as {c}" for c in CLASHES])
    found = [OPERATORS[name](docs, f"{workdir}/{i}") for i, docs in enumerate((plain, clashing))]
    shown = [c for c in found[0].columns if c != "archive"]
    first, second = (sorted(map(str, df.select(shown).collect())) for df in found)
    assert len(first) == 4 and first == second
