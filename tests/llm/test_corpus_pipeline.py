"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, tmp_path):
    random_ = random.Random(4)
    a, b, c, d, passage = (" ".join(f"w{random_.randrange(9000)}" for _ in range(40)) for _ in range(5))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (7, c), (2, d), (3, passage), (3, "own text"), (None, f"{passage} more"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id())
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stage(spark, docs, str(tmp_path))
    got = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert got == sorted([(1, a), (None, b), (2, c), (2, d), (3, "own text"), (None, None)], key=str)
