"""Distributed ranking against a brute-force sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from procura.functions.ranking import rank_rows


def _data(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        measure = None if rng.random() < 0.1 else rng.choice([0.0, 0.0, 1.0, 2.0, 5.0, 7.5, 10.0])
        key = None if i == 0 else f"k{i:05d}"
        rows.append((key, measure))
    return rows


def _expected(rows):
    def sort_key(r):
        key, measure = r
        return (measure is None, -(measure or 0), key is None, key or "")

    return {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=sort_key))}


@pytest.mark.parametrize("n,partitions", [(1, 4), (57, 3), (500, 16), (0, 4)])
def test_rank_matches_sort(spark, n, partitions):
    rows = _data(n, seed=n)
    df = spark.createDataFrame(rows, "key string, measure double").repartition(5)
    order = [F.col("measure").desc_nulls_last(), F.col("key").asc_nulls_last()]
    ranked = rank_rows(df, order, partitions=partitions)
    got = {r.key: r.rank for r in ranked.collect()}
    assert got == _expected(rows)


def test_rank_with_limit(spark):
    rows = _data(300, seed=7)
    df = spark.createDataFrame(rows, "key string, measure double")
    order = [F.col("measure").desc_nulls_last(), F.col("key").asc_nulls_last()]
    got = {r.key: r.rank for r in rank_rows(df, order, limit=10).collect()}
    expected = {k: v for k, v in _expected(rows).items() if v <= 10}
    assert got == expected


def test_ranks_of_many_groups_with_a_column_outside_the_order(spark):
    df = spark.range(20_000).selectExpr("id % 97 as m", "id", "concat('name ', id) as name").repartition(7)
    ranked = rank_rows(df, [F.col("m").desc(), F.col("id").asc()], partitions=8).collect()
    ranked.sort(key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, 20_001))
    assert [(r.m, r.id, r.name) for r in ranked] == sorted(((i % 97, i, f"name {i}") for i in range(20_000)), key=lambda r: (-r[0], r[1]))


def test_rank_ignores_shuffle_partitions(spark):
    rows = _data(400, seed=11)
    df = spark.createDataFrame(rows, "key string, measure double")
    order = [F.col("measure").desc_nulls_last(), F.col("key").asc_nulls_last()]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append({r.key: r.rank for r in rank_rows(df.repartition(7), order).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2] == _expected(rows)
