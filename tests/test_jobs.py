"""Publishing jobs: gates before writes, round trips and invariants."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from procura.operators import checks
from procura.plans import gold
from procura.plans.silver import build_silver, write_silver
from procura.sources.layers import layer_path, read_layer
from procura.sources.tables import read_inputs
from tests.compare import normalize_rows, same_rows

RUN = ["etl_batch_id", "etl_processed_timestamp"]


def _listing(root: str) -> dict[str, float]:
    out = {}
    for folder, _, files in os.walk(os.path.join(root, "gold")):
        for name in files:
            path = os.path.join(folder, name)
            out[path] = os.path.getmtime(path)
    return out


def test_gold_jobs_report_counts(spark, small_dir, workdir):
    raw, alias_df = read_inputs(spark, small_dir)
    run = write_silver(raw, alias_df, workdir, batch_id="b1", processed_at=dt.datetime(2024, 1, 1))
    assert run.rows_before == raw.count() and run.rows_removed == run.rows_before - run.rows_after >= 0
    dims = gold.gold_dimensions_job(spark, workdir)
    assert set(dims.row_counts) == {"silver", "dim_supplier", "dim_product", "dim_warehouse", "dim_date"}
    fact = gold.gold_fact_job(spark, workdir)
    assert fact.row_counts["fact_procurement"] == run.rows_after
    assert fact.profiles["grain"]["fact_rows"] == run.rows_after
    aggs = gold.gold_aggregations_job(spark, workdir)
    assert aggs.row_counts["agg_warehouse_performance"] == read_layer(spark, workdir, "agg_warehouse_performance").count()
    assert os.path.isdir(layer_path(workdir, "agg_monthly_procurement"))


def test_silver_ignores_input_partitioning_and_reruns(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    one = build_silver(raw.coalesce(1), alias_df).drop(*RUN)
    many = build_silver(raw.repartition(13, "order_id"), alias_df).drop(*RUN)
    again = build_silver(raw, alias_df).drop(*RUN)
    first = normalize_rows(one.collect())
    assert same_rows(first, normalize_rows(many.collect()))
    assert same_rows(first, normalize_rows(again.collect()))


def test_cleaning_is_idempotent(spark, small_dir):
    from procura.operators.cleaning import clean_purchase_orders, standardize_text

    raw, alias_df = read_inputs(spark, small_dir)
    once = standardize_text(raw)
    twice = standardize_text(once)
    assert same_rows(normalize_rows(once.collect()), normalize_rows(twice.collect()))
    cleaned = clean_purchase_orders(raw, alias_df)
    # Re-cleaning cleaned text (dates rendered back to text) changes nothing.
    as_text = cleaned.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in
                                   ["order_date", "expected_delivery", "actual_delivery"]})
    again = clean_purchase_orders(as_text, alias_df)
    assert same_rows(normalize_rows(cleaned.collect()), normalize_rows(again.collect()))


def test_build_gold_and_row_counts(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    silver = build_silver(raw, alias_df)
    tables = gold.build_gold(silver)
    assert list(tables) == ["dim_supplier", "dim_product", "dim_warehouse", "dim_date", "fact_procurement",
                            "agg_supplier_performance", "agg_warehouse_performance", "agg_monthly_procurement",
                            "agg_transport_performance"]
    counts = {r.table_name: r.row_count for r in checks.row_counts({"silver": silver, **tables}).collect()}
    assert counts["silver"] == counts["fact_procurement"]
    assert counts["dim_warehouse"] == silver.select("warehouse_id", "warehouse_city").distinct().count()
