"""Plan shape: JVM-only expressions, broadcast lookups, pruned scans and
pushed filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procura.operators import reports
from procura.operators.cleaning import clean_purchase_orders
from procura.operators.model import fact_procurement
from procura.operators.running_totals import order_parts
from procura.operators.timelines import unit_cost_changes
from procura.plans import from_tables
from procura.plans.silver import build_silver
from procura.sources.tables import read_inputs, spread_input, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    plan = _plan(build_silver(raw, alias_df))
    assert not any(node in plan for node in PYTHON_NODES)


def test_alias_lookups_are_broadcast(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    plan = _plan(clean_purchase_orders(raw, alias_df))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_well_split_input_is_not_reshuffled(spark, small_dir):
    df = spark.read.parquet(table_path(small_dir, "purchase_orders"))
    assert spread_input(df, min_partitions=1) is df
    spread = spread_input(df, min_partitions=df.rdd.getNumPartitions() + 3)
    assert spread.rdd.getNumPartitions() == df.rdd.getNumPartitions() + 3


def test_silver_has_one_data_shuffle(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    raw = spark.read.schema(raw.schema).parquet(table_path(small_dir, "purchase_orders"))
    plan = build_silver(raw, alias_df)._jdf.queryExecution().sparkPlan().toString()
    big_side = plan.split("BroadcastExchange")[0]
    assert big_side.count("Exchange hashpartitioning") <= 1


def test_dedup_pre_aggregates_before_its_exchange(spark):
    from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

    # Made-up skew: one record makes up a third of all rows (100 of 300).
    hot = raw_orders(spark, {"order_id": "PO-HOT"})
    copies = hot.withColumn("row_no", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(100).cast("bigint"))))
    rest = raw_orders(spark, *[{"order_id": f"PO-{i}", "row_no": i} for i in range(200)])
    raw = rest.unionByName(copies).repartition(8)
    silver = build_silver(raw, aliases(spark, *DEFAULT_ALIASES))
    assert silver.count() == 201
    plan = silver._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "HashAggregate" in plan.split("Exchange hashpartitioning")[0]
    assert "HashAggregate" in below_exchange


@pytest.mark.parametrize("name", [
    "spend_subtotals",
    "approx_orders_by_supplier",
    "foreign_key_nulls",
    "invalid_date_count",
    "business_totals",
    "delay_by_transport",
    "duplicate_report",
    "grain_report",
    "null_key_check",
    "procurement_cost_trend",
    "double_counted_lines",
])
def test_reports_tell_records_apart_without_holding_them(spark, small_dir, monkeypatch, name):
    # Ranking stores its rows, which would hide the plan below it.
    monkeypatch.setattr(reports, "rank_rows", lambda df, order, rank="rank", limit=None: df.withColumn(rank, F.lit(1)))
    plan = getattr(from_tables, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.split("\n") if "Aggregate [" in line]
    assert keys and not any("remarks#" in k or "buyer_name#" in k for k in keys)


def test_subtotals_repeat_totals_not_orders(spark, small_dir):
    plan = from_tables.spend_subtotals(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.split("\n") if "Expand [" in line]
    assert expanded and not any("order_id#" in line for line in expanded)


def test_order_parts_shuffle_rows_before_repeating_them(spark, small_dir):
    raw, alias_df = read_inputs(spark, small_dir)
    fact = fact_procurement(build_silver(raw, alias_df)).localCheckpoint()
    plan = _plan(order_parts(fact))
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_cost_changes_build_silver_once(spark, small_dir):
    plan = _plan(unit_cost_changes(build_silver(*read_inputs(spark, small_dir))))
    assert "supplier_name" not in plan
