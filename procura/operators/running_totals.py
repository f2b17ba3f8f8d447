"""The Gold rollups as sums that can be added up batch by batch.

Every measure of the four aggregate tables is a sum, a ratio of sums, or a
number of distinct orders. :func:`order_parts` reduces fact rows to one row
per table, group and order; parts of separate batches add up to the totals
of all rows, from which :func:`finish` makes the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.aggregates import (
    MONTHLY_COLUMNS,
    SUPPLIER_COLUMNS,
    TRANSPORT_COLUMNS,
    WAREHOUSE_COLUMNS,
    add_fulfillment_rate,
    add_quality_issue_rate,
)

# Per aggregate table: its group column, its measures, and the averages that are 0 without any value.
TABLES = {
    "agg_supplier_performance": ("supplier_id", SUPPLIER_COLUMNS, ("avg_delivery_delay_days", "avg_lead_time_days")),
    "agg_warehouse_performance": ("warehouse_id", WAREHOUSE_COLUMNS, ()),
    "agg_monthly_procurement": ("order_month", MONTHLY_COLUMNS, ()),
    "agg_transport_performance": ("transport_mode", TRANSPORT_COLUMNS, ()),
}

_SUMMED = {
    "total_quantity_ordered": "quantity_ordered",
    "total_quantity_received": "quantity_received",
    "total_procurement_cost": "procurement_cost",
    "total_shipping_cost": "shipping_cost",
    "total_cost": "total_cost",
    "total_defects": "defect_count",
}
_AVERAGED = {"avg_defect_rate": "defect_rate", "avg_delivery_delay_days": "delivery_delay_days", "avg_lead_time_days": "lead_time_days"}
# What is stored for each group and added up.
SUMS = [*_SUMMED, "quality_issue_orders", *[f"{c}_{part}" for c in _AVERAGED.values() for part in ("sum", "count")]]

# The measures that all four tables have.
SHARED_MEASURES = [c for c in SUPPLIER_COLUMNS if all(c in columns for _, columns, _ in TABLES.values())]


def order_parts(fact: DataFrame) -> DataFrame:
    """Rows (table_name, group_key, order_id, sums) of the fact rows.

    A group that holds a large share of all rows is spread over its orders.
    Rows are brought together by order before they are repeated for the
    tables, so each is shuffled once.
    Rows without an order date have no month and are left out there only.
    """
    month = F.date_format("order_date", "yyyy-MM")
    keys = {name: month if key == "order_month" else F.col(key) for name, (key, _, _) in TABLES.items()}
    groups = F.array(*[F.struct(F.lit(name).alias("table_name"), key.alias("group_key")) for name, key in keys.items()])
    in_month = lambda g: (g["table_name"] != "agg_monthly_procurement") | g["group_key"].isNotNull()
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in _SUMMED.items()]
    sums.append(F.count_if("has_quality_issue").alias("quality_issue_orders"))
    for c in _AVERAGED.values():
        sums += [F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count")]
    return fact.repartition("order_id").withColumn("group", F.explode(F.filter(groups, in_month))).groupBy("group.table_name", "group.group_key", "order_id").agg(*sums)


def add_up(parts: DataFrame) -> DataFrame:
    """The totals by table and group of parts or earlier totals, which carry ``total_orders``."""
    return parts.groupBy("table_name", "group_key").agg(*[F.sum(c).alias(c) for c in ("total_orders", *SUMS)])


def finish(totals: DataFrame) -> dict[str, DataFrame]:
    """The four aggregate tables, each with its own columns."""
    averages = {name: F.try_divide(F.col(f"{c}_sum"), F.col(f"{c}_count")).cast("double") for name, c in _AVERAGED.items()}
    measured = add_quality_issue_rate(add_fulfillment_rate(totals.withColumns(averages)))
    tables = {}
    for name, (key, columns, zero_averages) in TABLES.items():
        values = [F.coalesce(c, F.lit(0.0)).alias(c) if c in zero_averages else F.col(c) for c in columns]
        tables[name] = measured.where(F.col("table_name") == name).select(F.col("group_key").alias(key), *values)
    return tables
