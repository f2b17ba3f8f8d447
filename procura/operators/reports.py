"""Dashboard queries over the Gold tables: KPI cards, breakdowns and
rankings.

Breakdowns by a product or supplier attribute pre-aggregate the fact per
product or supplier id first, so the join to the dimension moves one row
per id instead of one per fact line. A dimension with conflicting versions
of an id (which the publish gates reject) contributes its smallest value,
so every fact line still counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.numeric import double_sum_or_zero, ratio_or_zero, sum_or_zero
from procura.functions.ranking import rank_rows


def _ranked(df: DataFrame, measure: str, key: str, limit: int | None) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    return rank_rows(df, order, "rank", limit=limit)


def _attribute_by_id(dim: DataFrame, key: str, attribute: str) -> DataFrame:
    return dim.groupBy(key).agg(F.min(attribute).alias(attribute))


def _by_dimension_attribute(
    fact: DataFrame, dim: DataFrame, key: str, attribute: str, partial: dict[str, Column], final: dict[str, Column]
) -> DataFrame:
    """Aggregate ``partial`` per ``key``, attach ``attribute`` from ``dim``
    (null-safe on the key, null when absent), then aggregate ``final`` per
    attribute."""
    per_key = fact.groupBy(key).agg(*[e.alias(n) for n, e in partial.items()])
    lookup = _attribute_by_id(dim, key, attribute).withColumnRenamed(key, "_dim_key")
    joined = per_key.join(lookup, per_key[key].eqNullSafe(lookup["_dim_key"]), "left")
    return joined.groupBy(attribute).agg(*[e.alias(n) for n, e in final.items()])


# KPI cards ---------------------------------------------------------------


def kpi_total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("order_id").alias("total_orders"))


def kpi_total_cost(fact: DataFrame) -> DataFrame:
    return fact.agg(double_sum_or_zero(F.col("total_cost")).alias("total_cost"))


def kpi_avg_delivery_delay(fact: DataFrame) -> DataFrame:
    return fact.agg(F.avg("delivery_delay_days").alias("avg_delivery_delay_days"))


def kpi_quality_issue_pct(fact: DataFrame) -> DataFrame:
    """Flagged lines per 100 distinct orders; lines over orders, so it can
    exceed 100."""
    counted = fact.agg(
        F.count_if(F.col("has_quality_issue")).alias("flagged"), F.count_distinct("order_id").alias("orders")
    )
    return counted.select((F.lit(100.0) * ratio_or_zero(F.col("flagged"), F.col("orders"))).alias("quality_issue_pct"))


# Breakdowns and rankings -------------------------------------------------


def spend_by_category(fact: DataFrame, products: DataFrame, limit: int | None = None) -> DataFrame:
    """Procurement spend per product category, ranked by spend."""
    spend = _by_dimension_attribute(
        fact,
        products,
        "product_id",
        "category",
        {"spend": F.sum("procurement_cost")},
        {"procurement_spend": double_sum_or_zero(F.col("spend"))},
    )
    return _ranked(spend, "procurement_spend", "category", limit).select("category", "procurement_spend", "rank")


def order_volume_by_supplier(fact: DataFrame, suppliers: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct orders per supplier with its name, ranked by orders."""
    orders = fact.groupBy("supplier_id").agg(F.count_distinct("order_id").alias("total_orders"))
    named = _with_supplier_name(orders, suppliers)
    return _ranked(named, "total_orders", "supplier_id", limit).select(
        "supplier_id", "supplier_name", "total_orders", "rank"
    )


def _with_supplier_name(per_supplier: DataFrame, suppliers: DataFrame) -> DataFrame:
    names = _attribute_by_id(suppliers, "supplier_id", "supplier_name").withColumnRenamed("supplier_id", "_dim_key")
    joined = per_supplier.join(names, per_supplier["supplier_id"].eqNullSafe(names["_dim_key"]), "left")
    return joined.drop("_dim_key")


def procurement_cost_trend(fact: DataFrame) -> DataFrame:
    """Procurement spend per calendar month of the order date, with the
    month's position in time order."""
    dated = fact.where(F.col("date_id").isNotNull())
    monthly = dated.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(double_sum_or_zero(F.col("procurement_cost")).alias("procurement_cost"))
    named = monthly.withColumn("month_name", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"))
    ranked = rank_rows(named, [F.col("year").asc(), F.col("month").asc()], "period_index")
    return ranked.select("year", "month", "month_name", "procurement_cost", "period_index")


PRODUCT_ATTRIBUTES = ("category", "product_name")


def ordered_vs_received(fact: DataFrame, products: DataFrame, by: str = "category") -> DataFrame:
    """Ordered and received quantities and the fulfillment rate per ``by``:
    a product attribute (from the product dimension) or a fact column."""
    partial = {"ordered": F.sum("quantity_ordered"), "received": F.sum("quantity_received")}
    final = {
        "total_quantity_ordered": sum_or_zero(F.col("ordered")),
        "total_quantity_received": sum_or_zero(F.col("received")),
    }
    if by in PRODUCT_ATTRIBUTES:
        sums = _by_dimension_attribute(fact, products, "product_id", by, partial, final)
    else:
        sums = fact.groupBy(by).agg(
            sum_or_zero(F.col("quantity_ordered")).alias("total_quantity_ordered"),
            sum_or_zero(F.col("quantity_received")).alias("total_quantity_received"),
        )
    rate = ratio_or_zero(F.col("total_quantity_received"), F.col("total_quantity_ordered"))
    return sums.select(by, "total_quantity_ordered", "total_quantity_received", rate.alias("fulfillment_rate"))


def delay_by_transport(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Average delivery delay per transport mode, ranked longest first."""
    delays = fact.groupBy("transport_mode").agg(
        F.avg("delivery_delay_days").alias("avg_delivery_delay_days"),
        F.count("delivery_delay_days").alias("delivered_lines"),
    )
    return _ranked(delays, "avg_delivery_delay_days", "transport_mode", limit).select(
        "transport_mode", "avg_delivery_delay_days", "delivered_lines", "rank"
    )


def defect_rate_by_category(fact: DataFrame, products: DataFrame, limit: int | None = None) -> DataFrame:
    """Unweighted mean line defect rate per category, ranked highest first."""
    rates = _by_dimension_attribute(
        fact,
        products,
        "product_id",
        "category",
        {"rate_sum": F.sum("defect_rate"), "rate_n": F.count("defect_rate")},
        {"rate_sum": F.sum("rate_sum"), "rate_n": F.sum("rate_n")},
    ).withColumn("avg_defect_rate", F.try_divide(F.col("rate_sum"), F.col("rate_n").cast("double")))
    return _ranked(rates, "avg_defect_rate", "category", limit).select("category", "avg_defect_rate", "rank")


def quality_issues_by_supplier(fact: DataFrame, suppliers: DataFrame, limit: int | None = None) -> DataFrame:
    """Flagged lines per supplier (suppliers without any included), ranked."""
    issues = fact.groupBy("supplier_id").agg(
        F.count_if(F.col("has_quality_issue")).cast("bigint").alias("quality_issue_rows")
    )
    named = _with_supplier_name(issues, suppliers)
    return _ranked(named, "quality_issue_rows", "supplier_id", limit).select(
        "supplier_id", "supplier_name", "quality_issue_rows", "rank"
    )


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Distinct orders per order status and each status's share of the
    summed counts. The total is a scalar subquery over the grouped rows,
    so no task has to see every group."""
    orders = fact.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))
    total = orders.agg(F.sum("orders")).scalar()
    return orders.select("order_status", "orders", ratio_or_zero(F.col("orders"), total).alias("share"))
