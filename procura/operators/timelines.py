"""Silver records compared with what came before them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.session import run_folder


def unit_cost_changes(silver: DataFrame) -> DataFrame:
    """Each purchase's unit cost beside the product's cost when last ordered before.

    The previous cost is the mean over the latest earlier day with a
    purchase of the product. Means are taken per product and day first, so
    looking back runs over days, however many records a product has.
    Records without a product, an order date or a cost above 0 are left out.
    The few columns needed are stored first, since they are read twice.
    """
    purchases = silver.where("product_id is not null and order_date is not null and unit_cost > 0").select(
        "order_id", "product_id", "supplier_id", "order_date", "unit_cost", F.to_date("order_date").alias("day")
    )
    path = run_folder(silver.sparkSession, "unit-costs")
    purchases.write.parquet(path)
    bought = silver.sparkSession.read.schema(purchases.schema).parquet(path)
    before = Window.partitionBy("product_id").orderBy("day")
    daily = bought.groupBy("product_id", "day").agg(F.avg("unit_cost").alias("mean_cost")).select(
        "product_id", "day", F.lag("mean_cost").over(before).alias("previous_unit_cost")
    )
    return bought.join(daily, ["product_id", "day"]).select(
        "order_id", "product_id", "supplier_id", "order_date", "unit_cost", "previous_unit_cost",
        (F.col("unit_cost") / F.col("previous_unit_cost")).alias("cost_ratio"),
    )


def open_deliveries(silver: DataFrame) -> DataFrame:
    """Lines ordered, delivered and still open per warehouse and day with any change.

    Left out are lines without an order date, cancelled ones, those marked
    delivered without a delivery time, and those delivered on a day before
    the order. Lines are summed up by day before the running total, which
    so runs over the days of a warehouse, not over its lines.
    """
    ordered, delivered = F.to_date("order_date"), F.to_date("actual_delivery")
    status = F.coalesce("order_status", F.lit(""))
    lines = silver.select("warehouse_id", status.alias("status"), ordered.alias("ordered"), delivered.alias("delivered")).where(
        "ordered is not null and status != 'Cancelled' and (delivered >= ordered or (delivered is null and status != 'Delivered'))"
    )
    change = lambda day, o, d: F.struct(F.col(day).alias("day"), F.lit(o).alias("o"), F.lit(d).alias("d"))
    changes = F.array(change("ordered", 1, 0), change("delivered", 0, 1))
    daily = (
        lines.select("warehouse_id", F.explode(changes).alias("x")).where("x.day is not null")
        .groupBy("warehouse_id", "x.day").agg(F.sum("x.o").alias("ordered_lines"), F.sum("x.d").alias("delivered_lines"))
    )
    so_far = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_lines", F.sum(F.col("ordered_lines") - F.col("delivered_lines")).over(so_far))


def spend_subtotals(silver: DataFrame) -> DataFrame:
    """Orders and spend by supplier country, category and month, at all eight levels of subtotals.

    ``all_countries``, ``all_categories`` and ``all_months`` tell a subtotal
    from the group of records without that value. An order counts at each
    level in one of its lines per group there. These marks add up, so that
    only totals, and no orders, are repeated for the levels.
    """
    levels = {"supplier_country": "all_countries", "category": "all_categories", "order_month": "all_months"}
    orders = silver.withColumn("order_month", F.date_format("order_date", "yyyy-MM")).groupBy(*levels, "order_id").agg(
        F.sum("procurement_cost").alias("cost")
    )
    counts = {}
    for summed in product((0, 1), repeat=len(levels)):
        kept = [c for c, over in zip(levels, summed) if not over]
        # Ordered by the other columns too, so that several levels share one sort.
        lines = Window.partitionBy("order_id", *kept).orderBy(*[c for c in levels if c not in kept], "order_id")
        first = F.col("order_id").isNotNull() & (F.row_number().over(lines) == 1)
        counts["orders_" + "".join(map(str, summed))] = first.cast("bigint")
    totals = orders.select(*levels, "cost", *[mark.alias(name) for name, mark in counts.items()]).groupBy(*levels).agg(
        F.sum("cost").alias("cost"), *[F.sum(name).alias(name) for name in counts]
    )
    # The names of the counts end in the binary digits of their level's grouping id.
    of_level = [F.when(F.grouping_id() == int(name[-len(levels):], 2), F.sum(name)) for name in counts]
    return totals.cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in levels.items()], F.coalesce(*of_level).alias("total_orders"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("procurement_cost"),
    )
