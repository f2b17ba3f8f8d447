"""Suppliers and order lines that Silver holds more than once under different guises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.schemas import DEFAULTS, ORDER_COLUMNS
from procura.session import run_folder


def shared_name_groups(members: DataFrame) -> DataFrame:
    """Rows (id, group) for the rows (id, name): ids that share a name, or
    that a chain of shared names connects, get the smallest id among them.

    Every id points to a smaller one of its group. In each round an id and
    the one it points to take the least pointer found under their names,
    then skip to where that one points, so long chains shrink by half or
    more. Each round is made of minima and joins and is stored, so
    neither a common name nor a large group has to fit into one task.
    """
    spark, folder = members.sparkSession, run_folder(members.sparkSession, "name-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    members = stored(members.where("id is not null").distinct(), "members")
    named = members.where("name is not null and name != ''")
    groups = stored(members.select("id", F.col("id").alias("group"), F.lit(True).alias("changed")).distinct(), "round-0")
    number = 0
    while not groups.where("changed").isEmpty():
        number += 1
        before = groups.drop("changed")
        placed = named.join(before, "id")
        found = placed.join(placed.groupBy("name").agg(F.min("group").alias("least")), "name")
        offers = found.select(F.explode(F.array("id", "group")).alias("id"), F.col("least").alias("group"))
        hooked = before.unionByName(offers).groupBy("id").agg(F.min("group").alias("group"))
        onward = hooked.select(F.col("id").alias("group"), F.col("group").alias("next"))
        after = hooked.join(onward, "group").select("id", F.col("next").alias("group"))
        was = before.select("id", F.col("group").alias("was"))
        groups = stored(after.join(was, "id").select("id", "group", (F.col("group") != F.col("was")).alias("changed")), f"round-{number}")
    return groups.drop("changed")


def supplier_groups(silver: DataFrame) -> DataFrame:
    """Each supplier id with its group of ids that share names, the group's size and its procurement cost.

    Null and empty names connect nothing. ``group_id`` is the smallest id of the group.
    """
    costs = silver.where("supplier_id is not null").groupBy("supplier_id", "supplier_name").agg(F.sum("procurement_cost").alias("cost"))
    groups = shared_name_groups(costs.select(F.col("supplier_id").alias("id"), F.col("supplier_name").alias("name")))
    member = groups.select(F.col("id").alias("supplier_id"), F.col("group").alias("group_id"))
    per_id = costs.groupBy("supplier_id").agg(F.sum("cost").alias("cost"))
    totals = member.join(per_id, "supplier_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("group_cost")
    )
    return member.join(totals, "group_id").select("supplier_id", "group_id", "group_size", "group_cost")


def _filled(column: str) -> Column:
    """Whether a cell holds more than nothing or the column's default."""
    value = F.col(column)
    return value.isNotNull() & (value != F.lit(DEFAULTS[column])) if column in DEFAULTS else value.isNotNull()


def incomplete_copies(records: DataFrame) -> DataFrame:
    """The records that another record of the same order repeats with more cells filled in.

    ``records`` are cleaned, with their defaults; one that comes several times counts once.

    The cells filled in form a pattern, of which an order has few. A record
    is reduced to each smaller pattern of its order, and a record equal to
    such a reduced one is an incomplete copy. So lines meet on what they
    have in common, and the lines of a large order aren't compared in pairs.

    Whole records are shuffled once, to the patterns of their order. After
    that, two hashes stand for the cells filled in. The lines are then
    grouped by one key made of all this, so that a large order is spread.
    """
    bits = {c: F.lit(1 << i) for i, c in enumerate(ORDER_COLUMNS)}
    pattern = reduce(lambda a, b: a.bitwiseOR(b), [F.when(_filled(c), bit).otherwise(F.lit(0)) for c, bit in bits.items()])
    lines = records.where("order_id is not null").withColumn("pattern", pattern)
    patterns = lines.groupBy("order_id").agg(F.collect_set("pattern").alias("patterns")).where(F.size("patterns") > 1)

    own = F.col("pattern")
    smaller = F.filter("patterns", lambda p: (p != own) & (p.bitwiseAND(own) == p))
    has_fuller = F.exists("patterns", lambda p: (p != own) & (p.bitwiseAND(own) == own))
    parts = F.concat(smaller, F.when(has_fuller, F.array(own)).otherwise(F.array().cast("array<int>")))
    reduced = lines.join(patterns, "order_id").withColumn("part", F.explode(parts))
    cells = [F.when(F.col("part").bitwiseAND(bit) != 0, F.col(c)) for c, bit in bits.items()]
    whole = F.col("part") == own
    others = [c for c in records.columns if c != "order_id"]
    line = F.struct("order_id", "part", F.xxhash64(*cells), F.xxhash64(*reversed(cells)))
    met = reduced.select(line.alias("_line"), whole.alias("_whole"), *[F.when(whole, F.col(c)).alias(c) for c in others])
    copies = met.groupBy("_line").agg(
        (F.bool_or("_whole") & ~F.bool_and("_whole")).alias("_repeated"), *[F.first(c, ignorenulls=True).alias(c) for c in others]
    )
    return copies.where("_repeated").withColumn("order_id", F.col("_line.order_id")).select(*records.columns)


def double_counted_lines(records: DataFrame) -> DataFrame:
    """Orders with incomplete copies of their lines: how many, and the cost that they add."""
    return incomplete_copies(records).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("incomplete_copies"), F.coalesce(F.sum("procurement_cost"), F.lit(0.0)).alias("overstated_cost")
    )
