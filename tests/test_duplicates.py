"""Supplier ids under shared names, and less complete copies of order lines."""

from __future__ import annotations

import random

from procura.operators.cleaning import clean_purchase_orders
from procura.operators.duplicates import double_counted_lines, incomplete_copies, shared_name_groups, supplier_groups
from procura.operators.enrich import add_delivery_measures
from procura.plans.silver import build_silver
from procura.schemas import DEFAULTS, ORDER_COLUMNS
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders


def _groups(spark, members):
    return {r.id: r.group for r in shared_name_groups(spark.createDataFrame(members, "id string, name string")).collect()}


def test_long_chains_and_stars_end_at_their_smallest_id(spark):
    order = [f"C{i:03d}" for i in range(200)]
    random.Random(5).shuffle(order)
    chain = [(order[i + k], f"name {i}") for i in range(199) for k in (0, 1)]
    star = [(f"S{i:03d}", "common") for i in range(50)]
    alone = [("X1", None), ("X2", None), ("X3", ""), ("X4", ""), ("", "empty id"), (None, "common")]
    found = _groups(spark, chain + star + alone)
    assert {found[i] for i in order} == {"C000"}
    assert {found[i] for i, _ in star} == {"S000"}
    assert all(found[i] == i for i in ("X1", "X2", "X3", "X4", ""))
    assert None not in found


def test_no_ids_no_groups(spark):
    assert _groups(spark, []) == {}


def test_group_costs_cover_all_ids(spark):
    raw = raw_orders(
        spark,
        {"supplier_id": "A", "supplier_name": "abc pvt. ltd."}, {"supplier_id": "B", "supplier_name": "ABC PRIVATE LIMITED "},
        {"supplier_id": "B", "supplier_name": "Other", "unit_cost": None}, {"supplier_id": "C", "supplier_name": "Third", "unit_cost": None},
    )
    rows = {r.supplier_id: tuple(r)[1:] for r in supplier_groups(build_silver(raw, aliases(spark, *DEFAULT_ALIASES))).collect()}
    assert rows == {"A": ("A", 2, 50.0), "B": ("A", 2, 50.0), "C": ("C", 1, 0.0)}


def _brute_force(records):
    filled = lambda r: {c for c in ORDER_COLUMNS if r[c] is not None and r[c] != DEFAULTS.get(c)}
    return sorted(
        str(r) for r in records
        if r.order_id is not None and any(
            s.order_id == r.order_id and len(filled(s)) > len(filled(r)) and all(s[c] == r[c] for c in filled(r)) for s in records
        )
    )


def test_incomplete_copies_equal_a_comparison_of_all_pairs(spark):
    random_ = random.Random(3)
    blank = lambda value: random_.choice([value, value, None])
    rows = [
        {
            "order_id": random_.choice(["PO-1", "PO-1", "PO-2", "", None]), "priority": blank("High"), "order_date": random_.choice(["2024-01-10", "TBD"]),
            "carrier": random_.choice(["Polar", "Unknown", None]), "shipping_cost": random_.choice([0.0, None, 4.0]), "quantity_received": blank(10),
        }
        for _ in range(150)
    ]
    silver = build_silver(raw_orders(spark, *rows), aliases(spark, *DEFAULT_ALIASES))
    # One run's stamp on all rows, so that they can be compared as text.
    silver = silver.drop("etl_batch_id", "etl_processed_timestamp")
    expected = _brute_force(silver.collect())
    assert expected and sorted(str(r) for r in incomplete_copies(silver).collect()) == expected


def test_contradicting_lines_are_different(spark):
    silver = lambda *rows: build_silver(raw_orders(spark, *rows), aliases(spark, *DEFAULT_ALIASES))
    assert double_counted_lines(silver({"priority": None, "unit_cost": 3.0}, {"priority": "High"})).count() == 0
    found = double_counted_lines(silver({"priority": None}, {"priority": "High"}, {"priority": "Low"})).collect()
    assert [tuple(r) for r in found] == [("PO-0000000001", 1, 25.0)]


def test_a_copy_that_comes_several_times_counts_once(spark):
    raw = raw_orders(spark, {"priority": None}, {"priority": None}, {"priority": "High"}, {"priority": "High"})
    records = add_delivery_measures(clean_purchase_orders(raw, aliases(spark, *DEFAULT_ALIASES)))
    assert [tuple(r) for r in double_counted_lines(records).collect()] == [("PO-0000000001", 1, 25.0)]
