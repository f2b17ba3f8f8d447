"""The single-step operators agree with the combined builds."""

from __future__ import annotations

import datetime as dt

from procura.operators import checks, cleaning, enrich, headers, model, quality
from procura.plans.silver import build_silver
from procura.schemas import FLAG_COLUMNS, MEASURE_COLUMNS
from tests.compare import normalize_rows
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

ROWS = [
    {"order_id": "1", "quantity_received": 12, "unit_cost": 0.0, "inspection_status": "Rejected"},
    {"order_id": "2", "shipping_cost": -1.0, "actual_delivery": "2024-01-05", "supplier_name": None},
    {"order_id": "3", "actual_delivery": "2024-01-25 10:00:00", "product_name": None, "warehouse_city": None},
]


def test_single_steps_match_silver(spark):
    alias_df = aliases(spark, *DEFAULT_ALIASES)
    raw = raw_orders(spark, *ROWS)
    silver = build_silver(raw, alias_df, batch_id="b", processed_at=dt.datetime(2024, 1, 1))
    cleaned = cleaning.deduplicate(cleaning.clean_purchase_orders(raw, alias_df))
    stepped = cleaned
    for step in (quality.flag_quantity, quality.flag_unit_cost, quality.flag_shipping_cost, quality.flag_date_order,
                 quality.flag_delayed, quality.flag_missing_names, quality.flag_defect_mismatch,
                 quality.flag_inspection, quality.flag_any_issue, enrich.add_delivery_delay, enrich.add_lead_time,
                 enrich.add_procurement_cost, enrich.add_total_cost):
        stepped = step(stepped)
    cols = ["order_id", *FLAG_COLUMNS, *MEASURE_COLUMNS]
    assert normalize_rows(stepped.select(*cols).collect()) == normalize_rows(silver.select(*cols).collect())
    fact = model.add_defect_rate(model.add_date_key(silver))
    expected = model.fact_procurement(silver)
    assert normalize_rows(fact.select(*expected.columns).collect()) == normalize_rows(expected.collect())


def test_alias_kinds_and_column_checks(spark):
    alias_df = aliases(spark, *DEFAULT_ALIASES)
    raw = raw_orders(spark, {"supplier_name": "ABC PRIVATE LIMITED", "warehouse_city": "mumbai wh", "transport_mode": "truck"})
    row = cleaning.canonicalize_transport(cleaning.canonicalize_warehouses(
        cleaning.canonicalize_suppliers(raw, alias_df), alias_df), alias_df).first()
    assert (row.supplier_name, row.warehouse_city, row.transport_mode) == ("ABC Pvt Ltd", "Mumbai", "Road")
    assert headers.required_columns(raw.drop("priority", "remarks"), ["order_id", "priority", "remarks"]) == ["priority", "remarks"]
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    assert [(r.k, r.rows) for r in checks.unique_key_check(dim, "k").collect()] == [("a", 2)]
    assert model.date_spine is model.calendar
