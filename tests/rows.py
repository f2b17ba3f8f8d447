"""Builders for small raw inputs made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.schemas import ALIAS_SCHEMA, RAW_ORDER_SCHEMA

# A clean, made-up purchase-order line; tests override the cells they need.
BASE = {
    "order_id": "PO-0000000001",
    "order_date": "2024-01-10",
    "expected_delivery": "2024-01-20",
    "actual_delivery": "2024-01-20",
    "supplier_id": "SUP-1",
    "supplier_name": "Acme Traders",
    "supplier_country": "India",
    "product_id": "PRD-1",
    "product_name": "Steel Bolt",
    "category": "Hardware",
    "warehouse_id": "WH-01",
    "warehouse_city": "Ostrand",
    "quantity_ordered": 10,
    "quantity_received": 10,
    "unit_cost": 2.5,
    "shipping_cost": 4.0,
    "transport_mode": "Road",
    "carrier": "Polar Shipping",
    "order_status": "Delivered",
    "payment_terms": "Net30",
    "buyer_name": "Test Buyer",
    "priority": "High",
    "inspection_status": "Passed",
    "defect_count": 0,
    "remarks": None,
}


def raw_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = []
    for i, override in enumerate(overrides, start=1):
        row = {"file_id": override.get("file_id", 1), "row_no": override.get("row_no", i + 1), **BASE, **override}
        rows.append(tuple(row[f.name] for f in RAW_ORDER_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_ORDER_SCHEMA)


def aliases(spark: SparkSession, *entries: tuple[str, str, str]) -> DataFrame:
    import datetime as dt

    stamp = dt.datetime(2024, 1, 1)
    rows = [(i, kind, alias, canonical, stamp) for i, (kind, alias, canonical) in enumerate(entries, start=1)]
    return spark.createDataFrame(rows, ALIAS_SCHEMA)


# Made-up alias list in the shape of the real one.
DEFAULT_ALIASES = [
    ("supplier", "ABC PRIVATE LIMITED", "ABC Pvt Ltd"),
    ("supplier", "ABC Pvt. Ltd.", "ABC Pvt Ltd"),
    ("supplier", "abc pvt. ltd.", "ABC Pvt Ltd"),
    ("warehouse", "Mumbai Wh", "Mumbai"),
    ("warehouse", "Delhi Warehouse", "Delhi"),
    ("transport", "Truck", "Road"),
    ("transport", "By Road", "Road"),
    ("transport", "Road", "Road"),
    ("transport", "Boat", "Sea"),
    ("transport", "BOAT", "Ship"),
]
