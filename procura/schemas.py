"""Declared schemas and column lists for every layer.

The raw purchase-order table is read with an explicit schema, never an
inferred one, so a file with a missing or retyped column fails loudly at
the reader instead of silently changing a downstream type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 purchase-order cells, in workbook order.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "expected_delivery",
    "actual_delivery",
    "supplier_id",
    "supplier_name",
    "supplier_country",
    "product_id",
    "product_name",
    "category",
    "warehouse_id",
    "warehouse_city",
    "quantity_ordered",
    "quantity_received",
    "unit_cost",
    "shipping_cost",
    "transport_mode",
    "carrier",
    "order_status",
    "payment_terms",
    "buyer_name",
    "priority",
    "inspection_status",
    "defect_count",
    "remarks",
]

# Descriptive text columns that are trimmed and title-cased.
TEXT_COLUMNS = [
    "supplier_name",
    "warehouse_city",
    "product_name",
    "category",
    "carrier",
    "order_status",
    "payment_terms",
    "buyer_name",
    "priority",
    "inspection_status",
    "remarks",
    "transport_mode",
]

DATE_COLUMNS = ["order_date", "expected_delivery", "actual_delivery"]

# Columns whose spelling variants are replaced through the alias list,
# with the alias kind that covers each.
ALIAS_KINDS = {
    "supplier_name": "supplier",
    "warehouse_city": "warehouse",
    "transport_mode": "transport",
}

# Standard fill values for missing cells.
DEFAULTS = {
    "shipping_cost": 0.0,
    "carrier": "Unknown",
    "remarks": "No Remarks",
    "inspection_status": "Pending",
}

_LONG = {"quantity_ordered", "quantity_received", "defect_count"}
_DOUBLE = {"unit_cost", "shipping_cost"}


def _order_type(name: str) -> T.DataType:
    if name in _LONG:
        return T.LongType()
    if name in _DOUBLE:
        return T.DoubleType()
    return T.StringType()


# Raw rows as the workbook reader emits them: the upload and sheet row
# that produced the row, then the 25 cells. Dates are still text.
RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, _order_type(c)) for c in ORDER_COLUMNS]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("header_row", T.ArrayType(T.StringType())),
    ]
)

ALIAS_SCHEMA = T.StructType(
    [
        T.StructField("alias_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Data-quality flags in Silver column order.
FLAG_COLUMNS = [
    "quantity_issue",
    "invalid_unit_cost",
    "invalid_shipping_cost",
    "date_issue",
    "is_delayed",
    "supplier_missing",
    "warehouse_missing",
    "product_missing",
    "defect_mismatch",
    "inspection_failed",
    "has_quality_issue",
]

# Flags that feed has_quality_issue: every flag except warehouse_missing.
ISSUE_FLAGS = [
    "quantity_issue",
    "invalid_unit_cost",
    "invalid_shipping_cost",
    "date_issue",
    "is_delayed",
    "supplier_missing",
    "product_missing",
    "defect_mismatch",
    "inspection_failed",
]

LINEAGE_COLUMNS = ["etl_batch_id", "etl_processed_timestamp"]
MEASURE_COLUMNS = ["delivery_delay_days", "lead_time_days", "procurement_cost", "total_cost"]

SILVER_COLUMNS = ORDER_COLUMNS + FLAG_COLUMNS + LINEAGE_COLUMNS + MEASURE_COLUMNS

# Columns the fact build needs from Silver.
SILVER_REQUIRED_FOR_FACT = [
    "order_id",
    "order_date",
    "supplier_id",
    "product_id",
    "warehouse_id",
    "quantity_ordered",
    "quantity_received",
    "unit_cost",
    "procurement_cost",
    "shipping_cost",
    "total_cost",
    "expected_delivery",
    "actual_delivery",
    "delivery_delay_days",
    "lead_time_days",
    "defect_count",
    "transport_mode",
    "order_status",
    "priority",
    "has_quality_issue",
]

FACT_COLUMNS = [
    "order_id",
    "order_date",
    "date_id",
    "supplier_id",
    "product_id",
    "warehouse_id",
    "quantity_ordered",
    "quantity_received",
    "unit_cost",
    "procurement_cost",
    "shipping_cost",
    "total_cost",
    "expected_delivery",
    "actual_delivery",
    "delivery_delay_days",
    "lead_time_days",
    "defect_count",
    "defect_rate",
    "transport_mode",
    "order_status",
    "priority",
    "has_quality_issue",
]

# Natural keys of the dimensions and the attributes that travel with them.
DIMENSIONS = {
    "dim_supplier": ["supplier_id", "supplier_name", "supplier_country"],
    "dim_product": ["product_id", "product_name", "category"],
    "dim_warehouse": ["warehouse_id", "warehouse_city"],
}

DIM_DATE_COLUMNS = ["date_id", "date", "year", "quarter", "month", "month_name", "week", "day", "day_name"]

GOLD_TABLES = [
    "dim_supplier",
    "dim_product",
    "dim_warehouse",
    "dim_date",
    "fact_procurement",
    "agg_supplier_performance",
    "agg_warehouse_performance",
    "agg_monthly_procurement",
    "agg_transport_performance",
]
