"""Derived delivery and cost measures, and run lineage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.numeric import floor_days_between


def delivery_measure_columns() -> dict[str, Column]:
    """Delay and lead time in floored days, and the two costs. Procurement
    cost is on the quantity received; total cost is null when procurement
    cost is null, even though shipping still has a value."""
    procurement = F.col("quantity_received") * F.col("unit_cost")
    return {
        "delivery_delay_days": floor_days_between(F.col("expected_delivery"), F.col("actual_delivery")),
        "lead_time_days": floor_days_between(F.col("order_date"), F.col("actual_delivery")),
        "procurement_cost": procurement.cast("double"),
        "total_cost": (procurement + F.col("shipping_cost")).cast("double"),
    }


def add_delivery_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(delivery_measure_columns())


def new_batch() -> tuple[str, dt.datetime]:
    """A fresh run identifier and the run time (UTC, zone-less)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return str(uuid.uuid4()), now


def add_lineage(df: DataFrame, batch_id: str, processed_at: dt.datetime) -> DataFrame:
    """One batch id and one run time for every row of the run (literals,
    not per-row ``uuid()``)."""
    return df.withColumns(
        {
            "etl_batch_id": F.lit(batch_id).cast("string"),
            "etl_processed_timestamp": F.lit(processed_at.isoformat(sep=" ")).cast("timestamp_ntz"),
        }
    )


def add_delivery_delay(df: DataFrame) -> DataFrame:
    """``delivery_delay_days``: actual minus expected delivery, floored days."""
    return df.withColumn("delivery_delay_days", delivery_measure_columns()["delivery_delay_days"])


def add_lead_time(df: DataFrame) -> DataFrame:
    """``lead_time_days``: actual delivery minus order date, floored days."""
    return df.withColumn("lead_time_days", delivery_measure_columns()["lead_time_days"])


def add_procurement_cost(df: DataFrame) -> DataFrame:
    """``procurement_cost``: quantity received times unit cost."""
    return df.withColumn("procurement_cost", delivery_measure_columns()["procurement_cost"])


def add_total_cost(df: DataFrame) -> DataFrame:
    """``total_cost``: procurement cost plus shipping; null with no procurement cost."""
    return df.withColumn("total_cost", delivery_measure_columns()["total_cost"])
