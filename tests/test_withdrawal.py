"""Taking uploads out leaves what the other uploads alone would have given."""

from __future__ import annotations

import pytest

from procura.plans.gold import build_gold, write_gold
from procura.plans.silver import build_silver, write_silver
from procura.plans.withdrawal import withdraw_uploads
from procura.schemas import GOLD_TABLES, ORDER_COLUMNS
from procura.sources.layers import read_layer
from tests.compare import diff, same_rows, spark_rows
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

# Made-up uploads: upload 2 repeats a line of upload 1 in another spelling and adds a line to its order.
ROWS = [
    {"file_id": 1, "order_id": "PO-1", "supplier_name": "abc pvt. ltd."},
    {"file_id": 1, "order_id": None, "supplier_id": None, "shipping_cost": None},
    {"file_id": 2, "order_id": "PO-1", "supplier_name": " ABC PRIVATE LIMITED ", "order_date": "1/10/2024"},
    {"file_id": 2, "order_id": "PO-1", "product_id": "PRD-2", "product_name": "Nut"},
    {"file_id": 2, "order_id": None, "supplier_id": None, "shipping_cost": 0.0},
    {"file_id": 3, "order_id": "PO-3", "warehouse_id": "WH-09", "order_date": "2023-05-01"},
    {"file_id": None, "order_id": "PO-4"},
]


@pytest.fixture()
def loaded(spark, workdir):
    raw, names = raw_orders(spark, *ROWS), aliases(spark, *DEFAULT_ALIASES)
    write_silver(raw, names, workdir)
    write_gold(read_layer(spark, workdir, "silver"), workdir)
    return raw, names


def _assert_holds(spark, root, rows, names):
    silver = build_silver(rows, names)
    expected = {"silver": silver.select(*ORDER_COLUMNS), **build_gold(silver)}
    for table in ["silver", *GOLD_TABLES]:
        found = read_layer(spark, root, table)
        found = spark_rows(found.select(*ORDER_COLUMNS) if table == "silver" else found)
        wanted = spark_rows(expected[table])
        assert found[0] == wanted[0] and same_rows(found[1], wanted[1]), f"{table}: {diff(found[1], wanted[1])}"


def test_records_of_other_uploads_stay(spark, workdir, loaded):
    raw, names = loaded
    outcome = withdraw_uploads(raw, names, workdir, [2])
    assert (outcome.records_removed, outcome.records_kept) == (1, 2)
    _assert_holds(spark, workdir, raw.where("file_id is null or file_id != 2"), names)


def test_one_by_one_equals_at_once(spark, workdir, loaded):
    raw, names = loaded
    withdraw_uploads(raw, names, workdir, [1])
    withdraw_uploads(raw.where("file_id is null or file_id != 1"), names, workdir, [2])
    _assert_holds(spark, workdir, raw.where("file_id is null or file_id = 3"), names)


def test_an_upload_without_rows_changes_nothing(spark, workdir, loaded):
    raw, names = loaded
    outcome = withdraw_uploads(raw, names, workdir, [99])
    assert (outcome.records_removed, outcome.records_kept) == (0, 0)
    _assert_holds(spark, workdir, raw, names)
