"""Hand-worked cases for cleaning, flags, measures and rollups, in the
default and the literal mode."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from procura.operators import checks, model
from procura.operators.cleaning import clean_purchase_orders, deduplicate, deduplicate_narrow
from procura.operators.headers import MissingColumnsError, header_cells, missing_required_columns, normalize_headers
from procura.operators.timelines import spend_subtotals
from procura.plans.silver import build_silver
from procura.schemas import UPLOAD_SCHEMA
from tests.rows import DEFAULT_ALIASES, aliases, raw_orders

D = dt.datetime


@pytest.fixture()
def alias_df(spark):
    return aliases(spark, *DEFAULT_ALIASES)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _silver(spark, alias_df, *rows, literal=False):
    return build_silver(raw_orders(spark, *rows), alias_df, literal=literal, batch_id="t", processed_at=D(2024, 1, 1))


def test_defaults_and_missing_text(spark, alias_df):
    row = {"carrier": None, "remarks": None, "inspection_status": None, "shipping_cost": None, "supplier_name": None}
    clean = _one(_silver(spark, alias_df, row))
    assert (clean.carrier, clean.remarks, clean.inspection_status, clean.shipping_cost) == (
        "Unknown", "No Remarks", "Pending", 0.0)
    assert clean.supplier_missing and clean.has_quality_issue
    literal = _one(_silver(spark, alias_df, row, literal=True))
    assert (literal.carrier, literal.remarks, literal.inspection_status, literal.shipping_cost) == (
        "Nan", "Nan", "Nan", 0.0)
    assert literal.supplier_name == "Nan" and not literal.supplier_missing


def test_whitespace_only_text_is_empty_not_missing(spark, alias_df):
    clean = _one(_silver(spark, alias_df, {"carrier": " \t ", "warehouse_city": "\xa0"}))
    assert clean.carrier == "" and clean.warehouse_city == "" and not clean.warehouse_missing


def test_aliases(spark, alias_df):
    rows = [
        {"supplier_name": "ABC PRIVATE LIMITED", "row_no": 2},
        {"supplier_name": " abc pvt. ltd. ", "row_no": 3},
        {"warehouse_city": "delhi wh", "row_no": 4},
        {"warehouse_city": "MUMBAI WH", "row_no": 5},
        {"transport_mode": "truck", "row_no": 6},
        {"transport_mode": "boat", "row_no": 7},
        {"transport_mode": "drone", "row_no": 8},
    ]
    got = {r.row_no: r for r in clean_purchase_orders(raw_orders(spark, *rows), alias_df).collect()}
    assert got[2].supplier_name == "ABC Pvt Ltd"
    assert got[3].supplier_name == "ABC Pvt Ltd"
    assert got[4].warehouse_city == "Delhi Wh"  # no alias covers it
    assert got[5].warehouse_city == "Mumbai"
    assert got[6].transport_mode == "Road"
    assert got[7].transport_mode == "Boat"  # two canonicals for one alias: not applied
    assert got[8].transport_mode == "Drone"
    literal = {r.row_no: r for r in clean_purchase_orders(raw_orders(spark, *rows), alias_df, literal=True).collect()}
    assert literal[2].supplier_name == "Abc Private Limited"  # capitalised alias never matches
    assert literal[5].warehouse_city == "Mumbai"  # 'Mumbai Wh' is stored in title case
    assert literal[6].transport_mode == "Road"


def test_rejection_flags(spark, alias_df):
    rows = [
        {"inspection_status": "REJECTED", "defect_count": 0, "order_id": "A"},
        {"inspection_status": "rejection", "defect_count": 0, "order_id": "B"},
    ]
    got = {r.order_id: r for r in _silver(spark, alias_df, *rows).collect()}
    assert got["A"].inspection_failed and got["A"].defect_mismatch
    assert not got["B"].inspection_failed and got["B"].defect_mismatch
    literal = {r.order_id: r for r in _silver(spark, alias_df, *rows, literal=True).collect()}
    assert literal["A"].inspection_failed and not literal["A"].defect_mismatch
    assert literal["B"].defect_mismatch


def test_missing_warehouse_is_not_a_quality_issue(spark, alias_df):
    clean = _one(_silver(spark, alias_df, {"warehouse_city": None}))
    assert clean.warehouse_missing and not clean.has_quality_issue


def test_null_unit_cost(spark, alias_df):
    clean = _one(_silver(spark, alias_df, {"unit_cost": None, "shipping_cost": 5.0}))
    assert not clean.invalid_unit_cost
    assert clean.procurement_cost is None and clean.total_cost is None
    totals = _one(checks.business_totals(model.fact_procurement(_silver(spark, alias_df, {"unit_cost": None, "shipping_cost": 5.0}))))
    assert totals.total_shipping_cost == 5.0 and totals.total_cost == 0.0


def test_delay_is_floored(spark, alias_df):
    rows = [
        {"order_id": "early", "expected_delivery": "2024-01-20 10:00:00", "actual_delivery": "2024-01-20 09:00:00"},
        {"order_id": "late", "expected_delivery": "2024-01-20 10:00:00", "actual_delivery": "2024-01-20 11:00:00"},
    ]
    got = {r.order_id: r for r in _silver(spark, alias_df, *rows).collect()}
    assert (got["early"].delivery_delay_days, got["early"].is_delayed) == (-1, False)
    assert (got["late"].delivery_delay_days, got["late"].is_delayed) == (0, True)


def test_calendar_weeks_and_names(spark):
    bounds = spark.createDataFrame([(D(2020, 12, 30), D(2021, 1, 2))], "first_day timestamp_ntz, last_day timestamp_ntz")
    days = {r.date_id: r for r in model.calendar(bounds).collect()}
    assert sorted(days) == [20201230, 20201231, 20210101, 20210102]
    assert (days[20210101].year, days[20210101].week, days[20210101].quarter) == (2021, 53, "Q1")
    assert (days[20201230].month_name, days[20201230].day_name) == ("December", "Wednesday")
    bounds = spark.createDataFrame([(D(2024, 12, 30), D(2024, 12, 30))], "first_day timestamp_ntz, last_day timestamp_ntz")
    only = _one(model.calendar(bounds))
    assert (only.year, only.week, only.day, only.date) == (2024, 1, 30, D(2024, 12, 30))


def test_calendar_empty_without_dates(spark, alias_df):
    silver = _silver(spark, alias_df, {"order_date": "x", "expected_delivery": None, "actual_delivery": "TBD"})
    assert model.dim_date(silver).count() == 0
    bounds = _one(model.date_bounds(silver))
    assert bounds.first_day is None and bounds.last_day is None


def test_spelling_only_duplicates_collapse(spark, alias_df):
    rows = [{"transport_mode": "truck", "row_no": 2}, {"transport_mode": " By Road", "row_no": 3},
            {"transport_mode": "road", "row_no": 4, "remarks": "late"}]
    cleaned = clean_purchase_orders(raw_orders(spark, *rows), alias_df)
    assert deduplicate(cleaned).count() == 2
    report = _one(checks.duplicate_report(cleaned))
    assert (report.rows_before, report.rows_after, report.rows_removed) == (3, 2, 1)


def test_grain_with_null_order_ids(spark, alias_df):
    rows = [{"order_id": "A", "row_no": 2, "remarks": "1"}, {"order_id": "A", "row_no": 3, "remarks": "2"},
            {"order_id": None, "row_no": 4, "remarks": "3"}, {"order_id": None, "row_no": 5, "remarks": "4"}]
    grain = _one(checks.grain_report(model.fact_procurement(_silver(spark, alias_df, *rows))))
    assert (grain.fact_rows, grain.distinct_order_ids, grain.repeated_order_ids) == (4, 1, 2)


def test_conflicting_attributes_and_gates(spark, alias_df):
    rows = [{"supplier_country": "India", "order_id": "1"}, {"supplier_country": "IN", "order_id": "2"}]
    silver = _silver(spark, alias_df, *rows)
    conflicts = _one(checks.dimension_key_conflicts(silver))
    assert (conflicts.dimension, conflicts.key_value, conflicts.versions) == ("dim_supplier", "SUP-1", 2)
    with pytest.raises(checks.GateError):
        checks.assert_unique_dimension_keys(silver)
    nulls = _silver(spark, alias_df, {"product_id": None})
    assert not _one(checks.null_key_check(nulls)).passed
    with pytest.raises(checks.GateError):
        checks.assert_no_null_keys(nulls)


def test_orphans(spark, alias_df):
    silver = _silver(spark, alias_df, {"product_id": "P1", "order_id": "1"}, {"product_id": "P2", "order_id": "2"})
    dims = {"dim_product": model.dim_product(silver).where(F.col("product_id") == "P1")}
    orphan = _one(checks.orphan_keys(model.fact_procurement(silver), dims))
    assert (orphan.dimension, orphan.key_value, orphan.fact_rows) == ("dim_product", "P2", 1)


def test_headers(spark):
    uploads = spark.createDataFrame(
        [
            (1, "a.xlsx", D(2024, 1, 1), 10, ["Orders"], [" Unit  Cost ", "Order ID", "order_id", None]),
            (2, "b.xlsx", D(2024, 1, 2), 10, ["Orders"], []),
        ],
        UPLOAD_SCHEMA,
    )
    cells = {(r.file_id, r.position): r for r in header_cells(uploads).collect()}
    assert len(cells) == 4
    assert cells[(1, 1)].column_name == "unit__cost" and not cells[(1, 1)].collides
    assert cells[(1, 2)].collides and cells[(1, 3)].collides
    assert cells[(1, 4)].column_name is None and not cells[(1, 4)].collides
    missing = {(r.file_id, r.missing_column) for r in missing_required_columns(uploads).collect()}
    assert (1, "order_id") not in missing and (1, "unit_cost") in missing
    assert sum(1 for f, _ in missing if f == 2) == 25
    frame = spark.createDataFrame([(1, 2)], "` Order ID ` int, `Unit Cost` int")
    assert normalize_headers(frame).columns == ["order_id", "unit_cost"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`Order ID` int, `order_id` int"))


def test_silver_requires_all_columns(spark, alias_df):
    raw = raw_orders(spark, {}).drop("priority")
    with pytest.raises(MissingColumnsError, match="priority"):
        build_silver(raw, alias_df)


def test_calendar_covers_every_day_between_the_bounds(spark):
    bounds = spark.createDataFrame([(D(1900, 1, 1), D(2024, 1, 3))], "first_day timestamp_ntz, last_day timestamp_ntz")
    days = [r.date_id for r in model.calendar(bounds).select("date_id").collect()]
    assert len(days) == len(set(days)) == (dt.date(2024, 1, 3) - dt.date(1900, 1, 1)).days + 1


def test_gate_counts_and_stores_all_findings(spark):
    from procura.operators.checks import GateError, assert_unique_keys

    conflicts = spark.range(33).selectExpr("'dim_supplier' as dimension", "cast(id as string) as key_value", "2L as versions")
    with pytest.raises(GateError, match="33 in all") as failure:
        assert_unique_keys(conflicts)
    path = str(failure.value).rpartition("listed in ")[2].rstrip(")")
    assert spark.read.parquet(path).count() == 33


def test_uploads_gate_names_file_and_column(spark):
    from procura.operators.headers import assert_uploads_complete

    uploads = spark.createDataFrame(
        [(7, "po_7.xlsx", D(2024, 1, 1), 10, ["Orders"], ["Order ID"])], UPLOAD_SCHEMA
    )
    with pytest.raises(MissingColumnsError, match=r"po_7.xlsx \(file 7\): actual_delivery"):
        assert_uploads_complete(uploads)


def test_narrow_deduplication_keeps_the_same_records(spark):
    # Made-up rows that differ only in where a value or a null stands, and two equal ones (0.0 and -0.0).
    rows = [("a", None, 0.0), (None, "a", 0.0), ("ab", "c", 1.0), ("a", "bc", 1.0), ("", None, 1.0), (None, "", 1.0), (None, "-", 1.0), ("-", None, 1.0), ("a", None, -0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert deduplicate_narrow(df, ["z"], ["x", "y", "z"]).count() == deduplicate(df, ["x", "y", "z"]).count() == 8


def test_subtotals_count_an_order_once_per_group(spark):
    lines = [("PO-1", "India", "A", 1), ("PO-1", "India", "B", 1), ("PO-1", None, "A", 2), ("PO-2", "India", "A", 1), ("PO-2", "India", "A", 1), (None, "India", "A", 1), (None, None, None, None)]
    silver = spark.createDataFrame([(o, c, g, m and dt.datetime(2024, m, 1), 1.0) for o, c, g, m in lines], "order_id string, supplier_country string, category string, order_date timestamp_ntz, procurement_cost double")
    expected = {}
    for o, c, g, m in lines:
        for keep in itertools.product((True, False), repeat=3):
            values = (c, g, m and f"2024-{m:02d}")
            orders, cost = expected.setdefault((*[v if k else None for v, k in zip(values, keep)], *[not k for k in keep]), (set(), []))
            orders.update({o} - {None})
            cost.append(1.0)
    found = [tuple(r) for r in spend_subtotals(silver).collect()]
    assert len(found) == len(expected)
    assert {r[:6]: r[6:] for r in found} == {k: (len(orders), sum(cost)) for k, (orders, cost) in expected.items()}
