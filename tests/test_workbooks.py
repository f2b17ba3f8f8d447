"""Workbook decoding on a small hand-written workbook: shared and inline
strings, skipped cells, a date serial, a boolean, marker texts, colliding
headers and an ignored second sheet."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from procura.sources.workbooks import decode_workbook, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(date1904: bool = False) -> bytes:
    # Made-up workbook: header in row 1 (two headers collide after
    # normalisation), data in rows 2 and 4, and a second sheet to ignore.
    sheet1 = (
        f'<worksheet {NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t> ORDER DATE </t></is></c>'
        '<c r="C1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>Quantity Ordered</t></is></c>'
        '<c r="E1" t="inlineStr"><is><t>order_id</t></is></c><c r="F1" t="inlineStr"><is><t>Unit Cost</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>45000</v></c>'
        '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> Acme_x0009_Co </t></is></c><c r="D2"><v>12</v></c>'
        '<c r="E2" t="inlineStr"><is><t>ignored</t></is></c><c r="F2"><v>2.75</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>PO-2</t></is></c><c r="B4" t="inlineStr"><is><t>N/A</t></is></c>'
        '<c r="D4" t="b"><v>1</v></c><c r="F4" t="inlineStr"><is><t>oops</t></is></c></row>'
        '</sheetData></worksheet>'
    )
    sheet2 = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>order_id</t></is></c></row>' \
             '<row r="2"><c r="A2" t="inlineStr"><is><t>never read</t></is></c></row></sheetData></worksheet>'
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    workbook = (f'<workbook {NS} {RNS}>{pr}<sheets><sheet name="Orders" sheetId="1" r:id="rId1"/>'
                '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = (f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{DOC}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{DOC}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    styles = f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    shared = f'<sst {NS}><si><t>Order ID</t></si><si><t>Supplier Name</t></si><si><t>PO-1</t></si></sst>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr("xl/_rels/workbook.xml.rels", rels)
        archive.writestr("xl/styles.xml", styles)
        archive.writestr("xl/sharedStrings.xml", shared)
        archive.writestr("xl/worksheets/sheet1.xml", sheet1)
        archive.writestr("xl/worksheets/sheet2.xml", sheet2)
    return out.getvalue()


def _rows(content: bytes):
    return [dict(zip(["path", "row_no", "order_id", "order_date", "expected_delivery", "actual_delivery",
                      "supplier_id", "supplier_name"], r)) | {"quantity_ordered": r[14], "unit_cost": r[16], "error": r[-1]}
            for r in decode_workbook("w.xlsx", content)]


def test_decode_cells():
    rows = _rows(_workbook())
    assert [r["row_no"] for r in rows] == [2, 4]
    first, second = rows
    assert first["order_id"] == "PO-1"  # the first of two colliding headers wins
    assert first["order_date"] == "2023-03-15 00:00:00"  # date serial 45000
    assert first["supplier_name"] == " Acme\tCo "
    assert (first["quantity_ordered"], first["unit_cost"]) == ("12", "2.75")
    assert second["order_date"] is None and second["supplier_name"] is None
    assert (second["quantity_ordered"], second["unit_cost"]) == ("True", "oops")
    assert all(r["error"] is None for r in rows)


def test_1904_dates():
    rows = _rows(_workbook(date1904=True))
    assert rows[0]["order_date"] == (dt.datetime(1904, 1, 1) + dt.timedelta(days=45000)).isoformat(sep=" ")


def test_unreadable_file_reports_error():
    # Made-up corrupt file: bytes that are not a zip archive.
    rows = list(decode_workbook("bad.xlsx", b"not a zip"))
    assert len(rows) == 1 and rows[0][1] is None and "BadZipFile" in rows[0][-1]


def test_read_workbooks_types_cells(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook())
    (tmp_path / "broken.xlsx").write_bytes(b"junk")  # made-up corrupt workbook
    (tmp_path / "skip.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path))
    rows = {(r.path.rsplit("/", 1)[-1], r.row_no): r for r in df.collect()}
    assert set(rows) == {("a.xlsx", 2), ("a.xlsx", 4), ("broken.xlsx", None)}
    good = rows[("a.xlsx", 2)]
    assert (good.quantity_ordered, good.unit_cost, good.order_id) == (12, 2.75, "PO-1")
    assert rows[("a.xlsx", 4)].unit_cost is None
    assert rows[("broken.xlsx", None)].error.startswith("BadZipFile")


def test_read_workbooks_with_declared_schema(spark, tmp_path):
    from pyspark.sql import types as T

    (tmp_path / "a.xlsx").write_bytes(_workbook())
    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("unit_cost", T.DoubleType())])
    df = read_workbooks(spark, str(tmp_path), schema)
    assert df.columns == ["path", "row_no", "order_id", "unit_cost", "error"]
    assert sorted((r.order_id, r.unit_cost) for r in df.collect()) == [("PO-1", 2.75), ("PO-2", None)]


def _simple_workbook(header: list[str], rows: list[list[str]]) -> bytes:
    """A made-up workbook of text cells."""
    line = lambda cells: "<row>" + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{x}</t></is></c>' for x in cells) + "</row>"
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_workbook())) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            sheet = f"<worksheet {NS}><sheetData>{''.join(map(line, [header, *rows] if header else []))}</sheetData></worksheet>"
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
    return out.getvalue()


def test_intake_accepts_complete_workbooks_only(spark, workdir):
    from procura.plans.intake import accepted_orders, take_in_workbooks
    from procura.schemas import ORDER_COLUMNS

    header = [f" {c.upper().replace('_', ' ')} " for c in ORDER_COLUMNS]
    row = ["PO-1", *["x"] * (len(header) - 1)]
    whole = _simple_workbook([*header, "Extra", "ORDER ID"], [row, row])
    two_spaces = ["Unit  Cost" if "UNIT COST" in h else h for h in header if "REMARKS" not in h]
    # Made-up damage: a sheet that ends in the middle of a row, and a file cut off.
    damaged = _simple_workbook(header, [row, ["</t></broken>"]])
    files = [
        (1, "a.xlsx", whole, "accepted", [], 2), (2, "a.xlsx", _simple_workbook(two_spaces, [row[2:]]), "incomplete", ["remarks", "unit_cost"], 1),
        (3, "cut.xlsx", whole[: len(whole) // 2], "unreadable", None, None), (4, "damaged.xlsx", damaged, "unreadable", None, None),
        (5, "no rows.xlsx", _simple_workbook(header, []), "accepted", [], 0),
        (6, "blank.xlsx", _simple_workbook([], []), "incomplete", sorted(ORDER_COLUMNS), 0),
    ]
    workbooks = spark.createDataFrame([f[:3] for f in files], "file_id long, file_name string, content binary")
    report = take_in_workbooks(workbooks, workdir)
    assert {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in report.collect()} == {
        (i, name, status, None if missing is None else tuple(missing), rows) for i, name, _, status, missing, rows in files
    }
    orders = accepted_orders(spark, workdir)
    assert [(r.file_id, r.order_id, r.quantity_ordered) for r in orders.collect()] == [(1, "PO-1", None)] * 2
    quarantined = {r.file_id: r for r in spark.read.parquet(f"{workdir}/quarantined_workbooks").collect()}
    assert set(quarantined) == {2, 3, 4, 6} and quarantined[3].error.startswith("BadZipFile") and quarantined[2].missing_columns == ["remarks", "unit_cost"]


def test_intake_of_no_workbooks(spark, workdir):
    from procura.plans.intake import accepted_orders, take_in_workbooks

    none = spark.createDataFrame([], "file_id long, file_name string, content binary")
    assert take_in_workbooks(none, workdir).count() == 0 and accepted_orders(spark, workdir).count() == 0
