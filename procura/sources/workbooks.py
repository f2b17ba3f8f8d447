"""Workbook ingestion: landed ``.xlsx`` uploads -> raw purchase-order rows.

Spark has no Excel source, so the landing folder is read with the
``binaryFile`` source and every workbook is decoded on the executors in
``mapInArrow``. A workbook is a zip archive that cannot be split, so the
parallelism comes from the number of files; each task decodes whole files
and streams out Arrow batches of rows. Only the first sheet is read, its
first row is the header, and headers are normalised like column names
(trimmed, lower-cased, spaces to underscores). Cells are emitted as text
(date-formatted serials rendered as ``yyyy-MM-dd HH:mm:ss``) and typed in
Spark afterwards with lenient casts.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.text import header_name
from procura.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA
from procura.sources.tables import spread_input

# Cell texts read as missing values: the default missing-value markers of
# the spreadsheet reader the original job used (pandas ``read_excel``).
MISSING_MARKERS = frozenset(
    ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
     "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
)

# Built-in number formats that display dates or times (ECMA-376 ids).
_DATE_FORMAT_IDS = frozenset(range(14, 23)) | {45, 46, 47}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_COLUMN_REF = re.compile(r"([A-Z]+)")
# Characters that XML cannot carry are stored as _xHHHH_ in cell text.
_ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")

def decoded_schema(columns: Sequence[str] = ORDER_COLUMNS) -> T.StructType:
    """Text rows as decoded: the file, its sheet row, one text column per
    wanted name, and an error message for unreadable files."""
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("error", T.StringType())]
    )



def _column_index(ref: str) -> int:
    letters = _COLUMN_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + ord(ch) - 64
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL))
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dyhs") or "mm" in code
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in _DATE_FORMAT_IDS or custom.get(fmt_id, False):
            styles.add(i)
    return styles


def _epoch(archive: zipfile.ZipFile) -> dt.datetime:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    props = workbook.find("m:workbookPr", _NS)
    uses_1904 = props is not None and props.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if uses_1904 else dt.datetime(1899, 12, 30)


def _render_number(text: str) -> str:
    value = float(text)
    return str(int(value)) if value.is_integer() and abs(value) < 2**53 else repr(value)


def _cells(archive: zipfile.ZipFile, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every non-empty row."""
    strings = _shared_strings(archive)
    date_styles = _date_styles(archive)
    epoch = _epoch(archive)
    row_no = 0
    with archive.open(sheet) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag != f"{{{_NS['m']}}}row":
                continue
            row_no = int(element.get("r") or row_no + 1)
            values: dict[int, str] = {}
            for position, cell in enumerate(element.findall("m:c", _NS)):
                ref = cell.get("r")
                col = _column_index(ref) if ref else position
                kind = cell.get("t", "n")
                raw = cell.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                elif raw is None or raw.text is None:
                    continue
                elif kind == "s":
                    text = strings[int(raw.text)]
                elif kind == "b":
                    text = "True" if raw.text == "1" else "False"
                elif kind == "n" and int(cell.get("s", "0")) in date_styles:
                    stamp = epoch + dt.timedelta(seconds=round(float(raw.text) * 86400))
                    text = stamp.isoformat(sep=" ")
                elif kind == "n":
                    text = _render_number(raw.text)
                else:
                    text = raw.text
                values[col] = _ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text)
            element.clear()
            yield row_no, values


def _first_sheet(content: bytes, columns: Sequence[str]) -> tuple[list[str], list[tuple]]:
    """The names among ``columns`` that the header lacks, and the rows below it as (row_no, *cells)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    rows = _cells(archive, _first_sheet_path(archive))
    header = next(rows, None)
    positions: dict[str, int] = {}
    for col, text in sorted(header[1].items()) if header else ():
        positions.setdefault(header_name(text), col)
    wanted = [positions.get(c) for c in columns]
    decoded = []
    for row_no, values in rows:
        cells = [None if p is None else values.get(p) for p in wanted]
        decoded.append((row_no, *[None if v is None or v in MISSING_MARKERS else v for v in cells]))
    return [c for c in columns if c not in positions], decoded


def decode_workbook(path: str, content: bytes, columns: Sequence[str] = ORDER_COLUMNS) -> list[tuple]:
    """Rows of the first sheet as (path, row_no, *columns, error).

    Header cells are normalised; a column absent from the header is null in
    every row; when two header cells normalise to the same name the first
    one is used. Missing-value markers become null. A file that
    breaks anywhere gives one row with the error text and no data rows.
    """
    try:
        return [(path, *row, None) for row in _first_sheet(content, columns)[1]]
    except Exception as failure:  # whatever a damaged file does to the decoder, it is that file's report
        return [(path, None, *([None] * len(columns)), f"{type(failure).__name__}: {failure}")]


def inspect_workbook(path: str, content: bytes, columns: Sequence[str] = ORDER_COLUMNS) -> list[tuple]:
    """Like :func:`decode_workbook`, with a first row about the workbook
    itself: (path, no row_no, no cells, error, status, missing_columns,
    data_rows). Rows follow only if it is accepted."""
    blank = [None] * len(columns)
    try:
        missing, rows = _first_sheet(content, columns)
    except Exception as failure:  # as above
        return [(path, None, *blank, f"{type(failure).__name__}: {failure}", "unreadable", None, None)]
    about = (path, None, *blank, None, "incomplete" if missing else "accepted", sorted(missing), len(rows))
    return [about, *[(path, *row, None, None, None, None) for row in rows if not missing]]


def _arrow_schema(columns: Sequence[str]) -> pa.Schema:
    return pa.schema([("path", pa.string()), ("row_no", pa.int64())] + [(c, pa.string()) for c in columns] + [("error", pa.string())])


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def _decoder(columns: Sequence[str], decode_one=decode_workbook, extra: Sequence[tuple[str, pa.DataType]] = (), batch_rows: int = 10_000):
    """The per-partition function: decode each file of each input batch with
    ``decode_one``, which may add the ``extra`` columns, and stream its rows
    out in Arrow batches of at most ``batch_rows``."""
    schema = pa.schema([*_arrow_schema(columns), *(pa.field(*x) for x in extra)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            for i, path in enumerate(paths):
                content = batch.column("content")[i].as_py()
                buffer: list[tuple] = []
                for row in decode_one(path, content, columns):
                    buffer.append(row)
                    if len(buffer) >= batch_rows:
                        yield _to_batch(buffer, schema)
                        buffer = []
                if buffer:
                    yield _to_batch(buffer, schema)

    return decode


def ship_package() -> None:
    """Send this package's code with the Python functions that run on
    executors, so workers need not have it installed."""
    import procura

    cloudpickle.register_pickle_by_value(procura)


def _cell_fields(schema: T.StructType) -> list[T.StructField]:
    """The schema's cell columns (the reader supplies file and row)."""
    return [f for f in schema.fields if f.name not in ("file_id", "row_no")]


def decode_landed(files: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (path, content, ...) into text rows."""
    ship_package()
    return files.select("path", "content").mapInArrow(_decoder(list(columns)), decoded_schema(columns))


def type_cells(decoded: DataFrame, schema: T.StructType = RAW_ORDER_SCHEMA) -> DataFrame:
    """Cast decoded text to the declared types (lenient: text that is not a
    valid value of the type becomes null)."""
    typed = [
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in _cell_fields(schema)
    ]
    return decoded.select("path", "row_no", *typed, "error")


def read_workbooks(
    spark: SparkSession, path: str, schema: T.StructType = RAW_ORDER_SCHEMA, pattern: str = "*.xlsx"
) -> DataFrame:
    """Every landed workbook under ``path`` as raw rows: the file's path, its
    sheet row number and the cells named by ``schema`` (by normalised
    header), typed as declared. Files that cannot be decoded appear once
    with ``error`` set."""
    columns = [f.name for f in _cell_fields(schema)]
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    return type_cells(decode_landed(files, columns), schema)


def _table_files(workbooks: DataFrame) -> DataFrame:
    """(path, content) of a table of workbooks, spread over the cluster: a
    table of few megabytes may hold many workbooks. File names may repeat,
    so the id stands in for the path while decoding."""
    return spread_input(workbooks.select(F.col("file_id").cast("string").alias("path"), "content"))


def decode_workbooks(workbooks: DataFrame, schema: T.StructType = RAW_ORDER_SCHEMA) -> DataFrame:
    """Decode a table of workbooks (file_id, file_name, content): the file,
    its sheet row number, the cells named by ``schema``, typed as declared,
    and ``error`` for a workbook that can't be decoded."""
    columns = [f.name for f in _cell_fields(schema)]
    typed = type_cells(decode_landed(_table_files(workbooks), columns), schema).withColumn("file_id", F.col("path").cast("bigint")).drop("path")
    return typed.join(workbooks.select("file_id", "file_name"), "file_id")


def inspect_workbooks(workbooks: DataFrame, schema: T.StructType = RAW_ORDER_SCHEMA) -> DataFrame:
    """One row about every workbook (``status`` set: accepted, incomplete or
    unreadable, with ``missing_columns``, ``data_rows`` and ``error``), and
    the typed rows of the accepted ones (``row_no`` set)."""
    ship_package()
    columns = [f.name for f in _cell_fields(schema)]
    extra = [("status", pa.string()), ("missing_columns", pa.list_(pa.string())), ("data_rows", pa.int64())]
    decoded_as = T.StructType(
        [*decoded_schema(columns), T.StructField("status", T.StringType()),
         T.StructField("missing_columns", T.ArrayType(T.StringType())), T.StructField("data_rows", T.LongType())]
    )
    decoded = _table_files(workbooks).mapInArrow(_decoder(columns, inspect_workbook, extra), decoded_as)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in _cell_fields(schema)]
    return decoded.select(F.col("path").cast("bigint").alias("file_id"), "row_no", *typed, "error", "status", "missing_columns", "data_rows")
