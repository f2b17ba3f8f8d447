"""Header normalisation and upload completeness checks.

Workbook headers arrive in any case and spacing (``Order ID``,
`` ORDER ID ``, ``order_id``). They are turned into column names by
trimming, lower-casing and replacing spaces with underscores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.findings import describe_findings
from procura.functions.text import header_name, header_to_column_name
from procura.schemas import ORDER_COLUMNS


class MissingColumnsError(ValueError):
    """An input lacks columns that the next step requires."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename the columns of ``df`` to their normalised names; two headers
    that normalise to the same name are an error, never a silent merge."""
    names = [header_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def header_cells(uploads: DataFrame) -> DataFrame:
    """One row per header cell of every upload: its 1-based position, the
    cell as typed, the normalised column name, and whether another cell of
    the same file normalises to the same name.

    Each file's header is exploded in place; the collision test is a count
    over (file, name) groups, which are as small as one header row.
    """
    cells = uploads.select(
        "file_id", F.posexplode("header_row").alias("pos", "raw_header")
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        header_to_column_name(F.col("raw_header")).alias("column_name"),
    )
    same_name = Window.partitionBy("file_id", "column_name")
    return cells.withColumn(
        "collides", F.col("column_name").isNotNull() & (F.count(F.lit(1)).over(same_name) > 1)
    )


def missing_required_columns(uploads: DataFrame, required: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per upload and required column absent from its normalised
    header. Computed row by row (no shuffle): the required list minus the
    file's own normalised names, exploded."""
    names = F.transform(F.coalesce("header_row", F.array().cast("array<string>")), header_to_column_name)
    wanted = F.array(*[F.lit(c) for c in required])
    return uploads.select(
        "file_id", "file_name", F.explode(F.array_except(wanted, names)).alias("missing_column")
    )


def assert_uploads_complete(uploads: DataFrame, required: Sequence[str] = ORDER_COLUMNS) -> None:
    """Fail the load when any upload lacks a required column, naming files
    and columns; a long list is stored in full beside the message."""
    missing = missing_required_columns(uploads, required).orderBy("file_id", "missing_column")
    listed = describe_findings(missing, "missing-columns", lambda r: f"{r.file_name} (file {r.file_id}): {r.missing_column}")
    if listed:
        raise MissingColumnsError(f"uploads lack required columns: {listed}")


def assert_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail when ``df`` lacks any of ``required``, listing every missing name."""
    absent = required_columns(df, required)
    if absent:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(absent)}")


def required_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The names in ``names`` that ``df`` lacks, in order (schema only, no job)."""
    present = set(df.columns)
    return [c for c in names if c not in present]
