"""The Silver build: raw rows -> cleaned, deduplicated, flagged, enriched."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from procura.operators.cleaning import clean_purchase_orders, deduplicate, deduplicate_narrow
from procura.operators.enrich import add_delivery_measures, add_lineage, new_batch
from procura.operators.headers import assert_columns
from procura.operators.quality import add_quality_flags
from procura.schemas import ORDER_COLUMNS, SILVER_COLUMNS
from procura.sources.layers import layer_path


def enrich_records(records: DataFrame, literal: bool = False) -> DataFrame:
    """Flags and delivery measures on cleaned records."""
    return add_delivery_measures(add_quality_flags(records, literal=literal))


def build_silver(
    raw: DataFrame,
    aliases: DataFrame,
    literal: bool = False,
    batch_id: str | None = None,
    processed_at: dt.datetime | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Silver from raw purchase-order rows and the alias list.

    Clean every row, keep one row per distinct cleaned record, add the
    eleven quality flags and the four measures, and stamp one batch id and
    run time. The only shuffle is the deduplication; flags and measures are
    computed after it, on the smaller set.

    ``columns`` limits the result to these columns, with the same rows. The
    deduplication then holds and shuffles only them and two hashes per record.
    """
    assert_columns(raw, ORDER_COLUMNS, "raw purchase orders")
    if batch_id is None or processed_at is None:
        fresh_id, fresh_at = new_batch()
        batch_id, processed_at = batch_id or fresh_id, processed_at or fresh_at
    cleaned = clean_purchase_orders(raw, aliases, literal=literal)
    if columns is not None:
        return deduplicate_narrow(add_lineage(enrich_records(cleaned, literal), batch_id, processed_at), columns)
    records = deduplicate(cleaned)
    return add_lineage(enrich_records(records, literal), batch_id, processed_at).select(*SILVER_COLUMNS)


@dataclass
class SilverRun:
    """What a Silver run wrote: rows read, rows kept, and where."""

    batch_id: str
    rows_before: int
    rows_after: int
    path: str

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


def write_silver(
    raw: DataFrame,
    aliases: DataFrame,
    root: str,
    literal: bool = False,
    batch_id: str | None = None,
    processed_at: dt.datetime | None = None,
) -> SilverRun:
    """Build Silver and replace the Silver table under ``root``.

    Row counts before and after deduplication are observed during the
    single write job, so the report costs no extra pass.
    """
    fresh_id, fresh_at = new_batch()
    batch_id, processed_at = batch_id or fresh_id, processed_at or fresh_at
    before = Observation("silver_rows_before")
    after = Observation("silver_rows_after")
    counted_raw = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    silver = build_silver(counted_raw, aliases, literal, batch_id, processed_at)
    path = layer_path(root, "silver")
    silver.observe(after, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return SilverRun(batch_id, int(before.get["rows"]), int(after.get["rows"]), path)


def write_silver_from_workbooks(decoded: DataFrame, aliases: DataFrame, root: str, literal: bool = False) -> SilverRun:
    """Replace Silver with the rows of decoded workbooks.

    Workbooks that could not be decoded add no rows; they are listed with
    the reason in the ``unreadable_workbooks`` table under ``root``. The
    decoded rows are stored first, so each workbook is decoded once.
    """
    stored = f"{root.rstrip('/')}/decoded_workbooks"
    decoded.write.mode("overwrite").parquet(stored)
    rows = decoded.sparkSession.read.schema(decoded.schema).parquet(stored)
    names = [c for c in ("file_id", "file_name", "path") if c in decoded.columns]
    rows.where(F.col("error").isNotNull()).select(*names, "error").write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/unreadable_workbooks"
    )
    return write_silver(rows.where(F.col("error").isNull()), aliases, root, literal=literal)
