"""Take wrong uploads back out of Silver and Gold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.cleaning import clean_purchase_orders, deduplicate, without_records
from procura.plans.gold import write_gold
from procura.schemas import DATE_COLUMNS, DEFAULTS, ORDER_COLUMNS, TEXT_COLUMNS
from procura.session import run_folder
from procura.sources.layers import read_layer, write_layer

# Cleaning leaves these columns as they are.
_UNCHANGED = [c for c in ORDER_COLUMNS if c not in {*TEXT_COLUMNS, *DATE_COLUMNS, *DEFAULTS}]


@dataclass
class Withdrawal:
    """Silver records that left, and those that stayed because other uploads brought them too."""

    records_removed: int
    records_kept: int


def withdraw_uploads(
    raw: DataFrame, aliases: DataFrame, root: str, file_ids: Sequence[int], fact_partition_by: Sequence[str] = ()
) -> Withdrawal:
    """Correct Silver and the nine Gold tables under ``root`` as though the
    uploads ``file_ids`` had never landed.

    ``raw`` holds the rows of all uploads that Silver was built from. Of the
    other uploads, only rows that agree with a withdrawn one in the columns
    that cleaning leaves alone are cleaned again. An upload touches nearly
    every warehouse, month and transport mode, so Gold is written anew from
    the corrected Silver; gates aren't needed, since fewer records can't
    bring a missing or conflicting key.

    Silver is replaced last, so a withdrawal that fails before can be repeated.
    """
    spark, scratch = raw.sparkSession, run_folder(raw.sparkSession, "withdrawal")
    withdrawn = F.coalesce(F.col("file_id").isin(list(file_ids)), F.lit(False))
    key = F.xxhash64(*_UNCHANGED)
    # Stored, so that Spark knows how few they are and broadcasts them instead of shuffling all other rows.
    raw.where(withdrawn).write.parquet(f"{scratch}/withdrawn")
    rows = spark.read.schema(raw.schema).parquet(f"{scratch}/withdrawn")
    alike = raw.where(~withdrawn).join(rows.select(key.alias("withdrawn_key")), key == F.col("withdrawn_key"), "left_semi")
    records = deduplicate(clean_purchase_orders(rows, aliases))
    path = f"{scratch}/leaving"
    without_records(records, clean_purchase_orders(alike, aliases)).write.parquet(path)
    leaving = spark.read.schema(records.schema).parquet(path)
    removed = leaving.count()
    outcome = Withdrawal(removed, records.count() - removed)
    if removed:
        write_layer(without_records(read_layer(spark, root, "silver"), leaving), scratch, "silver")
        corrected = read_layer(spark, scratch, "silver")
        write_gold(corrected, root, fact_partition_by)
        write_layer(corrected, root, "silver")
    return outcome
