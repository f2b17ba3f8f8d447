"""Cleaning of raw purchase-order rows: text, aliases, dates, defaults and
deduplication.

``literal=True`` reproduces the original job as first written, quirks
included: missing text becomes the word ``Nan`` before any default is
applied, and aliases are compared exactly as stored in the alias list
(after title-casing the value, so capitalised aliases never match).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.dates import to_timestamp_ntz
from procura.functions.text import standardize, strip_whitespace
from procura.schemas import ALIAS_KINDS, DATE_COLUMNS, DEFAULTS, ORDER_COLUMNS, TEXT_COLUMNS

LITERAL_MISSING_TEXT = "Nan"


def standardize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, literal: bool = False) -> DataFrame:
    """Trim and title-case ``columns``. In literal mode a missing value
    becomes the text ``Nan``, as the original string cast did."""
    present = [c for c in columns if c in df.columns]

    def clean(c: str):
        value = standardize(F.col(c).cast("string"))
        return F.coalesce(value, F.lit(LITERAL_MISSING_TEXT)) if literal else value

    return df.withColumns({c: clean(c) for c in present})


def alias_lookup(aliases: DataFrame, literal: bool = False) -> DataFrame:
    """(kind, alias_key, canonical) with one row per usable alias.

    Keys are aliases standardised like the values they are compared with
    (in literal mode: as stored). Repeated entries count once, and a key
    whose entries disagree on the canonical name is dropped, so no winner is
    picked silently.
    """
    key = F.col("alias") if literal else standardize(F.col("alias"))
    keyed = aliases.select(
        F.lower(strip_whitespace(F.col("kind"))).alias("kind"),
        key.alias("alias_key"),
        F.col("canonical"),
    ).where(F.col("alias_key").isNotNull() & F.col("canonical").isNotNull())
    grouped = keyed.groupBy("kind", "alias_key").agg(
        F.min("canonical").alias("canonical"), F.max("canonical").alias("_other")
    )
    return grouped.where(F.col("canonical") == F.col("_other")).drop("_other")


def apply_aliases(df: DataFrame, lookup: DataFrame, columns: Mapping[str, str] = ALIAS_KINDS) -> DataFrame:
    """Replace each value of ``columns`` that matches an alias of its kind
    with the alias's canonical name; other values pass through.

    Each kind is a join of its own, and Spark broadcasts it if its size in
    bytes is within ``spark.sql.autoBroadcastJoinThreshold``; a long list of
    one kind does not change how the others are joined.
    """
    out = df
    for column, kind in columns.items():
        if column not in out.columns:
            continue
        key, value = f"_alias_{column}", f"_canonical_{column}"
        side = lookup.where(F.col("kind") == kind).select(
            F.col("alias_key").alias(key), F.col("canonical").alias(value)
        )
        out = (
            out.join(side, out[column] == side[key], "left")
            .withColumn(column, F.coalesce(F.col(value), F.col(column)))
            .drop(key, value)
        )
    return out


def canonicalize_names(
    df: DataFrame,
    aliases: DataFrame,
    columns: Mapping[str, str] = ALIAS_KINDS,
    literal: bool = False,
) -> DataFrame:
    """Standardise ``columns`` and replace alias spellings by their canonical
    names from ``aliases`` (kind, alias, canonical)."""
    standardized = standardize_text(df, list(columns), literal=literal)
    return apply_aliases(standardized, alias_lookup(aliases, literal), columns)


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Turn the date columns into ``timestamp_ntz``: ``yyyy-M-d``,
    ``yyyy-M-d H:m:s`` and ``M/d/yyyy`` text parses, anything else is null.
    Columns that are already typed are only cast."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_timestamp_ntz(F.col(c), types[c]) for c in columns if c in types})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = DEFAULTS) -> DataFrame:
    """Fill missing values with the standard defaults. Empty text is a
    value, not a missing one."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def clean_purchase_orders(raw: DataFrame, aliases: DataFrame, literal: bool = False) -> DataFrame:
    """Standardise text, apply aliases, parse dates and fill defaults, in
    that order. No row is dropped; extra columns (such as ``file_id`` and
    ``row_no``) pass through."""
    text = standardize_text(raw, TEXT_COLUMNS, literal=literal)
    named = apply_aliases(text, alias_lookup(aliases, literal))
    return fill_defaults(parse_dates(named))


def deduplicate(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal); other
    columns are dropped.

    Planned as a hash aggregate on all columns: copies collapse inside each
    map task before the shuffle, so a record repeated millions of times
    still sends at most one copy per task to its reducer.
    """
    return df.select(*columns).distinct()


def record_hashes(columns: Sequence[str] = ORDER_COLUMNS) -> list[Column]:
    """Two 64-bit hashes that together stand for a row's values in ``columns`` (nulls equal).

    They read the values in opposite orders, so two different rows share both
    with a chance of about 1 in 2**128. Hashes skip nulls, so where these
    stand is hashed too.
    """
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*columns, *nulls).alias("_record"), F.xxhash64(*nulls, *reversed(columns)).alias("_reversed_record")]


def deduplicate_narrow(df: DataFrame, kept: Sequence[str], columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The columns ``kept`` of one row per distinct combination of ``columns``.

    ``kept`` must follow from ``columns``. Rows are told apart by their
    hashes, so tasks and the shuffle hold no other column.
    """
    return df.select(*record_hashes(columns), *kept).distinct().select(*kept)


def without_records(df: DataFrame, others: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The rows of ``df`` whose values in ``columns`` no row of ``others`` has (nulls equal)."""
    record = F.struct(*columns)
    known = others.select(F.xxhash64(*columns).alias("_known_hash"), record.alias("_known"))
    return df.join(known, (F.xxhash64(*columns) == F.col("_known_hash")) & (record == F.col("_known")), "left_anti")


def canonicalize_suppliers(df: DataFrame, aliases: DataFrame, literal: bool = False) -> DataFrame:
    return canonicalize_names(df, aliases, {"supplier_name": "supplier"}, literal)


def canonicalize_warehouses(df: DataFrame, aliases: DataFrame, literal: bool = False) -> DataFrame:
    return canonicalize_names(df, aliases, {"warehouse_city": "warehouse"}, literal)


def canonicalize_transport(df: DataFrame, aliases: DataFrame, literal: bool = False) -> DataFrame:
    return canonicalize_names(df, aliases, {"transport_mode": "transport"}, literal)
