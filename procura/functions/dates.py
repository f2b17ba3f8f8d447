"""Lenient, time-zone-free date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.text import strip_whitespace

# Accepted layouts, after trimming: yyyy-M-d, yyyy-M-d H:m:s and M/d/yyyy,
# with one- or two-digit month, day, hour, minute and second.
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_FORM = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?$"


def parse_timestamp(col: Column) -> Column:
    """Parse free text into ``timestamp_ntz``; anything unusable is null.

    ``M/d/yyyy`` is first rewritten to ``yyyy-M-d``; the text must then match
    the ISO layout exactly, so bare numbers, words, markers and other
    layouts the cast would accept (a bare year, a ``T`` separator, zones,
    fractions) never parse. The validated text is cast with ``try_cast``,
    which is null for impossible values (``2023-02-30``, month 13, hour 24,
    second 60) and, for ``timestamp_ntz``, never consults the session time
    zone.
    """
    text = strip_whitespace(col)
    iso = F.when(F.contains(text, F.lit("/")), F.regexp_replace(text, _US_DATE, "$3-$1-$2")).otherwise(text)
    return F.when(iso.rlike(_ISO_FORM), iso.try_cast(T.TimestampNTZType()))


def to_timestamp_ntz(col: Column, data_type: T.DataType) -> Column:
    """Parse text columns; cast columns that are already dates or times."""
    if isinstance(data_type, T.StringType):
        return parse_timestamp(col)
    return col.cast(T.TimestampNTZType())


def midnight(col: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its day."""
    return F.to_date(col).cast(T.TimestampNTZType())


def date_key(col: Column) -> Column:
    """``yyyyMMdd`` integer key of a timestamp or date; null stays null."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
