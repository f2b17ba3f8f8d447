"""Text normalisation expressions.

All functions return Spark ``Column`` expressions made of built-in
functions, so they run inside whole-stage generated code on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when trimming: the Unicode White_Space
# set plus the four ASCII information separators (U+001C..U+001F), i.e.
# the characters for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Zero-width position where a letter follows a non-letter: every such
# letter starts a new word for title casing.
_WORD_START = r"(?<=\P{L})(?=\p{L})"
# A letter right after a non-letter other than a space.
_STARTS_AFTER_SYMBOL = r"[^\p{L} ]\p{L}"

# Private-use marker spliced in front of word starts on the fast path.
_MARK = "\ue000"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs, newlines and
    no-break spaces (Spark's ``trim`` only removes ASCII spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def title_case(col: Column) -> Column:
    """Upper-case every letter that starts the value or follows a non-letter
    and lower-case all other letters: ``o'neil`` -> ``O'Neil``,
    ``1-URGENT`` -> ``1-Urgent``, ``net30days`` -> ``Net30Days``.

    Spark's ``initcap`` starts words only after a space, so it is exact by
    itself when no letter follows any other non-letter, which is the common
    case. Otherwise the value gets ``<mark><space>`` spliced in front of each
    word start, ``initcap`` capitalises after the space, and the splice is
    removed. Values that already contain the marker take the exact (slower)
    path: split at word starts and ``initcap`` each piece.
    """
    spliced = F.regexp_replace(col, _WORD_START, _MARK + " ")
    fast = F.replace(F.initcap(spliced), F.lit(_MARK + " "), F.lit(""))
    exact = F.array_join(F.transform(F.split(col, _WORD_START), lambda p: F.initcap(p)), "")
    return (
        F.when(~col.rlike(_STARTS_AFTER_SYMBOL), F.initcap(col))
        .when(F.contains(col, F.lit(_MARK)), exact)
        .otherwise(fast)
    )


def standardize(col: Column) -> Column:
    """Trim outer whitespace, then title-case. Null stays null and
    whitespace-only text becomes the empty string."""
    return title_case(strip_whitespace(col))


def header_to_column_name(col: Column) -> Column:
    """Column name for a raw header cell: trimmed, lower-cased, each
    remaining space turned into an underscore; other punctuation stays."""
    return F.replace(F.lower(strip_whitespace(col)), F.lit(" "), F.lit("_"))


def header_name(raw: str) -> str:
    """Python form of :func:`header_to_column_name` for schema-level use."""
    return raw.strip(WHITESPACE).lower().replace(" ", "_")
