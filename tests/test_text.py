"""Text rules: trimming, title case and header names, checked against a
plain-Python statement of the same rules."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from procura.functions.text import WHITESPACE, header_name, standardize, strip_whitespace, title_case


def reference_title(value: str) -> str:
    """A letter is upper case at the start or after a non-letter, else lower."""
    out, previous_letter = [], False
    for ch in value:
        letter = unicodedata.category(ch).startswith("L")
        if letter:
            out.append(ch.lower() if previous_letter else ch.title())
        else:
            out.append(ch)
        previous_letter = letter
    return "".join(out)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_title_case_examples(spark):
    values = ["o'neil", "1-URGENT", "net30days", "abc pvt. ltd.", "P2-HIGH", "2/10 net 30", "élan VITAL", "a\tb",
              "", None, "NORÉVILLE WH", "xy"]
    expected = ["O'Neil", "1-Urgent", "Net30Days", "Abc Pvt. Ltd.", "P2-High", "2/10 Net 30", "Élan Vital", "A\tB",
                "", None, "Noréville Wh", "XY"]
    assert _apply(spark, title_case, values) == expected


def test_strip_whitespace_covers_unicode_spaces(spark):
    values = [" \t a b \n", "\xa0x　", "  y ", "   ", None, "\x1cz\x1f"]
    assert _apply(spark, strip_whitespace, values) == ["a b", "x", "y", "", None, "z"]
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_header_names():
    assert header_name(" Unit  Cost ") == "unit__cost"
    assert header_name("Order ID") == "order_id"
    assert header_name(" ORDER ID ") == "order_id"
    assert header_name("order_id") == "order_id"


_ALPHABET = st.sampled_from(
    list("abcXYZ \u00e9\u00c9\u00fc\u00dc\u00f1\u00e7\u00f8\u00c6 \u03b1\u0392\u03b3 \u0436\u0416 \u4e2d\u6587 0129 -'/.,&()_ \t\n\xa0\u3000")
    + ["\ue000"]
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=24), min_size=1, max_size=40))
def test_title_case_matches_rule_and_laws(spark, values):
    got = _apply(spark, title_case, values)
    assert got == [reference_title(v) for v in values]
    std = _apply(spark, standardize, values)
    assert std == [reference_title(v.strip(WHITESPACE)) for v in values]
    # Idempotent, and blind to letter case and outer whitespace.
    assert _apply(spark, standardize, std) == std
    variants = [" \t" + v.upper() + "\n" for v in values]
    assert _apply(spark, standardize, variants) == _apply(spark, standardize, [v.lower() for v in values])


@pytest.mark.parametrize("ch", ["ǆ", "ß"])
def test_title_case_special_letters(spark, ch):
    assert _apply(spark, title_case, [ch + "x"]) == [reference_title(ch + "x")]
