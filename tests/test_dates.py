"""Date parsing: accepted layouts, rejected junk, and independence from the
session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procura.functions.dates import parse_timestamp
from procura.functions.numeric import floor_days_between

D = dt.datetime

CASES = [
    ("2023-01-05", D(2023, 1, 5)),
    ("2023-1-5", D(2023, 1, 5)),
    (" 2023-01-05 13:04:05 ", D(2023, 1, 5, 13, 4, 5)),
    ("2023-1-5 1:2:3", D(2023, 1, 5, 1, 2, 3)),
    ("1/5/2023", D(2023, 1, 5)),
    ("\t12/31/2023\n", D(2023, 12, 31)),
    ("2024-02-29", D(2024, 2, 29)),
    ("2023-02-30", None),
    ("2023-13-01", None),
    ("31/12/2023", None),
    ("13/01/2024", None),
    ("45123", None),
    ("TBD", None),
    ("N/A", None),
    ("null", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("2023-01-01 24:00:00", None),
    ("2023-01-01 10:00:60", None),
    ("2023-01-01T10:00:00", None),
    ("12023-01-01", None),
    ("2023/01/05", None),
]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.t for r in df.select("i", parse_timestamp(F.col("v")).alias("t")).orderBy("i").collect()]


def test_layouts_and_junk(spark):
    assert _parse(spark, [c[0] for c in CASES]) == [c[1] for c in CASES]


def test_rendered_value_round_trips(spark):
    rendered = ["2022-03-04 05:06:07", "1999-12-31 23:59:59", "2024-02-29 00:00:00"]
    assert _parse(spark, rendered) == [D.fromisoformat(v) for v in rendered]


def test_no_time_zone_shift(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on this day does not exist in New York (clocks jump forward).
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _parse(spark, ["2023-03-12 02:30:00", "3/12/2023"]) == [D(2023, 3, 12, 2, 30), D(2023, 3, 12)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_floor_days(spark):
    rows = [
        (D(2024, 1, 10), D(2024, 1, 9, 23)),  # one hour early
        (D(2024, 1, 10), D(2024, 1, 10, 1)),  # one hour late
        (D(2024, 1, 10), D(2024, 1, 12)),
        (D(2024, 1, 10), D(2024, 1, 7, 12)),
        (D(2024, 1, 10), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(floor_days_between(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [-1, 0, 2, -3, None]
