"""Round trips of the text helpers on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profcast.functions.dates import parse_date_text

LAYOUTS = [
    ("iso", lambda d: d.strftime("%Y-%m-%d"), True),
    ("iso time", lambda d: d.strftime("%Y-%m-%d %H:%M:%S"), False),
    ("iso T", lambda d: d.strftime("%Y-%m-%dT%H:%M:%S"), False),
    ("month first", lambda d: d.strftime("%m/%d/%Y"), True),
    ("year slash", lambda d: d.strftime("%Y/%m/%d"), True),
    ("day month name", lambda d: d.strftime("%d %b %Y").upper(), True),
]

moments = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)


@settings(max_examples=25, deadline=None)
@given(st.lists(moments, min_size=1, max_size=20))
def test_dates_parse_back(spark, values):
    rows, expected = [], []
    for i, d in enumerate(values):
        name, render, date_only = LAYOUTS[i % len(LAYOUTS)]
        rows.append((i, "  " + render(d) + " "))
        expected.append(d.replace(hour=0, minute=0, second=0) if date_only else d)
    got = spark.createDataFrame(rows, "i int, s string").select("i", parse_date_text(F.col("s")).alias("t"))
    assert [r.t for r in got.orderBy("i").collect()] == expected


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1901, max_value=2099), st.sampled_from([(2, 30), (2, 31), (4, 31), (6, 31), (13, 1)]))
def test_impossible_dates_are_null(spark, year, month_day):
    month, day = month_day
    texts = ["{:04d}-{:02d}-{:02d}".format(year, month, day), "{:02d}/{:02d}/{:04d}".format(month, day, year)]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_date_text(F.col("s")).alias("t"))
    assert all(r.t is None for r in got.collect())
