"""Property tests: Spark cleaning and parsing equal plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardline.functions import WHITESPACE, clean, parse_int, parse_ymd_date

PIECES = st.sampled_from([" ", "\t", " ", "　", "\n", "a", "Z", "é", "0", "7", "-", "+", ".", "2021", "-03-", "05", "x"])
TEXT = st.lists(PIECES, max_size=8).map("".join)


def py_clean(s):
    if s is None:
        return None
    t = s.strip(WHITESPACE)
    return t or None


def py_int(s):
    c = py_clean(s)
    if c is None or not re.fullmatch(r"[+-]?[0-9]+", c):
        return None
    v = int(c)
    return v if -(2**63) <= v < 2**63 else None


def py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(p) for p in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_clean_and_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(
        clean(F.col("x")).alias("c"), parse_int(F.col("x")).alias("i"), parse_ymd_date(F.col("x")).alias("d")
    ).collect()
    for v, r in zip(values, got):
        assert (r.c, r.i, r.d) == (py_clean(v), py_int(v), py_date(v)), v
