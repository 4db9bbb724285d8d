"""Column functions: cleaning and the whole-text parsers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions import (
    clean,
    clean_lower,
    natural_key,
    parse_decimal,
    parse_digits,
    parse_int,
    parse_iso_instant,
    parse_ymd_date,
    utc_date,
)


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "raw, want",
    [
        ("  Kim Roe ", "Kim Roe"),
        ("\tKim ", "Kim"),
        ("　 x ", "x"),
        (" \t  ", None),
        ("", None),
        (None, None),
        ("a  b", "a  b"),
    ],
)
def test_clean_strips_unicode_white_space(spark, raw, want):
    assert one(spark, clean, raw) == want


def test_clean_lower(spark):
    assert one(spark, clean_lower, " FEMALE ") == "female"


@pytest.mark.parametrize(
    "raw, want",
    [("45", 45), (" 45", 45), ("+45", 45), ("-1", -1), ("45.0", None), ("n/a", None), ("", None), ("4 5", None),
     ("99999999999999999999", None)],
)
def test_parse_int(spark, raw, want):
    assert one(spark, parse_int, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("12.5", 12.5), ("12.5\n", None), ("-1.00", -1.0), ("0", 0.0), (".5", 0.5), ("1e3", 1000.0), ("NaN", None), ("Infinity", None),
     ("1,234.5", None), ("1d", None), ("", None), (" 12", None)],
)
def test_parse_decimal(spark, raw, want):
    assert one(spark, parse_decimal, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("2021-03-05", dt.date(2021, 3, 5)), ("2021-3-5", dt.date(2021, 3, 5)), ("2021-03-05\n", None), ("2021-02-30", None), ("2020", None),
     ("2020/02/03", None), ("03/05/2021", None), ("2020-02-03 00:00:00", None), ("2020-02-03 junk", None),
     ("bad", None), ("", None)],
)
def test_parse_ymd_date(spark, raw, want):
    assert one(spark, parse_ymd_date, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("2026-01-01T07:05:00.072000+00:00", dt.datetime(2026, 1, 1, 7, 5, 0, 72000)),
     ("2026-01-01T09:05:00+02:00", dt.datetime(2026, 1, 1, 7, 5)),
     ("2026-01-01T07:05:00Z", dt.datetime(2026, 1, 1, 7, 5)),
     ("2026-01-01T07:05:00", None), ("2026-01-01", None), ("1767250000000", None)],
)
def test_parse_iso_instant(spark, raw, want):
    assert one(spark, parse_iso_instant, raw) == want


def test_parse_digits(spark):
    assert one(spark, parse_digits, "00123") == 123
    assert one(spark, parse_digits, "-5") is None
    assert one(spark, parse_digits, "12.0") is None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 3, 0),)], "t timestamp")
        # the instant is 2026-01-01 03:00 in Los Angeles, i.e. 11:00 UTC
        assert df.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 1, 1)
        late = spark.sql("select timestamp'2026-01-01 20:00:00' as t")
        assert late.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_natural_key_separates_parts_unambiguously(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "c"), ("", "c")], "p string, q string")
    keys = [r.k for r in df.select(natural_key("p", "q").alias("k")).collect()]
    assert len(set(keys)) == 4
