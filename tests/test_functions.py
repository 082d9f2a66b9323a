"""Column helpers: strict parsers, NaN-safe comparisons, rounding, UTC dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import above, round2, utc_date
from shopfloor.functions.parsing import parse_double, parse_int, parse_utc_timestamp, split_csv, unquote


@pytest.mark.parametrize("text,want", [
    ("42", 42), ("+5", 5), ("-7", -7), ("2147483647", 2147483647), ("2147483648", None),
    (" 5", None), ("1.0", None), ("", None), ("NaN", None), ("x9", None),
])
def test_parse_int(spark, text, want):
    assert spark.range(1).select(parse_int(F.lit(text))).first()[0] == want


@pytest.mark.parametrize("text,want", [
    ("72.5", 72.5), ("-1.0", -1.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0), ("+2", 2.0),
    ("NaN", None), ("Infinity", None), ("1.5d", None), ("n/a", None), ("--", None), ("", None),
])
def test_parse_double(spark, text, want):
    assert spark.range(1).select(parse_double(F.lit(text))).first()[0] == want


@pytest.mark.parametrize("text,want", [
    ("2025-03-03 18:05:52", dt.datetime(2025, 3, 3, 18, 5, 52)),
    ("2025-03-03T18:05:52.5", dt.datetime(2025, 3, 3, 18, 5, 52, 500000)),
    ("2025-03-03 18:05:52.123456", dt.datetime(2025, 3, 3, 18, 5, 52, 123456)),
    ("2025-03-03 18:05:52.1234567", None), ("2025-03-03 18:05", None), ("2025-02-30 01:00:00", None),
    ("2025-03-03 18:05:52+01:00", None), ("2025-03-03 18:05:52Z", None), ("97.6", None),
])
def test_parse_timestamp_as_utc(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        micros = spark.range(1).select(F.unix_micros(parse_utc_timestamp(F.lit(text)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expect = None if want is None else int((want - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    assert micros == expect


def test_split_and_unquote(spark):
    out = spark.range(1).select(
        split_csv(F.lit('a,"b,c",,d')).alias("f"), unquote(F.lit('"Evening"')).alias("u")
    ).first()
    assert out["f"] == ["a", '"b,c"', "", "d"] and out["u"] == "Evening"


def test_above_rejects_nan_and_null(spark):
    frame = spark.createDataFrame([(2.5,), (2.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in frame.where(above("x", 2.0)).collect()] == [2.5]


def test_round2_half_away_from_zero(spark):
    frame = spark.createDataFrame([(1.005,), (1.775,), (-1.775,), (98.725,)], "x double")
    assert [r[0] for r in frame.select(round2("x")).collect()] == [1.01, 1.78, -1.78, 98.73]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        frame = spark.createDataFrame([(1741046399,), (1741046400,)], "s long")
        days = [r[0] for r in frame.select(utc_date(F.timestamp_seconds("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]


def test_quotes_without_a_partner_and_many_quotes(spark):
    lines = {'a,b,Mor"ning': ["a", "b", 'Mor"ning'], 'a,"b,c",d"e,f': ["a", '"b,c"', 'd"e', "f"], '"x,y"': ['"x,y"'], '"a"' * 20_000 + ",z": ['"a"' * 20_000, "z"]}
    frame = spark.createDataFrame([(line,) for line in lines], "s string")
    assert {r[0]: r[1] for r in frame.select("s", split_csv("s")).collect()} == lines
    assert frame.limit(1).select(unquote(F.lit('"a\u2028b"'))).first()[0] == "a\u2028b"
