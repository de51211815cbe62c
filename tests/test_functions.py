"""Golden cases for the column expressions: day-first parsing, label rules, missing values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclekit.functions import (
    REMOVED_STATUS,
    WASHINGTON_HOLIDAY_RULES,
    is_missing,
    nullify_sentinels,
    override_when,
    parse_day_first_date,
    parse_day_first_timestamp,
    replace_rules,
)

DATE_CASES = [
    ("01/02/2011", dt.date(2011, 2, 1)),
    ("1/2/2011", dt.date(2011, 2, 1)),
    ("9/12/2018", dt.date(2018, 12, 9)),
    ("31/02/2011", None),       # no such day
    (" 01/02/2011", None),      # surrounding space
    ("01/02/2011 ", None),
    ("01/02/11", None),         # two-digit year
    ("2011-02-01", None),       # ISO text
    ("-", None),
    ("unknown", None),
    (None, None),
    ("29/02/2016", dt.date(2016, 2, 29)),
    ("29/02/2017", None),
    ("", None),
    ("01/02/2011\n", None),
    ("x\n2011-02-01", None),
]

TIME_CASES = [
    ("26/03/2017 01:30:00", dt.datetime(2017, 3, 26, 1, 30, 0)),  # inside a DST gap in London
    ("01/02/2017 08:05", dt.datetime(2017, 2, 1, 8, 5, 0)),
    ("1/2/2017 8:05:09", dt.datetime(2017, 2, 1, 8, 5, 9)),
    ("31/02/2017 08:15:00", None),
    ("2017-02-01 08:00:00", None),
    ("01/02/2017", None),       # a date without time
    ("n/a", None),
    (None, None),
    ("01/02/2017 24:00", None),
    ("01/02/2017 23:60", None),
    ("01/02/2017 8:5", None),   # minutes need two digits
    ("", None),
    ("01/02/2017 08:00:00\n", None),
    ("01/02/2017 08:00:00.5", None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_parse_day_first_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_day_first_date("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", TIME_CASES)
def test_parse_day_first_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    out = df.select(parse_day_first_timestamp("s").alias("t"))
    assert out.schema["t"].dataType == T.TimestampNTZType()
    assert out.first()[0] == expected


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame([("26/03/2017 01:30:00",)], "s string")
        assert df.select(parse_day_first_timestamp("s")).first()[0] == dt.datetime(2017, 3, 26, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parsing_with_ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        df = spark.createDataFrame([("31/02/2011",), ("1/2/2011",)], "s string")
        assert [r[0] for r in df.select(parse_day_first_date("s")).collect()] == [None, dt.date(2011, 2, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


# Holiday labels: the input and the merged label, worked out by hand from the ordered rules.
LABEL_CASES = [
    ("New Year's Day ", "New Year's Day"),
    ("New Year's Day", "New Year's Day"),
    ("New Year's Day (observed)", "New Year's Day(observed)"),
    ("Martin Luther King Jr. Birthday", "Martin Luther King"),
    ("Martin Luther King Jr. Day", "Martin Luther King"),
    ("Martin Luther King Jr Day", "Martin Luther King Jr Day"),
    ("Martin Luther King JrX Day", "Martin Luther King"),   # '.' matches any character
    ("Washington's Birthday (Presidents' Day)", "Birthday of Washington(Presidents' Day)"),
    ("Washington's Birthday", "Birthday of Washington(Presidents' Day)"),
    ("Washington's Birthday ", "Birthday of Washington"),
    ("Indigenous Peoples' Day", "Columbus Day/ Indigenous Peoples' Day"),
    ("Columbus Day", "Columbus Day/ Indigenous Peoples' Day"),
    ("Labor Day ", "Labor Day "),
    ("labor day", "labor day"),
    (None, None),
]


def test_holiday_rules(spark):
    df = spark.createDataFrame(LABEL_CASES, "raw string, expected string")
    out = df.select("expected", replace_rules("raw", WASHINGTON_HOLIDAY_RULES).alias("got")).collect()
    assert [r.got for r in out] == [r.expected for r in out]


def test_nullify_and_override(spark):
    # locality, removal date and status values made up for the test
    rows = [("NULL", "-", "A"), ("null", None, "A"), (" NULL", "01/01/2018", "A"), (None, "unknown", "B")]
    df = spark.createDataFrame(rows, "v string, removal string, status string")
    out = df.select(
        nullify_sentinels("v").alias("v"),
        override_when("status", F.col("removal") != "-", F.lit(REMOVED_STATUS)).alias("status"),
    ).collect()
    assert [r.v for r in out] == [None, "null", " NULL", None]
    assert [r.status for r in out] == ["A", "A", REMOVED_STATUS, REMOVED_STATUS]


def test_is_missing_by_type(spark):
    schema = "s string, d double, i int, t date"
    rows = [(" NaN ", float("nan"), None, None), ("nan", 1.0, 1, dt.date(2020, 1, 1)),
            ("hello", None, 2, None), ("NaNa", 2.0, 3, dt.date(2020, 1, 2))]
    df = spark.createDataFrame(rows, schema)
    counts = df.agg(*[F.count(F.when(is_missing(f.name, f.dataType), 1)).alias(f.name)
                      for f in df.schema.fields]).first()
    assert counts.asDict() == {"s": 2, "d": 2, "i": 1, "t": 2}
