"""Parsing dirty text cells into numbers and dates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import normalize_email, to_day, to_double, to_int, trim_spaces


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("19.16", 19.16), (" 16.94", 16.94), ("12.5 \t", 12.5), ("\t7", 7.0), ("-1.00", -1.0),
    ("1e3", 1000.0), (".5", 0.5), ("0.0", 0.0), ("abc", None), ("12,50", None), ("", None),
    (None, None), ("1.5d", None), ("0x10", None), ("Infinity", math.inf), ("-Infinity", -math.inf),
])
def test_to_double(spark, text, expected):
    assert _one(spark, to_double, text) == expected


def test_nan_is_read(spark):
    assert math.isnan(_one(spark, to_double, "NaN"))


@pytest.mark.parametrize("text,expected", [
    ("3", 3), ("3.7", 3), ("-1.5", -1), ("0", 0), ("abc", None), (None, None), ("NaN", None),
    ("99999999999", None),
])
def test_to_int(spark, text, expected):
    assert _one(spark, to_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-09-01", dt.date(2026, 9, 1)), ("2026-9-1", dt.date(2026, 9, 1)),
    (" 2026-09-01 ", dt.date(2026, 9, 1)), ("2026-09-01 10:14:09", dt.date(2026, 9, 1)),
    ("2026-09-01T10:00:00", dt.date(2026, 9, 1)), ("2026-02-30", None), ("n/a", None),
    ("31/07/2025", None), ("2026-09", None), ("2026", None), (None, None),
])
def test_to_day(spark, text, expected):
    assert _one(spark, to_day, text) == expected


def test_trim_keeps_tabs_and_inner_spaces(spark):
    assert _one(spark, trim_spaces, "  a  b \t") == "a  b \t"
    assert _one(spark, trim_spaces, "\tname ") == "\tname"


def test_email_is_trimmed_and_lowered(spark):
    assert _one(spark, normalize_email, " ÉMILE@Mail.TEST ") == "émile@mail.test"
