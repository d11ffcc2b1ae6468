"""The text parsers against a plain-Python statement of the same rules,
on many generated cells at once."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from ledgerline.functions import to_day, to_double, to_int

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity")
DAY = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def model_double(text):
    if text is None:
        return None
    core = text.strip(" \t")
    if not NUMBER.fullmatch(core):
        return None
    return float(core)


def model_int(text):
    value = model_double(text)
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    truncated = math.trunc(value)
    return truncated if -2**31 <= truncated < 2**31 else None


def model_day(text):
    if text is None:
        return None
    head = text.strip(" ").split(" ", 1)[0].split("T", 1)[0]
    m = DAY.fullmatch(head)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _numbers(rng, n):
    pieces = ["", " ", "\t", "+", "-", "0", "7", "12", "3.", ".5", "1.25", "e3", "E-2", "abc",
              ",", "NaN", "Infinity", "x", "  "]
    return [None] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 5)))
                     for _ in range(n)]


def _days(rng, n):
    out = [None]
    for _ in range(n):
        y, m, d = rng.randrange(1990, 2040), rng.randrange(0, 14), rng.randrange(0, 33)
        fmt = rng.choice(["{y}-{m}-{d}", "{y}-{m:02d}-{d:02d}", " {y}-{m}-{d} ",
                          "{y}-{m:02d}-{d:02d} 10:00:00", "{y}-{m:02d}-{d:02d}T08:30",
                          "{d:02d}/{m:02d}/{y}", "{y}/{m}/{d}", "n/a", "{y}-{m}", "{y}",
                          "{y}-{m:02d}-{d:02d}x"])
        out.append(fmt.format(y=y, m=m, d=d))
    return out


def test_numbers_match_the_model(spark):
    cells = _numbers(random.Random(1), 600)
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = df.select("v", to_double("v").alias("d"), to_int("v").alias("i")).collect()
    for row in got:
        expected = model_double(row.v)
        if expected is not None and math.isnan(expected):
            assert row.d is not None and math.isnan(row.d), row.v
        else:
            assert row.d == expected, row.v
        assert row.i == model_int(row.v), row.v


def test_days_match_the_model(spark):
    cells = _days(random.Random(2), 600)
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    for row in df.select("v", to_day(F.col("v")).alias("d")).collect():
        assert row.d == model_day(row.v), row.v
