"""Comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("retail_customers", "retail_products", "retail_orders", "retail_payments",
              "login_events", "page_views", "checkout_events", "feed_responses")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, duck_rows, columns, ignore=()) -> list[str]:
    """Compare two row sets, ignoring order; returns a list of differences."""
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    left = sorted([tuple(_norm(r[i]) for i in keep) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(r[i]) for i in keep) for r in duck_rows], key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    for a, b in zip(left, right):
        if len(problems) > 5:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
    return problems


def assert_matches(df, sql: str, root: str, ignore=()):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns differ: {df.columns} vs {names}"
    problems = rows_equal(df.collect(), expected, df.columns, ignore)
    assert not problems, "\n".join(problems)
