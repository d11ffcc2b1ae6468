"""Demand forecasts against a plain mean, and what they may learn from."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.retail import retail_silver
from ledgerline.retail.forecast import demand_forecast
from ledgerline.session import stored

COLUMNS = "product_id long, order_date date, quantity int"
DAY = dt.date(2026, 1, 1)


def errors(orders, rows):
    """Summed misses of the forecast and of 28 times the mean daily units before the check window."""
    days = [r.order_date for r in orders if r.order_date]
    start, cut = min(days), max(days) - dt.timedelta(days=28)
    before = {}
    for r in orders:
        if r.order_date and r.order_date <= cut:
            before[r.product_id] = before.get(r.product_id, 0) + r.quantity
    assert {r.product_id for r in rows} == set(before)
    plain = {p: 28 * n / ((cut - start).days + 1) for p, n in before.items()}
    return sum(abs(r.check_units - r.actual_units) for r in rows), sum(abs(plain[r.product_id] - r.actual_units) for r in rows)


def test_check_error_on_real_orders_and_no_look_ahead(spark, mid_root):
    orders = stored(retail_silver(spark, mid_root).silver_orders().select("product_id", "order_date", "quantity"), "forecast-orders")
    rows = demand_forecast(orders).collect()
    ours, plain = errors(orders.collect(), rows)
    assert ours <= 1.1 * plain
    assert all(0 <= r.check_units < float("inf") and 0 <= r.next_units < float("inf") for r in rows)
    last = orders.agg(F.max("order_date")).first()[0]
    late = F.col("order_date") > F.lit(last - dt.timedelta(days=28))
    changed = orders.withColumn("quantity", F.when(late, F.col("quantity") * 50).otherwise(F.col("quantity")))
    assert {r.product_id: r.check_units for r in demand_forecast(changed).collect()} == {r.product_id: r.check_units for r in rows}


def test_recent_sales_count_more_where_demand_shifts(spark):
    rng, rows = random.Random(3), []
    for product in range(40):  # sells ten times as often in the second half of the year
        for day in range(360):
            if rng.random() < (0.03 if (day < 180) == (product % 2 == 0) else 0.3):
                rows.append((product, DAY + dt.timedelta(days=day), rng.randrange(1, 4)))
    orders = spark.createDataFrame(rows + [(1, None, 99)], COLUMNS)
    ours, plain = errors(orders.collect(), demand_forecast(orders).collect())
    assert ours < 0.7 * plain


def test_short_and_empty_histories(spark):
    assert demand_forecast(spark.createDataFrame([], COLUMNS)).collect() == []
    assert demand_forecast(spark.createDataFrame([(1, DAY, 2)], COLUMNS)).collect() == []
    rows = [(1, DAY, 2), (2, DAY + dt.timedelta(days=28), 3)]
    (row,) = demand_forecast(spark.createDataFrame(rows, COLUMNS)).collect()
    assert tuple(row) == pytest.approx((1, 0, 56.0, 56 / 29))
