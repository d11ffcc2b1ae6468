"""Forecasting how many units of each product will sell, for restocking.

Most products sell rarely and in no rhythm, so single days say little.  Sales
are summed over periods as long as the one to forecast, and recent periods
may count more than old ones.  How much more is learned from the periods
themselves: the rate with the least error over the last few, each forecast
from those before it, is taken.  A rate of 0 is the plain mean.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

RATES = (0.0, 0.05, 0.1, 0.2, 0.4)
TRIALS = 4


def _weights(history: int, days: int, rate: float, skip: int) -> list[float]:
    """What a unit sold in each period, the latest first, adds to the forecast made ``skip`` periods ago.

    ``history`` is the number of days on record; the first period can be cut short.
    """
    lengths = [min(days, history - k) / days for k in range(0, history, days)]
    raw = [0.0 if k < skip else (1 - rate) ** (k - skip) for k in range(len(lengths))]
    total = sum(w * n for w, n in zip(raw, lengths))
    return [w / total for w in raw]


def _forecast(weights: list[float]) -> Column:
    listed = F.array(*map(F.lit, weights))
    return F.aggregate("periods", F.lit(0.0), lambda total, p: total + p["units"] * F.get(listed, p["period"]))


def expected_units(orders: DataFrame, start: dt.date, end: dt.date, days: int = 28,
                   rates: Sequence[float] = RATES) -> DataFrame:
    """``product_id, units``: expected sales in the ``days`` after ``end``, learned from orders up to then.

    ``start`` is the first day on record.  Products without orders have no row.
    """
    period = F.floor(F.datediff(F.lit(end), "order_date") / days).cast("int").alias("period")
    sums = orders.filter(F.col("order_date").between(F.lit(start), F.lit(end))) \
                 .groupBy("product_id", period).agg(F.sum("quantity").alias("units"))
    products = stored(sums.groupBy("product_id").agg(F.collect_list(F.struct("period", "units")).alias("periods")), "sales-periods")

    history = (end - start).days + 1
    trials = range(min(TRIALS, -(-history // days) - 1))
    sold = lambda at: F.aggregate("periods", F.lit(0.0), lambda total, p: total + F.when(p["period"] == at, p["units"]).otherwise(0))
    best = rates[0]
    if trials:
        miss = lambda rate: sum(F.abs(_forecast(_weights(history, days, rate, t + 1)) - sold(t)) for t in trials)
        errors = products.agg(*[F.sum(miss(rate)).alias(str(i)) for i, rate in enumerate(rates)]).first()
        best = min(zip((e or 0.0 for e in errors), rates))[1]
    return products.select("product_id", _forecast(_weights(history, days, best, 0)).alias("units"))


def demand_forecast(orders: DataFrame, days: int = 28) -> DataFrame:
    """``product_id, actual_units, check_units, next_units`` for products ordered before the last ``days``.

    ``check_units`` forecasts the last ``days`` on record from what was known
    before them, to be held against ``actual_units``; ``next_units`` forecasts
    the ``days`` to come.  Undated orders don't count.
    """
    orders = stored(orders.filter("order_date is not null").select("product_id", "order_date", "quantity"), "dated-sales")
    start, end = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if start is None:
        return orders.select("product_id", F.lit(0).cast("bigint").alias("actual_units"),
                             F.lit(0.0).alias("check_units"), F.lit(0.0).alias("next_units"))
    before = end - dt.timedelta(days=days)
    actual = orders.filter(F.col("order_date") > F.lit(before)).groupBy("product_id").agg(F.sum("quantity").alias("actual_units"))
    if before < start:
        check = orders.limit(0).select("product_id", F.lit(0.0).alias("check_units"))
    else:
        check = expected_units(orders, start, before, days).withColumnRenamed("units", "check_units")
    return check.join(actual, "product_id", "left") \
                .join(expected_units(orders, start, end, days).withColumnRenamed("units", "next_units"), "product_id") \
                .select("product_id", F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"), "check_units", "next_units")
