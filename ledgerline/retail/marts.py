"""Gold marts over silver orders and payments.

Every mart is one group-by that Spark runs as a partial aggregate on the map
side followed by a final aggregate after a shuffle on the group keys, so a
hot key (one customer with a large share of orders) is summed per map task
before anything moves.  Silver orders are unique on ``order_id`` (the silver
build guarantees it), so "distinct orders" is a plain row count there; that
avoids the extra expand-and-shuffle of an exact distinct count.  Payment
marts count distinct orders for real, since an order can have several
payments in one group.

Nothing is rounded.  Presentation order is applied by the ``present_*``
helpers and the top-k functions, not by the mart builders, because a global
sort is a range shuffle that a stored table does not keep anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_measures(orders_name: str, items_name: str, revenue_name: str,
                    avg_name: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(orders_name),
        F.sum("quantity").cast("bigint").alias(items_name),
        F.sum("order_amount").alias(revenue_name),
        F.avg("order_amount").alias(avg_name),
    ]


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order day: orders, items, revenue and mean order value.

    Undated orders form one group with a NULL ``order_day``.
    """
    return (orders.groupBy(F.col("order_date").alias("order_day"))
                  .agg(*_order_measures("total_orders", "total_items",
                                        "total_revenue", "average_order_value")))


def product_performance(orders: DataFrame) -> DataFrame:
    """Per ordered product, with its name and category."""
    return (orders.groupBy("product_id", "product_name", "category")
                  .agg(*_order_measures("total_orders", "total_quantity",
                                        "total_revenue", "average_order_value")))


def customer_analytics(orders: DataFrame) -> DataFrame:
    """Per ordering customer: orders, items, spend and mean order value."""
    return (orders.groupBy("customer_id")
                  .agg(*_order_measures("total_orders", "total_items",
                                        "total_spend", "average_order_value")))


def category_sales(orders: DataFrame) -> DataFrame:
    """Per product category as cleaned (case kept)."""
    return (orders.groupBy("category")
                  .agg(*_order_measures("total_orders", "total_quantity",
                                        "total_revenue", "average_order_value")))


def payment_analytics(payments: DataFrame) -> DataFrame:
    """Per (method, status) exactly as given: distinct orders and amount."""
    return (payments.groupBy("payment_method", "payment_status")
                    .agg(F.count_distinct("order_id").alias("total_orders"),
                         F.sum("amount").alias("total_payment_amount")))


def overall_kpi(orders: DataFrame) -> DataFrame:
    """One row of headline figures; zero counts and NULL sums when empty."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.sum("order_amount").alias("total_revenue"),
        F.avg("order_amount").alias("aov"),
    )


GOLD_MARTS = ("daily_sales", "product_performance", "customer_analytics",
              "category_sales", "payment_analytics", "overall_kpi")


def gold_marts(silver_orders: DataFrame, silver_payments: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_sales": daily_sales(silver_orders),
        "product_performance": product_performance(silver_orders),
        "customer_analytics": customer_analytics(silver_orders),
        "category_sales": category_sales(silver_orders),
        "payment_analytics": payment_analytics(silver_payments),
        "overall_kpi": overall_kpi(silver_orders),
    }


# -- presentation order ------------------------------------------------------

def present_daily_sales(df: DataFrame) -> DataFrame:
    """Order day ascending, the undated group first."""
    return df.orderBy(F.col("order_day").asc_nulls_first())


def present_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Measure descending (NaN counts highest), ties by the keys ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(),
                      *[F.col(k).asc_nulls_first() for k in keys])


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return top_n(daily, n, F.col("order_day").asc_nulls_first())


def top_products(performance: DataFrame, n: int = 10) -> DataFrame:
    return top_n(performance, n, F.col("total_revenue").desc_nulls_last(),
                 F.col("product_id").asc())


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    return top_n(customers, n, F.col("total_spend").desc_nulls_last(),
                 F.col("customer_id").asc())


def revenue_reconciliation(marts: dict[str, DataFrame]) -> DataFrame:
    """Check that the four order marts add up to the KPI row.

    Each mart is reduced to one (orders, revenue) row and the KPI row is
    tagged alongside, so the comparison runs over five rows; no table is
    joined to itself or crossed.
    """
    revenue_col = {"daily_sales": "total_revenue", "product_performance": "total_revenue",
                   "customer_analytics": "total_spend", "category_sales": "total_revenue"}
    parts = [
        marts[name].agg(F.lit(name).alias("mart"),
                        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("orders"),
                        F.sum(col).alias("revenue"))
        for name, col in revenue_col.items()
    ]
    kpi = marts["overall_kpi"].select(F.lit("__kpi").alias("mart"),
                                      F.col("total_orders").alias("orders"),
                                      F.col("total_revenue").alias("revenue"))
    tagged = parts[0]
    for part in parts[1:] + [kpi]:
        tagged = tagged.unionByName(part)
    # Five rows in all, so a window over the whole set is cheap.
    whole = Window.partitionBy(F.lit(1))
    with_kpi = tagged.select(
        "mart",
        F.col("orders").alias("mart_orders"),
        F.col("revenue").alias("mart_revenue"),
        F.max(F.when(F.col("mart") == "__kpi", F.col("orders"))).over(whole).alias("kpi_orders"),
        F.max(F.when(F.col("mart") == "__kpi", F.col("revenue"))).over(whole).alias("kpi_revenue"),
    ).filter(F.col("mart") != "__kpi")
    a, b = F.col("mart_revenue"), F.col("kpi_revenue")
    revenue_ok = (
        (a.isNull() & b.isNull())
        | (a == b)  # NaN and equal infinities included
        | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    )
    consistent = (F.col("mart_orders") == F.col("kpi_orders")) & F.coalesce(revenue_ok, F.lit(False))
    return with_kpi.withColumn("consistent", F.coalesce(consistent, F.lit(False)))
