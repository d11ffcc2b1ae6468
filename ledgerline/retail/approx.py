"""Approximate and sampled views of the silver orders for fast dashboards.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, kept as a
binary buffer, so a precise sketch does not inflate generated code) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches from every map task, so no group is ever gathered whole.
The sample keeps an order by a hash of its id and a seed, so it is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(k/2),
# 0.4% for k = 16.
DISTINCT_LG_K = 16
# Quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values; 0 for no rows."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)),
                      F.lit(0)).cast("bigint")


def approx_overall_kpi(orders: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return orders.agg(
        approx_distinct("order_id", lg_k).alias("total_orders"),
        approx_distinct("customer_id", lg_k).alias("total_customers"),
        approx_distinct("product_id", lg_k).alias("total_products"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.sum("order_amount").alias("total_revenue"),
        F.avg("order_amount").alias("aov"))


def approx_order_value_quantiles(orders: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile order value per category.

    NaN amounts are left out of the quantiles but counted in ``orders``.
    """
    amount = F.when(~F.isnan("order_amount"), F.col("order_amount"))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("category", "orders", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sample_orders_by_category(orders: DataFrame, fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each order independently with probability ``fraction``.

    The decision is a function of ``order_id`` and ``seed`` only: the 64-bit
    hash is mapped to [0, 1) through its low 53 bits.
    """
    bits = F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return (orders.filter(u < F.lit(fraction))
                  .select("order_id", "category", "order_date", "quantity", "order_amount"))
