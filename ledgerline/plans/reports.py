"""Query plans for audits, further sales reports and approximate views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clickstream import activity
from ..retail import analytics, approx, audits, marts
from ..retail.forecast import demand_forecast
from ..session import scratch_path
from ..sources.layers import LayerStore
from ..sources.tables import RETAIL_TABLES, read_table
from .clickstream import load_current_feeds
from .retail import retail_silver


def _raw_by_table_name(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in RETAIL_TABLES.values()}


def stage_counts_plan(spark: SparkSession, root: str) -> DataFrame:
    return audits.stage_counts(retail_silver(spark, root))


def table_counts_plan(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per layer as the refresh would write them, without writing."""
    silver = retail_silver(spark, root)
    raw = {"customers": silver.customers_raw, "products": silver.products_raw,
           "orders": silver.orders_raw, "payments": silver.payments_raw}
    parts = []
    for layer in ("raw", "bronze"):
        parts += [audits.count_rows(df, layer=layer, table_name=name) for name, df in raw.items()]
    parts += [audits.count_rows(df, layer="silver", table_name=name)
              for name, df in silver.silver_tables().items()]
    gold = marts.gold_marts(silver.silver_orders(), silver.silver_payments())
    parts += [audits.count_rows(df, layer="gold", table_name=name) for name, df in gold.items()]
    return audits.union_all(parts)


def column_profile_plan(spark: SparkSession, root: str) -> DataFrame:
    return audits.column_profile(_raw_by_table_name(spark, root))


def unparseable_values_plan(spark: SparkSession, root: str) -> DataFrame:
    return audits.unparseable_values(_raw_by_table_name(spark, root))


def duplicate_key_report_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return audits.duplicate_key_report({
        "customers": silver.customers_raw, "products": silver.products_raw,
        "orders": silver.orders_raw, "payments": silver.payments_raw})


def quarantine_rejects_plan(spark: SparkSession, root: str) -> DataFrame:
    """Set the rejected raw rows aside in quarantine tables and count what was written."""
    store = LayerStore(spark, scratch_path(spark, "quarantine"))
    kept = {}
    for name, rows in audits.quarantined_rows(retail_silver(spark, root)).items():
        store.write(rows, "quarantine", name)
        kept[name] = store.read("quarantine", name)
    return audits.quarantine_counts(kept)


def customer_geo_sales_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.customer_geo_sales(silver.silver_orders(), silver.clean_customers())


def monthly_category_rollup_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_category_rollup(retail_silver(spark, root).silver_orders())


def payment_method_pivot_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_method_pivot(retail_silver(spark, root).silver_payments())


def order_payment_outcome_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.order_payment_outcome(silver.silver_orders(), silver.silver_payments())


def top_customers_per_country_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.top_customers_per_country(
        marts.customer_analytics(silver.silver_orders()), silver.clean_customers())


def product_rank_in_category_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return analytics.product_rank_in_category(marts.product_performance(orders))


def running_daily_revenue_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return analytics.running_daily_revenue(marts.daily_sales(orders))


def repeat_purchase_gaps_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_gaps(retail_silver(spark, root).silver_orders())


def customer_cohort_retention_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(retail_silver(spark, root).silver_orders())


def payment_delay_profile_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.payment_delay_profile(silver.silver_payments(), silver.silver_orders())


def customer_lifetime_value_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_value(retail_silver(spark, root).silver_orders())


def category_price_bands_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.category_price_bands(silver.silver_orders(), silver.clean_products())


def order_payment_balance_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.order_payment_balance(silver.silver_orders(), silver.silver_payments())


def product_gross_profit_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return analytics.product_gross_profit(
        marts.product_performance(silver.silver_orders()), silver.clean_products())


def approx_overall_kpi_plan(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_overall_kpi(retail_silver(spark, root).silver_orders())


def approx_order_value_quantiles_plan(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(retail_silver(spark, root).silver_orders())


def sample_orders_by_category_plan(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_orders_by_category(retail_silver(spark, root).silver_orders())


def approx_daily_unique_users_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.approx_daily_unique_users(cur["login"])


def approx_top_viewed_products_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.top_viewed_products(cur["product"])


def invalid_payment_share_plan(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments split into valid and invalid, as a check of the law."""
    silver = retail_silver(spark, root)
    return audits.union_all([
        audits.count_rows(silver.clean_payments(), part="clean"),
        audits.count_rows(silver.payments_with_known_order(), part="valid"),
        silver.invalid_payments().select(F.lit("invalid").alias("part"),
                                         F.col("invalid_payments").alias("row_count")),
    ])


def customer_identity_clusters_plan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_identity_clusters(retail_silver(spark, root).clean_customers())


def product_demand_forecast_plan(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(retail_silver(spark, root).silver_orders())
