"""Query plans over the raw retail tables in a folder.

Each ``*_plan(spark, root)`` reads the four raw tables under ``root`` and
returns a lazy DataFrame: cleaned tables, key-checked tables, silver tables
and gold marts in their presented order.  Nothing is computed until the
caller runs an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..retail import marts
from ..retail.silver import RetailSilver
from ..sources.tables import read_retail


def retail_silver(spark: SparkSession, root: str) -> RetailSilver:
    raw = read_retail(spark, root)
    return RetailSilver(raw["customers"], raw["products"], raw["orders"], raw["payments"])


def clean_customers_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).clean_customers()


def clean_products_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).clean_products()


def clean_orders_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).clean_orders()


def clean_payments_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).clean_payments()


def orders_with_known_customer_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).orders_with_known_customer()


def orders_with_product_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).orders_with_product()


def payments_with_known_order_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).payments_with_known_order()


def payment_per_order_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).payment_per_order()


def silver_orders_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).silver_orders()


def silver_payments_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).silver_payments()


def invalid_payments_plan(spark: SparkSession, root: str) -> DataFrame:
    return retail_silver(spark, root).invalid_payments()


def daily_sales_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.present_daily_sales(marts.daily_sales(orders))


def product_performance_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.present_by_measure(marts.product_performance(orders),
                                    "total_revenue", "product_id")


def customer_analytics_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.present_by_measure(marts.customer_analytics(orders),
                                    "total_spend", "customer_id")


def category_sales_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.present_by_measure(marts.category_sales(orders),
                                    "total_revenue", "category")


def payment_analytics_plan(spark: SparkSession, root: str) -> DataFrame:
    payments = retail_silver(spark, root).silver_payments()
    return marts.present_by_measure(marts.payment_analytics(payments),
                                    "total_payment_amount", "payment_method",
                                    "payment_status")


def overall_kpi_plan(spark: SparkSession, root: str) -> DataFrame:
    return marts.overall_kpi(retail_silver(spark, root).silver_orders())


def top_days_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.top_days(marts.daily_sales(orders))


def top_products_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.top_products(marts.product_performance(orders))


def top_customers_plan(spark: SparkSession, root: str) -> DataFrame:
    orders = retail_silver(spark, root).silver_orders()
    return marts.top_customers(marts.customer_analytics(orders))


def revenue_reconciliation_plan(spark: SparkSession, root: str) -> DataFrame:
    silver = retail_silver(spark, root)
    return marts.revenue_reconciliation(
        marts.gold_marts(silver.silver_orders(), silver.silver_payments()))
