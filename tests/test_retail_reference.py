"""Retail queries against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import retail as plans
from ledgerline.retail import reference_sql as ref

from .compare import assert_matches

CASES = {
    "clean_customers": ref.CLEAN_CUSTOMERS_SQL,
    "clean_products": ref.CLEAN_PRODUCTS_SQL,
    "clean_orders": ref.CLEAN_ORDERS_SQL,
    "clean_payments": ref.CLEAN_PAYMENTS_SQL,
    "orders_with_known_customer": ref.ORDERS_WITH_KNOWN_CUSTOMER_SQL,
    "orders_with_product": ref.ORDERS_WITH_PRODUCT_SQL,
    "payments_with_known_order": ref.PAYMENTS_WITH_KNOWN_ORDER_SQL,
    "payment_per_order": ref.PAYMENT_PER_ORDER_SQL,
    "silver_orders": ref.SILVER_ORDERS_SQL,
    "silver_payments": ref.SILVER_PAYMENTS_SQL,
    "invalid_payments": ref.INVALID_PAYMENTS_SQL,
    "daily_sales": ref.DAILY_SALES_SQL,
    "product_performance": ref.PRODUCT_PERFORMANCE_SQL,
    "customer_analytics": ref.CUSTOMER_ANALYTICS_SQL,
    "category_sales": ref.CATEGORY_SALES_SQL,
    "payment_analytics": ref.PAYMENT_ANALYTICS_SQL,
    "overall_kpi": ref.OVERALL_KPI_SQL,
    "top_days": ref.TOP_DAYS_SQL,
    "top_products": ref.TOP_PRODUCTS_SQL,
    "top_customers": ref.TOP_CUSTOMERS_SQL,
    "revenue_reconciliation": ref.REVENUE_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, mid_root, name):
    df = getattr(plans, f"{name}_plan")(spark, mid_root)
    assert_matches(df, CASES[name], mid_root, ignore=("silver_processed_at",))


@pytest.mark.parametrize("name", ["clean_orders", "silver_orders", "daily_sales",
                                  "payment_analytics", "overall_kpi"])
def test_matches_reference_on_odd_rows(spark, odd_root, name):
    df = getattr(plans, f"{name}_plan")(spark, odd_root)
    assert_matches(df, CASES[name], odd_root, ignore=("silver_processed_at",))
