"""Audits and sales reports against DuckDB reference SQL on sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import reports as plans
from ledgerline.retail import reference_sql as ref

from .compare import assert_matches

CASES = {
    "column_profile": ref.COLUMN_PROFILE_SQL,
    "unparseable_values": ref.UNPARSEABLE_VALUES_SQL,
    "duplicate_key_report": ref.DUPLICATE_KEY_REPORT_SQL,
    "stage_counts": ref.STAGE_COUNTS_SQL,
    "table_counts": ref.TABLE_COUNTS_SQL,
    "quarantine_rejects": ref.QUARANTINE_REJECTS_SQL,
    "customer_geo_sales": ref.CUSTOMER_GEO_SALES_SQL,
    "monthly_category_rollup": ref.MONTHLY_CATEGORY_ROLLUP_SQL,
    "payment_method_pivot": ref.PAYMENT_METHOD_PIVOT_SQL,
    "order_payment_outcome": ref.ORDER_PAYMENT_OUTCOME_SQL,
    "top_customers_per_country": ref.TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "product_rank_in_category": ref.PRODUCT_RANK_IN_CATEGORY_SQL,
    "running_daily_revenue": ref.RUNNING_DAILY_REVENUE_SQL,
    "repeat_purchase_gaps": ref.REPEAT_PURCHASE_GAPS_SQL,
    "customer_cohort_retention": ref.CUSTOMER_COHORT_RETENTION_SQL,
    "payment_delay_profile": ref.PAYMENT_DELAY_PROFILE_SQL,
    "customer_lifetime_value": ref.CUSTOMER_LIFETIME_VALUE_SQL,
    "category_price_bands": ref.CATEGORY_PRICE_BANDS_SQL,
    "order_payment_balance": ref.ORDER_PAYMENT_BALANCE_SQL,
    "product_gross_profit": ref.PRODUCT_GROSS_PROFIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, mid_root, name):
    df = getattr(plans, f"{name}_plan")(spark, mid_root)
    assert_matches(df, CASES[name], mid_root)


@pytest.mark.parametrize("name", ["quarantine_rejects", "duplicate_key_report",
                                  "unparseable_values", "monthly_category_rollup",
                                  "customer_lifetime_value", "category_price_bands",
                                  "order_payment_balance", "product_gross_profit"])
def test_matches_reference_on_odd_rows(spark, odd_root, name):
    df = getattr(plans, f"{name}_plan")(spark, odd_root)
    assert_matches(df, CASES[name], odd_root)
