"""The retail chain on a hand-sized set of dirty rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.retail import audits, marts
from ledgerline.retail.silver import JudgedSilver, RetailSilver
from ledgerline.session import stored
from tests.compare import rows_equal

D = dt.date

CUSTOMERS = [
    (1, "  Asha Rao ", " ASHA@Example.COM ", " Pune ", "MH", "India"),
    (1, "  Asha Rao ", " ASHA@Example.COM ", " Pune ", "MH", "India"),
    (2, "Ben Ode", "ben@example.com", "Delhi", "DL", "India"),
    (3, "Cy Lin", None, "Panaji", "GA", "India"),
    (None, "No Key", "x@example.com", "Agra", "UP", "India"),
]
PRODUCTS = [
    (10, " Kettle ", " Home ", "Kitchen", "20.0", "12.0"),
    (11, "Novel", "Books", "Fiction", "0.0", "0.0"),
    (12, "Lamp", "Home", "Light", "-5.0", "2.0"),
    (13, "Pen", "Office", "Ink", "3.0", None),
    (None, "Ghost", "Home", "Other", "1.0", "1.0"),
]
ORDERS = [
    (100, 1, 10, "2026-09-01", "2", "0.1", "36.0"),
    (100, 1, 10, "2026-09-01", "2", "0.1", "36.0"),
    (101, 2, 10, "2026-09-01", "1", "0.0", "20.0"),
    (102, 1, 11, "2026-09-02", "3", None, "0.0"),
    (103, 2, 11, None, "1", "0.0", "8.0"),
    (104, 9, 10, "2026-09-02", "1", "0.0", "20.0"),
    (105, 1, 12, "2026-09-02", "1", "0.0", "5.0"),
    (106, 1, 10, "2026-09-03", "0", "0.0", "10.0"),
    (107, 1, 10, "2026-09-03", "1", "0.0", "-1.0"),
    (108, None, 10, "2026-09-03", "1", "0.0", "20.0"),
]
PAYMENTS = [
    (900, 100, "2026-09-01", "card", "FAILED", "36.0"),
    (901, 100, "2026-09-01", "upi", "SUCCESS", "36.0"),
    (902, 101, "2026-09-01", "upi", "SUCCESS", "20.0"),
    (902, 101, "2026-09-01", "upi", "SUCCESS", "20.0"),
    (903, 105, "2026-09-02", "card", "SUCCESS", "5.0"),
    (904, 999, "2026-09-02", "cod", "SUCCESS", "7.0"),
    (905, 102, "2026-09-02", "cod", "SUCCESS", "-2.0"),
    (906, None, "2026-09-02", "cod", "SUCCESS", "1.0"),
]


@pytest.fixture(scope="module")
def silver(spark):
    c = spark.createDataFrame(CUSTOMERS, "customer_id long, customer_name string, email string, "
                                         "city string, state string, country string")
    p = spark.createDataFrame(PRODUCTS, "product_id long, product_name string, category string, "
                                        "subcategory string, price string, cost string")
    o = spark.createDataFrame(ORDERS, "order_id long, customer_id long, product_id long, "
                                      "order_date string, quantity string, discount string, "
                                      "order_amount string")
    y = spark.createDataFrame(PAYMENTS, "payment_id long, order_id long, payment_date string, "
                                        "payment_method string, payment_status string, "
                                        "amount string")
    return RetailSilver(c, p, o, y)


def test_stage_counts(silver):
    assert silver.clean_customers().count() == 3
    assert sorted(r.product_id for r in silver.clean_products().collect()) == [10, 11]
    assert silver.clean_orders().count() == 6
    assert silver.orders_with_known_customer().count() == 5
    assert sorted(r.order_id for r in silver.orders_with_product().collect()) == [100, 101, 102, 103]
    assert silver.clean_payments().count() == 5
    assert silver.payments_with_known_order().count() == 3
    assert silver.invalid_payments().first()["invalid_payments"] == 2


def test_customer_one_is_trimmed_and_lowered(silver):
    row = silver.clean_customers().filter("customer_id = 1").first()
    assert (row.customer_name, row.email, row.city) == ("Asha Rao", "asha@example.com", "Pune")


def test_payment_per_order_takes_lowest_id(silver):
    picked = {r.order_id: r.payment_id for r in silver.silver_orders().collect()}
    assert picked == {100: 900, 101: 902, 102: None, 103: None}


def test_marts(silver):
    orders, payments = silver.silver_orders(), silver.silver_payments()
    daily = {r.order_day: tuple(r)[1:] for r in marts.daily_sales(orders).collect()}
    assert daily == {None: (1, 1, 8.0, 8.0), D(2026, 9, 1): (2, 3, 56.0, 28.0),
                     D(2026, 9, 2): (1, 3, 0.0, 0.0)}
    assert sorted(tuple(r) for r in marts.product_performance(orders).collect()) == [
        (10, "Kettle", "Home", 2, 3, 56.0, 28.0), (11, "Novel", "Books", 2, 4, 8.0, 4.0)]
    assert sorted(tuple(r) for r in marts.customer_analytics(orders).collect()) == [
        (1, 2, 5, 36.0, 18.0), (2, 2, 2, 28.0, 14.0)]
    assert sorted(tuple(r) for r in marts.category_sales(orders).collect()) == [
        ("Books", 2, 4, 8.0, 4.0), ("Home", 2, 3, 56.0, 28.0)]
    assert sorted(tuple(r) for r in marts.payment_analytics(payments).collect()) == [
        ("card", "FAILED", 1, 36.0), ("upi", "SUCCESS", 2, 56.0)]
    assert tuple(marts.overall_kpi(orders).first()) == (4, 2, 2, 7, 64.0, 16.0)


def test_reconciliation_is_consistent(silver):
    gold = marts.gold_marts(silver.silver_orders(), silver.silver_payments())
    rows = marts.revenue_reconciliation(gold).collect()
    assert len(rows) == 4 and all(r.consistent for r in rows)


def test_empty_inputs_give_zero_counts_and_null_sums(spark, silver):
    empty = silver.silver_orders().limit(0)
    kpi = marts.overall_kpi(empty).first()
    assert (kpi.total_orders, kpi.total_customers, kpi.total_products) == (0, 0, 0)
    assert kpi.total_items is None and kpi.total_revenue is None and kpi.aov is None


def test_invalid_surviving_copy_drops_the_key(spark):
    # Two copies of one order: the chosen copy (smaller raw values) is invalid.
    o = spark.createDataFrame(
        [(1, 5, 6, "2026-01-01", "0", "0", "10.0"), (1, 5, 6, "2026-01-01", "1", "0", "10.0")],
        "order_id long, customer_id long, product_id long, order_date string, "
        "quantity string, discount string, order_amount string")
    from ledgerline.retail import rules
    assert rules.apply_rule(o, rules.ORDERS).count() == 0


def test_string_keys_are_accepted(spark):
    c = spark.createDataFrame([("a1", "X"), ("a1", "Y"), ("b2", "Z")],
                              "customer_id string, customer_name string")
    from ledgerline.retail import rules
    out = {r.customer_id: r.customer_name for r in rules.apply_rule(c, rules.CUSTOMERS.__class__(
        name="c", required=("customer_id",), key=("customer_id",))).collect()}
    assert out == {"a1": "X", "b2": "Z"}


def test_judged_tables_give_the_rows_of_the_separate_steps(silver):
    # a made-up column that has the name of the quarantine's own
    customers = silver.customers_raw.withColumn("reason", F.lit("moved"))
    tables = customers, silver.products_raw, silver.orders_raw, silver.payments_raw
    plain = RetailSilver(*tables, run_at=silver.run_at)
    judged = JudgedSilver(*tables, run_at=silver.run_at, keep=lambda name, df: stored(df, name))
    pairs = [(plain.silver_tables(), judged.silver_tables()), (audits.quarantined_rows(plain), audits.quarantined_rows(judged)),
             ({"counts": audits.stage_counts(plain)}, {"counts": audits.stage_counts(judged)})]
    for expected, got in pairs:
        for name, df in expected.items():
            assert set(got[name].columns) == set(df.columns)
            assert not rows_equal(got[name].select(df.columns).collect(), df.collect(), df.columns), name


def test_orders_get_their_payment_where_their_copies_are_ranked(silver):
    tables = silver.customers_raw, silver.products_raw, silver.orders_raw, silver.payments_raw
    judged = JudgedSilver(*tables, run_at=silver.run_at, keep=lambda name, df: stored(df, name))
    plan = judged.silver_orders()._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan and "Join" not in plan
