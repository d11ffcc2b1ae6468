"""Approximate views within their error bounds, clusters, and the cart model."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerline.clickstream.propensity import train_cart_propensity
from ledgerline.plans import clickstream as click_plans
from ledgerline.plans import reports as plans
from ledgerline.plans import retail as retail_plans
from ledgerline.retail import analytics, approx


def test_approx_kpi_within_two_percent(spark, mid_root):
    exact = retail_plans.overall_kpi_plan(spark, mid_root).first()
    est = plans.approx_overall_kpi_plan(spark, mid_root).first()
    for col in ("total_orders", "total_customers", "total_products"):
        assert abs(est[col] - exact[col]) <= 0.02 * exact[col], col
    assert est.total_items == exact.total_items
    assert math.isclose(est.total_revenue, exact.total_revenue, rel_tol=1e-9)


def test_approx_kpi_on_no_orders(spark, mid_root):
    orders = retail_plans.silver_orders_plan(spark, mid_root).limit(0)
    row = approx.approx_overall_kpi(orders).first()
    assert (row.total_orders, row.total_customers, row.total_products) == (0, 0, 0)


def test_daily_unique_users_within_five_percent(spark, mid_root):
    est = {r.ds: (r.logins, r.users_estimate)
           for r in plans.approx_daily_unique_users_plan(spark, mid_root).collect()}
    _, cur = click_plans.load_current_feeds(spark, mid_root)
    exact = {r.ds: (r.logins, r.users) for r in cur["login"].groupBy("ds").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users")).collect()}
    assert set(est) == set(exact)
    for ds, (logins, users) in exact.items():
        assert est[ds][0] == logins
        assert abs(est[ds][1] - users) <= 0.05 * users


def test_quantiles_are_actual_amounts_within_rank_error(spark, mid_root):
    orders = retail_plans.silver_orders_plan(spark, mid_root)
    amounts = {}
    for r in orders.select("category", "order_amount").collect():
        amounts.setdefault(r.category, []).append(r.order_amount)
    for r in plans.approx_order_value_quantiles_plan(spark, mid_root).collect():
        values = sorted(v for v in amounts[r.category] if not math.isnan(v))
        n = len(values)
        assert r.orders == len(amounts[r.category])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.category, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_viewed_products_thresholds(spark, mid_root):
    _, cur = click_plans.load_current_feeds(spark, mid_root)
    views = cur["product"]
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.filter(F.col("product_id").isNotNull())
             .groupBy("product_id").count().collect()}
    got = {r.product_id: r.views_estimate
           for r in plans.approx_top_viewed_products_plan(spark, mid_root).collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total


def test_sample_is_reproducible_and_within_bounds(spark, mid_root):
    a = plans.sample_orders_by_category_plan(spark, mid_root)
    b = plans.sample_orders_by_category_plan(spark, mid_root).repartition(3)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    per_cat = {r.category: r["count"] for r in a.groupBy("category").count().collect()}
    sizes = {r.category: r["count"] for r in retail_plans.silver_orders_plan(spark, mid_root)
             .groupBy("category").count().collect()}
    for cat, n in sizes.items():
        k = per_cat.get(cat, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, cat
    silver_ids = retail_plans.silver_orders_plan(spark, mid_root).select("order_id")
    assert a.join(silver_ids, "order_id", "left_anti").count() == 0


def test_identity_clusters_link_transitively(spark):
    # Made-up customers: 1-2 share an email, 2-3 share name and city, 4 alone,
    # 5-6 share a name but not a city.
    rows = [(1, "Ann Lee", "a@x.test", "Pune"), (2, "ANN LEE", "a@x.test", "Goa"),
            (3, "ann lee", None, "Goa"), (4, "Bo Chu", None, None),
            (5, "Cy Dee", "c@x.test", "Agra"), (6, "Cy Dee", "d@x.test", None)]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, email string, "
                                     "city string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_cart_model_learns_a_signal(spark):
    # Made-up views whose cart flag depends on time on page and scroll depth.
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        t, s = rng.randrange(5, 180), rng.randrange(10, 100)
        p = 1 / (1 + math.exp(-(0.04 * t + 0.05 * s - 6)))
        rows.append(("2026-07-01", f"u{i % 97}", f"2026-07-01 10:{i % 60:02d}:{i % 59:02d}",
                     i, t, s, i % 3, i % 2 == 0, rng.random() < p))
    df = spark.createDataFrame(rows, "ds string, user_id string, view_time string, "
                                     "product_id int, time_on_page int, "
                                     "scroll_depth_percent int, clicked_recommendations int, "
                                     "added_to_wishlist boolean, added_to_cart boolean")
    df = (df.withColumn("ds", F.to_date("ds"))
            .withColumn("view_time", F.col("view_time").cast("timestamp_ntz")))
    result = train_cart_propensity(df)
    assert result.held_out_auc > 0.8
    scored = result.scored
    assert scored.count() == 4000
    assert scored.filter((F.col("cart_probability") < 0) | (F.col("cart_probability") > 1)).count() == 0
