"""Physical plans stay inside the JVM, avoid cartesian products and prune scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.keys import attach_lookup, keep_known
from ledgerline.plans import clickstream, reports, responses, retail
from ledgerline.retail.audits import quarantined_rows
from ledgerline.retail.silver import RetailSilver
from ledgerline.session import stored
from ledgerline.sources.tables import read_retail

LAZY_PLANS = [
    (retail, "silver_orders"), (retail, "daily_sales"), (retail, "overall_kpi"),
    (retail, "revenue_reconciliation"), (reports, "quarantine_rejects"),
    (reports, "column_profile"), (reports, "duplicate_key_report"),
    (reports, "monthly_category_rollup"), (reports, "top_customers_per_country"),
    (clickstream, "link_funnel"), (clickstream, "user_sessions"),
    (clickstream, "coviewed_product_pairs"), (clickstream, "merge_feeds"),
    (clickstream, "abandoned_carts_daily"), (clickstream, "user_activity_summary"),
    (responses, "response_checkouts"), (responses, "section_counts"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_PLANS, ids=[n for _, n in LAZY_PLANS])
def test_no_python_or_cartesian_operators(spark, small_root, module, name):
    plan = _plan(getattr(module, f"{name}_plan")(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, f"{name} uses {bad}"


def test_feed_window_pushes_the_time_bound_to_the_scan(spark, small_root):
    plan = _plan(clickstream.feed_window_plan(spark, small_root))
    assert "PushedFilters: [IsNotNull(login_time), GreaterThanOrEqual(login_time" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(retail.overall_kpi_plan(spark, small_root))
    # Customers are only needed for their key.
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_dedupe_limits_copies_before_the_shuffle(spark, small_root):
    plan = _plan(retail.clean_orders_plan(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_a_common_key_is_shared_by_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 5_000).alias("key"), "id")
        parents = spark.range(0, 10_000, 1, 4).select((F.col("id") % 2_500).alias("key"))
        lookup = parents.groupBy("key").agg(F.count("*").alias("copies"))
        for joined, n in ((keep_known(rows, parents.distinct(), "key"), 150_000), (attach_lookup(rows, lookup, "key", ["copies"]), 150_000)):
            tasks = joined.groupBy(F.spark_partition_id(), "key").count().filter("key = 7").collect()
            assert joined.count() == n
            assert len(tasks) > 3 and sum(r["count"] for r in tasks) > 99_999
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_the_quarantine_ranks_every_table_once(spark, small_root):
    raw = read_retail(spark, small_root)
    silver = RetailSilver(*(raw[n] for n in ("customers", "products", "orders", "payments")), keep=lambda name, df: stored(df, name))
    for name, rows in quarantined_rows(silver).items():
        assert _plan(rows).count("row_number() windowspecdefinition") == 1, name
