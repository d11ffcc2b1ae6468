"""Jobs that write layers, landings and exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import reports as report_plans
from ledgerline.plans import retail as retail_plans
from ledgerline.retail import marts, refresh
from ledgerline.retail.silver import RetailSilver, run_timestamp
from ledgerline.session import stored
from ledgerline.sources.layers import LayerStore, SchemaMismatch
from ledgerline.sources.tables import RETAIL_TABLES, read_retail, table_path


def _run_dir(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_bronze_keeps_schema_and_refuses_new_or_retyped_columns(spark, scratch):
    store = LayerStore(spark, _run_dir(scratch, "bronze"))
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    assert store.write_checked(df, "bronze", "t") == 1
    with pytest.raises(SchemaMismatch):
        store.write_checked(df.withColumn("extra", F.lit(1)), "bronze", "t")
    with pytest.raises(SchemaMismatch):
        store.write_checked(df.withColumn("id", F.col("id").cast("string")), "bronze", "t")
    assert store.write_checked(df.select("id"), "bronze", "t") == 1
    row = store.read("bronze", "t").first()
    assert (row.id, row.name) == (1, None)


def test_refresh_counts_match_the_lazy_plans_and_reruns_agree(spark, small_root, scratch):
    inputs = {k: table_path(small_root, v) for k, v in RETAIL_TABLES.items()}
    root = _run_dir(scratch, "refresh")
    first = {(r.layer, r.table_name): r.row_count for r in refresh.retail_daily_refresh(
        spark, inputs, root, poll_seconds=0, timeout_seconds=0).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in refresh.retail_daily_refresh(
        spark, inputs, root, poll_seconds=0, timeout_seconds=0).collect()}
    assert first == second and len(first) == 14
    lazy = {(r.layer, r.table_name): r.row_count
            for r in report_plans.table_counts_plan(spark, small_root).collect()}
    assert all(lazy[k] == v for k, v in first.items())
    store = LayerStore(spark, root)
    stamps = store.read("silver", "orders").select("silver_processed_at").distinct().count()
    assert stamps == 1
    # Every raw row is in silver or in the quarantine, exactly once.
    for name in ("customers", "products", "orders", "payments"):
        raw = first[("bronze", name)]
        kept = first[("silver", name)]
        rejected = store.read("quarantine", name).count()
        assert raw == kept + rejected, name


def test_silver_build_ranks_every_table_once(spark, small_root, scratch):
    ranked = []

    class WatchedStore(LayerStore):
        def write(self, df, *args, **kwargs):
            ranked.append(df._jdf.queryExecution().executedPlan().toString().count("row_number() windowspecdefinition"))
            return super().write(df, *args, **kwargs)

    store = WatchedStore(spark, _run_dir(scratch, "ranked"))
    refresh.ingest_bronze(store, read_retail(spark, small_root), run_timestamp())
    refresh.build_silver(store, run_timestamp())
    assert sum(ranked) == 4


def test_refresh_fails_without_writing_when_an_input_is_missing(spark, small_root, scratch):
    inputs = {k: table_path(small_root, v) for k, v in RETAIL_TABLES.items()}
    inputs["orders"] = os.path.join(scratch, "no-such-orders.parquet")
    root = _run_dir(scratch, "missing")
    with pytest.raises(FileNotFoundError):
        refresh.retail_daily_refresh(spark, inputs, root, poll_seconds=0, timeout_seconds=0)
    assert not os.path.exists(os.path.join(root, "bronze"))


def test_readiness_treats_empty_files_as_absent(spark, small_root, scratch):
    empty_dir = _run_dir(scratch, "empty")
    open(os.path.join(empty_dir, "part-0.parquet"), "w").close()
    inputs = {"customers": table_path(small_root, "retail_customers"), "orders": empty_dir}
    rows = {r.input_name: (r.present, r.ready) for r in refresh.input_readiness(spark, inputs).collect()}
    assert rows == {"customers": (True, False), "orders": (False, False)}


def test_exports_count_what_was_written(spark, small_root, scratch):
    store = LayerStore(spark, _run_dir(scratch, "export"))
    inputs = {k: table_path(small_root, v) for k, v in RETAIL_TABLES.items()}
    refresh.retail_daily_refresh(spark, inputs, store.root, poll_seconds=0, timeout_seconds=0)
    counts = refresh.export_gold(store, store.root + "/export")
    for name, n in counts.items():
        assert n == store.read("gold", name).count()
        files = [f for f in os.listdir(f"{store.root}/export/{name}") if f.endswith(".parquet")]
        assert len(files) == 1
    silver = refresh.export_silver(store, store.root + "/clean", prefix="")
    assert set(silver) == {"customers", "products", "orders", "payments"}


def test_daily_sales_upsert_equals_full_mart_and_is_idempotent(spark, small_root, scratch):
    raw = read_retail(spark, small_root)
    orders = RetailSilver(raw["customers"], raw["products"], raw["orders"],
                          raw["payments"]).silver_orders()
    store = LayerStore(spark, _run_dir(scratch, "upsert"))
    store.write(orders, "silver", "orders")
    orders = store.read("silver", "orders")
    early = (F.col("order_date") < F.lit(dt.date(2026, 6, 1))) | F.col("order_date").isNull()
    first, second = orders.filter(early), orders.filter(~early)
    refresh.merge_daily_sales(store, first, first)
    refresh.merge_daily_sales(store, orders, second)
    once = sorted((tuple(r) for r in refresh.read_daily_sales(store).collect()),
                  key=lambda r: (r[0] is not None, r[0]))
    refresh.merge_daily_sales(store, orders, second)
    twice = sorted((tuple(r) for r in refresh.read_daily_sales(store).collect()),
                   key=lambda r: (r[0] is not None, r[0]))
    full = sorted((tuple(r) for r in marts.daily_sales(orders).collect()),
                  key=lambda r: (r[0] is not None, r[0]))
    assert once == twice
    assert once == full


def test_daily_sales_upsert_leaves_other_days_of_the_month(spark, scratch):
    columns = "order_id long, order_date date, quantity int, order_amount double"
    day = lambda d: dt.date(2026, 6, d)
    first = spark.createDataFrame([(1, day(1), 1, 10.0), (2, day(2), 1, 20.0), (3, None, 1, 5.0)], columns)
    store = LayerStore(spark, _run_dir(scratch, "upsert-days"))
    refresh.merge_daily_sales(store, first, first)
    # Only the second day is in the batch: the first keeps its figures, whatever the orders now say.
    later = spark.createDataFrame([(1, day(1), 1, 99.0), (2, day(2), 1, 20.0), (4, day(2), 1, 1.0)], columns)
    assert refresh.merge_daily_sales(store, later, later.filter("order_id = 4")) == 1
    stored = {r.order_day: r.total_revenue for r in refresh.read_daily_sales(store).collect()}
    assert stored == {day(1): 10.0, day(2): 21.0, None: 5.0}


def test_gold_previews_are_the_top_rows(spark, small_root):
    daily_rows = retail_plans.daily_sales_plan(spark, small_root).collect()
    top = retail_plans.top_days_plan(spark, small_root).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in daily_rows[:10]]
