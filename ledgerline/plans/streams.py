"""Streaming query plans: each streams the feed tables in a folder until
caught up (an available-now trigger) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clickstream.feeds import FEED_NAMES
from ..session import scratch_path
from ..sources.tables import FEED_TABLES, read_table, table_path
from ..streaming import feeds as streams
from .clickstream import load_current_feeds


def _sources(spark: SparkSession, root: str):
    paths = {f: table_path(root, FEED_TABLES[f]) for f in FEED_NAMES}
    schemas = {f: read_table(spark, root, FEED_TABLES[f]).schema for f in FEED_NAMES}
    return paths, schemas


def stream_feed_landing_plan(spark: SparkSession, root: str) -> DataFrame:
    paths, schemas = _sources(spark, root)
    out = scratch_path(spark, "stream-landing")
    tables = streams.land_feed_streams(spark, paths, out, schemas)
    return streams.landed_summary(spark, tables, schemas)


def stream_checkout_totals_plan(spark: SparkSession, root: str) -> DataFrame:
    paths, schemas = _sources(spark, root)
    table = streams.checkout_totals_stream(spark, paths["checkout"], schemas["checkout"],
                                           scratch_path(spark, "stream-totals"))
    return streams.read_result(spark, table).select("ds", "checkouts", "total")


def stream_checkout_gate_plan(spark: SparkSession, root: str) -> DataFrame:
    paths, schemas = _sources(spark, root)
    table = streams.checkout_gate_stream(spark, paths, schemas, scratch_path(spark, "stream-gate"))
    return streams.read_result(spark, table).select("ds", "total", "route")


def stream_hourly_logins_plan(spark: SparkSession, root: str) -> DataFrame:
    paths, schemas = _sources(spark, root)
    table = streams.hourly_logins_stream(spark, paths["login"], schemas["login"],
                                         scratch_path(spark, "stream-hourly"))
    return (streams.read_result(spark, table, marker_col="window_start")
                   .select("window_start", "window_end", "device", "logins", "users"))


def stream_view_checkout_join_plan(spark: SparkSession, root: str) -> DataFrame:
    paths, schemas = _sources(spark, root)
    table = streams.view_checkout_stream(spark, paths, schemas,
                                         scratch_path(spark, "stream-join"))
    return (streams.read_result(spark, table, marker_col="user_id")
                   .select("ds", "user_id", "view_time", "product_id", "checkout_time",
                           "items_in_cart", "total_value"))


def view_checkout_pairs_plan(spark: SparkSession, root: str) -> DataFrame:
    """The same pairs computed as one batch plan over the current feeds."""
    _, cur = load_current_feeds(spark, root)
    return streams.view_checkout_pairs(cur["product"], cur["checkout"]).filter(
        F.col("user_id").isNotNull())
