"""Query plans over the landed clickstream feeds in a folder.

Every plan first reduces each feed to its current rows (latest landing per
day, exact repeats once) and works from there.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clickstream import activity, documents, funnel, gate, propensity
from ..clickstream.feeds import current_feeds, current_rows, landing_lag, landing_summary, requested_days
from ..session import scratch_path
from ..sources.feed_files import read_daily, write_daily
from ..sources.tables import read_feeds


class CurrentFeeds(Mapping):
    """Current rows of each feed, prepared when a plan first asks for them."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw, self.ready = raw, {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self.ready:
            self.ready[feed] = current_feeds({feed: self.raw[feed]})[feed]
        return self.ready[feed]

    def __iter__(self) -> Iterator[str]:
        return iter(self.raw)

    def __len__(self) -> int:
        return len(self.raw)


def load_current_feeds(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], CurrentFeeds]:
    """The landed feed tables in ``root`` and their current rows."""
    raw = read_feeds(spark, root)
    return raw, CurrentFeeds(raw)


def land_feed_days_plan(spark: SparkSession, root: str) -> DataFrame:
    return landing_summary(read_feeds(spark, root))


def checkout_total_plan(spark: SparkSession, root: str) -> DataFrame:
    raw, cur = load_current_feeds(spark, root)
    return gate.checkout_total(cur["checkout"], requested_days(raw))


def checkout_gate_plan(spark: SparkSession, root: str) -> DataFrame:
    return gate.checkout_gate(checkout_total_plan(spark, root))


def daily_status_plan(spark: SparkSession, root: str) -> DataFrame:
    return gate.daily_status(checkout_gate_plan(spark, root))


def merge_feeds_plan(spark: SparkSession, root: str) -> DataFrame:
    """Write one document per day and return the documents as stored."""
    raw, cur = load_current_feeds(spark, root)
    docs = documents.merge_feeds(cur, requested_days(raw))
    path = scratch_path(spark, "documents")
    write_daily(docs, path)
    return read_daily(spark, path, docs.schema).select(*docs.columns)


def feed_window_plan(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 7, 10),
                     end: dt.date = dt.date(2026, 7, 12), limit: int | None = 50) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.feed_window(cur["login"], start, end, limit)


def link_funnel_plan(spark: SparkSession, root: str) -> DataFrame:
    raw = read_feeds(spark, root)
    # Views and checkouts are only matched against, so their exact repeats
    # need not be removed; logins are the output rows and are deduplicated.
    return funnel.link_funnel(current_rows(raw["login"]),
                              current_rows(raw["product"], distinct=False),
                              current_rows(raw["checkout"], distinct=False))


def funnel_conversion_daily_plan(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_conversion_daily(link_funnel_plan(spark, root))


def referrer_revenue_plan(spark: SparkSession, root: str) -> DataFrame:
    return funnel.referrer_revenue(link_funnel_plan(spark, root))


def new_user_conversion_plan(spark: SparkSession, root: str) -> DataFrame:
    return funnel.new_user_conversion(link_funnel_plan(spark, root))


def abandoned_carts_daily_plan(spark: SparkSession, root: str) -> DataFrame:
    raw = read_feeds(spark, root)
    return funnel.abandoned_carts_daily(current_rows(raw["product"]),
                                        current_rows(raw["checkout"], distinct=False))


def device_browser_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.device_browser_mix(cur["login"])


def user_activity_summary_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.user_activity_summary(cur["login"], cur["product"], cur["checkout"])


def product_view_engagement_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.product_view_engagement(cur["product"])


def hourly_login_profile_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.hourly_login_profile(cur["login"])


def user_sessions_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.user_sessions(cur["login"], cur["product"], cur["checkout"])


def coviewed_product_pairs_plan(spark: SparkSession, root: str) -> DataFrame:
    _, cur = load_current_feeds(spark, root)
    return activity.coviewed_product_pairs(cur["product"])


def feed_day_counts_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per requested day, the gate and the sizes of the day's document."""
    raw, cur = load_current_feeds(spark, root)
    days = requested_days(raw)
    routed = gate.checkout_gate(gate.checkout_total(cur["checkout"], days))
    counts = documents.document_counts(cur, days)
    merged = routed.join(counts, on="ds", how="left")
    keep = F.col("route") == F.lit(gate.MERGE)
    return merged.select(
        "ds", F.col("total").alias("checkout_total"), "route",
        *[F.when(keep, F.col(f"{f}_count")).cast("bigint").alias(f"{f}_count")
          for f in ("login", "product", "checkout")])


def cart_propensity_model_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every current view with its modelled cart probability."""
    _, cur = load_current_feeds(spark, root)
    result = propensity.train_cart_propensity(cur["product"])
    return result.scored.withColumn("held_out_auc", F.lit(result.held_out_auc))


def feed_landing_lag_plan(spark: SparkSession, root: str) -> DataFrame:
    return landing_lag(read_feeds(spark, root))


def active_users_rolling_plan(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows don't matter to distinct users, so they are not collapsed first."""
    return activity.active_users_rolling(current_rows(read_feeds(spark, root)["login"], distinct=False))
