"""The three clickstream feeds: fields, current rows and requested days.

Feeds are landed per requested day (``ds``).  A day may be landed more than
once; the latest landing replaces earlier ones whole, and exact repeated rows
from retries collapse.  ``current_feeds`` applies that rule to each feed, and
everything downstream (totals, gate, documents, funnel) reads current rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedupe import latest_landing

FEED_NAMES = ("login", "product", "checkout")

# Record fields of each feed, in document order.
LOGIN_FIELDS = ("user_id", "login_time", "device", "browser", "referrer",
                "session_duration", "geo_location", "is_new_user")
PRODUCT_FIELDS = ("user_id", "view_time", "product_id", "time_on_page",
                  "scroll_depth_percent", "clicked_recommendations",
                  "added_to_wishlist", "added_to_cart")
CHECKOUT_FIELDS = ("user_id", "checkout_time", "items_in_cart", "total_value",
                   "payment_method", "coupon_used", "abandoned_cart")

FIELDS = {"login": LOGIN_FIELDS, "product": PRODUCT_FIELDS, "checkout": CHECKOUT_FIELDS}
EVENT_TIME = {"login": "login_time", "product": "view_time", "checkout": "checkout_time"}

# Array names in the merged day document.
DOCUMENT_ARRAYS = {"login": "login_users", "product": "product_users",
                   "checkout": "checkout_users"}


def current_rows(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of the latest landing of each ``ds``, exact repeats once.

    ``distinct=False`` keeps exact repeats, for sides that are only matched
    against (see ``latest_landing``).
    """
    return latest_landing(feed, "ds", "fetched_at", distinct=distinct)


def current_feeds(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: current_rows(df) for name, df in feeds.items()}


def landing_summary(feeds: Mapping[str, DataFrame], current: bool = False) -> DataFrame:
    """One row per (feed, ds): the latest landing time and its current rows.

    ``current`` says the frames already hold only current rows (as landed
    tables do), so the latest-landing selection is skipped.
    """
    parts = []
    for name in FEED_NAMES:
        if name not in feeds:
            continue
        cur = feeds[name] if current else current_rows(feeds[name])
        parts.append(cur.groupBy("ds").agg(
            F.max("fetched_at").alias("fetched_at"),
            F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("feed"), "ds", "fetched_at", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Hours from the end of each day (midnight UTC) to its latest landing, per feed."""
    latest = None
    for name, df in feeds.items():
        part = df.groupBy("ds").agg(F.max("fetched_at").alias("fetched_at")) \
                 .select(F.lit(name).alias("feed"), "ds", "fetched_at")
        latest = part if latest is None else latest.unionByName(part)
    day_end = (F.unix_date("ds").cast("long") + 1) * F.lit(86_400_000_000)
    return latest.withColumn("lag_hours", (F.unix_micros("fetched_at") - day_end) / F.lit(3.6e9))


def requested_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every ``ds`` present in any feed, once.

    Only the ``ds`` column is scanned, and each feed is reduced to its
    distinct days before the union, so this stays tiny at any scale.
    """
    days = None
    for df in feeds.values():
        d = df.select("ds").distinct()
        days = d if days is None else days.unionByName(d)
    return days.distinct()
