"""Per-user, per-product and per-device activity reports over current feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import value_or_zero
from ..operators.asof import epoch_micros
from ..operators.sessions import sessionize
from ..session import stored

DEFAULT_ROW_LIMIT = 50
COVIEW_SECONDS = 600
SESSION_GAP_SECONDS = 30 * 60


def device_browser_mix(logins: DataFrame) -> DataFrame:
    return logins.groupBy("ds", "device", "browser").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("user_id").alias("users"),
        F.avg("session_duration").alias("avg_session_duration"))


def product_view_engagement(views: DataFrame) -> DataFrame:
    def share(flag: str):
        return F.avg(F.when(F.col(flag).isNotNull(), F.col(flag).cast("double")))
    return views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.avg("time_on_page").alias("avg_time_on_page"),
        F.avg("scroll_depth_percent").alias("avg_scroll_depth"),
        share("added_to_cart").alias("cart_rate"),
        share("added_to_wishlist").alias("wishlist_rate"))


def hourly_login_profile(logins: DataFrame) -> DataFrame:
    """Logins per (geo_location, hour of day) and their share of the geo."""
    counts = logins.groupBy("geo_location", F.hour("login_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("logins"))
    # At most 24 rows per geo_location, so this window is small.
    per_geo = Window.partitionBy("geo_location")
    return counts.withColumn("share", F.col("logins") / F.sum("logins").over(per_geo))


def user_activity_summary(logins: DataFrame, views: DataFrame,
                          checkouts: DataFrame) -> DataFrame:
    """One row per user across the three feeds, in a single aggregation.

    The feeds are narrowed to a common shape and unioned, so one group-by
    with map-side partial aggregation covers them; a user holding a large
    share of rows is summed per task before the shuffle.
    """
    zero = F.lit(0).cast("bigint")
    no_time = F.lit(None).cast("timestamp_ntz")
    no_value = F.lit(0.0)
    parts = [
        logins.select("user_id", F.lit(1).cast("bigint").alias("l"), zero.alias("v"),
                      zero.alias("c"), zero.alias("k"), no_value.alias("val"),
                      F.col("login_time").cast("timestamp_ntz").alias("lt"), no_time.alias("ct")),
        views.select("user_id", zero.alias("l"), F.lit(1).cast("bigint").alias("v"),
                     (F.col("added_to_cart") == F.lit(True)).cast("bigint").alias("c"),
                     zero.alias("k"), no_value.alias("val"), no_time.alias("lt"),
                     no_time.alias("ct")),
        checkouts.select("user_id", zero.alias("l"), zero.alias("v"), zero.alias("c"),
                         F.lit(1).cast("bigint").alias("k"),
                         value_or_zero("total_value").cast("double").alias("val"),
                         no_time.alias("lt"),
                         F.col("checkout_time").cast("timestamp_ntz").alias("ct")),
    ]
    events = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return events.groupBy("user_id").agg(
        F.sum("l").alias("logins"), F.sum("v").alias("views"),
        F.sum(F.coalesce(F.col("c"), F.lit(0))).alias("carted"),
        F.sum("k").alias("checkouts"), F.sum("val").alias("checkout_value"),
        F.min("lt").alias("first_login"), F.max("ct").alias("last_checkout"))


def feed_window(logins: DataFrame, start: dt.date | None = None,
                end: dt.date | None = None, limit: int | None = DEFAULT_ROW_LIMIT,
                today: dt.date | None = None) -> DataFrame:
    """Logins on whole days from ``start`` to ``end``, the earliest ``limit``.

    A missing date means today; a limit of 0 or None means the default of
    50.  An end before the start is rejected.  The bound is on login time,
    pushed to the scan as a range on ``login_time``.
    """
    today = today or dt.date.today()
    start = start or today
    end = end or today
    if end < start:
        raise ValueError(f"end date {end} is before start date {start}")
    n = limit or DEFAULT_ROW_LIMIT
    # Wall-clock bounds as TIMESTAMP_NTZ text, so no time zone shifts them.
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    t = F.col("login_time")
    kept = logins.filter((t >= lo) & (t < hi))
    order = [t.asc(), F.col("user_id").asc_nulls_last(), F.col("device").asc_nulls_last(),
             F.col("browser").asc_nulls_last(), F.col("referrer").asc_nulls_last(),
             F.col("geo_location").asc_nulls_last(), F.col("session_duration").asc_nulls_last(),
             F.col("is_new_user").asc_nulls_last(), F.col("ds").asc_nulls_last()]
    return kept.orderBy(*order).limit(n).select(
        "ds", "user_id", "login_time", "device", "browser", "referrer",
        "session_duration", "geo_location", "is_new_user")


def user_sessions(logins: DataFrame, views: DataFrame, checkouts: DataFrame,
                  gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    events = (
        logins.select("user_id", F.col("login_time").cast("timestamp_ntz").alias("t"),
                      one.alias("logins"), none.alias("views"), none.alias("checkouts"),
                      F.lit(0.0).alias("session_value"))
        .unionByName(views.select("user_id", F.col("view_time").cast("timestamp_ntz").alias("t"),
                                  none.alias("logins"), one.alias("views"),
                                  none.alias("checkouts"), F.lit(0.0).alias("session_value")))
        .unionByName(checkouts.select(
            "user_id", F.col("checkout_time").cast("timestamp_ntz").alias("t"),
            none.alias("logins"), none.alias("views"), one.alias("checkouts"),
            value_or_zero("total_value").cast("double").alias("session_value"))))
    measures = {name: F.col(name) for name in ("logins", "views", "checkouts", "session_value")}
    return sessionize(events, "user_id", "t", gap_seconds, measures)


def coviewed_product_pairs(views: DataFrame, within_seconds: int = COVIEW_SECONDS,
                           min_users: int = 2) -> DataFrame:
    """Product pairs viewed by the same users within a time band.

    Views are bucketed by ``within_seconds``; a view only meets views of its
    own bucket and the next, so candidate pairs are limited to the band
    instead of all of a user's views.  Each unordered pair of views is
    counted once: the earlier view (ties by smaller product) is the left one.
    """
    width = within_seconds * 1_000_000
    v = (views.filter(F.col("product_id").isNotNull() & F.col("view_time").isNotNull()
                      & F.col("user_id").isNotNull())
              .select("user_id", "product_id", epoch_micros("view_time").alias("us"))
              .groupBy("user_id", "product_id", "us").agg(F.count("*").alias("n")))
    v = v.withColumn("bucket", F.floor(F.col("us") / F.lit(width)))
    left = v.select("user_id", "bucket", F.col("product_id").alias("pa"), F.col("us").alias("ta"), F.col("n").alias("na"))
    right = v.select("user_id", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)).alias("bucket"),
                     F.col("product_id").alias("pb"), F.col("us").alias("tb"), F.col("n").alias("nb"))
    pairs = left.join(right, on=["user_id", "bucket"], how="inner").filter(
        (F.col("pa") != F.col("pb"))
        & ((F.col("ta") < F.col("tb")) | ((F.col("ta") == F.col("tb")) & (F.col("pa") < F.col("pb"))))
        & (F.col("tb") - F.col("ta") <= F.lit(width)))
    keyed = pairs.select("user_id", F.least("pa", "pb").alias("product_a"),
                         F.greatest("pa", "pb").alias("product_b"),
                         (F.col("na") * F.col("nb")).alias("n"))
    # Pre-aggregate per user and pair, then per pair.
    per_user = keyed.groupBy("product_a", "product_b", "user_id").agg(
        F.sum("n").alias("n"))
    out = per_user.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("co_views"))
    return out.filter(F.col("users") >= F.lit(min_users))


def approx_daily_unique_users(logins: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact logins and a HyperLogLog estimate of distinct users per day.

    With ``lg_k = 14`` the relative standard error is about 0.8%.  Sketches
    from every map task are merged, so a busy day is never gathered whole.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint")
    return logins.groupBy("ds").agg(
        F.count(F.lit(1)).alias("logins"),
        F.coalesce(estimate, F.lit(0).cast("bigint")).alias("users_estimate"))


def top_viewed_products(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all views, with their counts.

    Per-product counts are summed map-side before the shuffle, so the
    aggregation is exact and never gathers a popular product's rows.  The
    total is the sum of the stored counts, so the views are read once.
    """
    counts = stored(views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_estimate")), "product-views")
    total = counts.agg(F.sum("views_estimate")).first()[0] or 0
    return counts.filter(F.col("product_id").isNotNull()).filter(F.col("views_estimate") >= F.lit(share * total))


def active_users_rolling(logins: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Distinct users per day and over the last ``week`` and ``month`` days.

    A user counts from a day of activity until the window has moved past it or
    the next active day takes over.  Each such stretch adds one at its start
    and takes one away after its end; running sums over the days, one row per
    day, then give exact distinct counts without repeating users per window.
    """
    active = logins.select("ds", "user_id").distinct().withColumn("one", F.col("user_id").isNotNull().cast("long"))
    following = F.lead("ds").over(Window.partitionBy("user_id").orderBy("ds"))
    none = F.lit(0).cast("long")

    def change(day, seen, daily, weekly, monthly):
        return F.struct(day.alias("ds"), F.lit(seen).alias("seen"), daily.alias("daily"),
                        weekly.alias("weekly"), monthly.alias("monthly"))

    one = F.col("one")
    changes = active.withColumn("next", following).select(F.inline(F.array(
        change(F.col("ds"), True, one, one, one),
        change(F.least(F.date_add("ds", week), "next"), False, none, -one, none),
        change(F.least(F.date_add("ds", month), "next"), False, none, none, -one))))
    days = changes.groupBy("ds").agg(F.max("seen").alias("seen"), *[F.sum(c).alias(c)
                                                                     for c in ("daily", "weekly", "monthly")])
    so_far = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select("ds", "seen", F.col("daily").alias("daily_users"),
                         F.sum("weekly").over(so_far).alias("weekly_users"),
                         F.sum("monthly").over(so_far).alias("monthly_users"))
    share = F.when(F.col("monthly_users") > 0, F.col("daily_users") / F.col("monthly_users"))
    return totals.filter("seen").drop("seen").withColumn("stickiness", share)
