"""Linking logins to views and checkouts, and the funnel reports built on it.

A login links to the same user's earliest product view between one and ten
minutes after it; a carted view links to the user's earliest checkout
between five and fifteen minutes after the view.  Both links are forward
as-of matches (``next_within``), which sort events per user and time bucket
instead of enumerating candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import value_or_zero
from ..operators.asof import TieBreak, next_within
from .feeds import LOGIN_FIELDS

VIEW_AFTER_LOGIN = (60, 600)        # seconds: 1 to 10 minutes
CHECKOUT_AFTER_VIEW = (300, 900)    # seconds: 5 to 15 minutes

FUNNEL_COLUMNS = ("ds", *LOGIN_FIELDS, "view_time", "product_id", "added_to_cart",
                  "checkout_time", "total_value")


def link_funnel(logins: DataFrame, views: DataFrame, checkouts: DataFrame) -> DataFrame:
    """One row per login with its linked view and, if carted, checkout."""
    login_rows = logins.select("ds", *LOGIN_FIELDS)
    with_view = next_within(
        login_rows, views, "user_id", "login_time", "view_time", *VIEW_AFTER_LOGIN,
        take=["view_time", "product_id", "added_to_cart"],
        tie_breaks=[TieBreak("product_id", ascending=True, nulls_last=True),
                    TieBreak("added_to_cart", ascending=False, nulls_last=True)])
    # Only carted views look for a checkout: others get no search time.
    searchable = with_view.withColumn(
        "__search_from", F.when(F.col("added_to_cart") == F.lit(True), F.col("view_time")))
    with_checkout = next_within(
        searchable, checkouts, "user_id", "__search_from", "checkout_time",
        *CHECKOUT_AFTER_VIEW, take=["checkout_time", "total_value"],
        tie_breaks=[TieBreak("total_value", ascending=True, nulls_last=True)])
    return with_checkout.select(*FUNNEL_COLUMNS)


def abandoned_carts_daily(views: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per view day: carted views, those without a checkout in time, and the rate."""
    carted = views.select("ds", "user_id", "view_time",
                          (F.col("added_to_cart") == F.lit(True)).alias("carted"))
    matched = next_within(carted.filter(F.col("carted")), checkouts, "user_id",
                          "view_time", "checkout_time", *CHECKOUT_AFTER_VIEW,
                          take=["checkout_time"], prefix="next_")
    per_day_carted = matched.groupBy("ds").agg(
        F.count(F.lit(1)).alias("carted_views"),
        F.count(F.when(F.col("next_checkout_time").isNull(), 1)).alias("abandoned_views"))
    all_days = views.select("ds").distinct()
    out = all_days.join(per_day_carted, on="ds", how="left")
    carted_views = F.coalesce(F.col("carted_views"), F.lit(0)).cast("bigint")
    abandoned = F.coalesce(F.col("abandoned_views"), F.lit(0)).cast("bigint")
    return out.select(
        "ds", carted_views.alias("carted_views"), abandoned.alias("abandoned_views"),
        F.when(carted_views > 0, abandoned / carted_views).alias("abandon_rate"))


def funnel_conversion_daily(funnel: DataFrame) -> DataFrame:
    has_view = F.col("view_time").isNotNull()
    has_checkout = F.col("checkout_time").isNotNull()
    out = funnel.groupBy("ds").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(has_view, 1)).alias("with_view"),
        F.count(F.when(has_view & (F.col("added_to_cart") == F.lit(True)), 1)).alias("with_cart"),
        F.count(F.when(has_checkout, 1)).alias("with_checkout"),
        F.sum(F.when(has_checkout, value_or_zero("total_value")).otherwise(F.lit(0.0)))
         .cast("double").alias("checkout_value"))
    return out.withColumn("conversion_rate", F.col("with_checkout") / F.col("logins"))


def referrer_revenue(funnel: DataFrame) -> DataFrame:
    has_checkout = F.col("checkout_time").isNotNull()
    out = funnel.groupBy("referrer").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(has_checkout, 1)).alias("checkouts"),
        F.sum(F.when(has_checkout, value_or_zero("total_value")).otherwise(F.lit(0.0)))
         .cast("double").alias("checkout_value"))
    return out.withColumn("value_per_login", F.col("checkout_value") / F.col("logins"))


def new_user_conversion(funnel: DataFrame) -> DataFrame:
    has_checkout = F.col("checkout_time").isNotNull()
    out = funnel.groupBy("ds", "is_new_user").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(has_checkout, 1)).alias("with_checkout"),
        F.sum(F.when(has_checkout, value_or_zero("total_value")).otherwise(F.lit(0.0)))
         .cast("double").alias("checkout_value"))
    return out.select("ds", "is_new_user", "logins", "with_checkout",
                      (F.col("with_checkout") / F.col("logins")).alias("conversion_rate"),
                      "checkout_value")
