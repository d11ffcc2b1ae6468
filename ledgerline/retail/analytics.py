"""Further sales reports over silver orders and payments.

Group-bys run with map-side partial aggregation; ranked reports use
``row_number`` filters that Spark turns into partial window-group limits, so
only a few rows per group and map task reach the shuffle.  Day-level series
(running totals) work on one row per day, which stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.ranks import rank_in_group


PAYMENT_METHODS = ("card", "upi", "netbanking", "cod")


def customer_geo_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    geo = customers.select("customer_id", "country", "state")
    joined = orders.select("order_id", "customer_id", "order_amount").join(
        geo, on="customer_id", how="inner")
    return joined.groupBy("country", "state").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_amount").alias("total_revenue"),
        F.avg("order_amount").alias("average_order_value"))


def monthly_category_rollup(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (month, category), per month and overall.

    A rollup computes all three levels in one aggregation; the grouping id
    tells a subtotal's NULL apart from a real NULL month or category.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    agg = (orders.select(month, "category", "order_amount")
                 .rollup("order_month", "category")
                 .agg(F.grouping_id().alias("gid"),
                      F.count(F.lit(1)).alias("total_orders"),
                      F.sum("order_amount").alias("total_revenue")))
    level = (F.when(F.col("gid") == 0, "month_category")
              .when(F.col("gid") == 1, "month").otherwise("all"))
    out = agg.select(level.alias("level"), "order_month", "category", "total_orders", "total_revenue")
    # A plain total has its row also when there are no orders.
    total = orders.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_amount").alias("total_revenue"))
    total = total.select(F.lit("all").alias("level"), F.lit(None).cast("date").alias("order_month"),
                         F.lit(None).cast("string").alias("category"), "total_orders", "total_revenue")
    return out.filter(F.col("level") != "all").unionByName(total)


def payment_method_pivot(payments: DataFrame) -> DataFrame:
    """Daily amounts with one column per known method and one for the rest."""
    known = F.col("payment_method").isin(*PAYMENT_METHODS)
    cells = [F.coalesce(F.sum(F.when(F.col("payment_method") == m, F.col("amount"))),
                        F.lit(0.0)).alias(m) for m in PAYMENT_METHODS]
    other = F.coalesce(F.sum(F.when(~F.coalesce(known, F.lit(False)), F.col("amount"))),
                       F.lit(0.0)).alias("other")
    return payments.groupBy("payment_date").agg(*cells, other)


def order_payment_outcome(orders: DataFrame, payments: DataFrame) -> DataFrame:
    per_order = payments.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("payment_status") == F.lit("SUCCESS"), F.lit(False))
               .cast("int")).alias("paid"))
    joined = orders.select("order_id", "order_amount").join(per_order, "order_id", "left")
    outcome = (F.when(F.col("paid") == 1, "paid")
                .when(F.col("paid").isNotNull(), "attempted").otherwise("unpaid"))
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue"))


def top_customers_per_country(customer_marts: DataFrame, customers: DataFrame,
                              n: int = 3) -> DataFrame:
    ranked = customer_marts.select("customer_id", "total_spend").join(
        customers.select("customer_id", "country"), "customer_id", "inner")
    window = Window.partitionBy("country").orderBy(F.col("total_spend").desc_nulls_last(),
                                                    F.col("customer_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(window))
                  .filter(F.col("rank") <= n)
                  .select("country", F.col("rank").cast("int").alias("rank"),
                          "customer_id", "total_spend"))


def product_rank_in_category(performance: DataFrame) -> DataFrame:
    """Rank and revenue share of every ordered product within its category.

    A category with most of the products is ranked in many tasks.
    """
    base = performance.select("category", "product_id", "total_revenue")
    ranked = rank_in_group(base, "category", [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()],
                           "rank_in_category", total_of="total_revenue", total="total")
    return ranked.select(
        "category", "product_id", "total_revenue", F.col("rank_in_category").cast("int").alias("rank_in_category"),
        F.when(F.col("total") != 0, F.col("total_revenue") / F.col("total")).alias("category_share"))


def running_daily_revenue(daily: DataFrame) -> DataFrame:
    """Running and trailing seven-day revenue over the dated days.

    Works on the daily mart (one row per day), so the single ordered window
    covers a few thousand rows at most.
    """
    days = daily.filter(F.col("order_day").isNotNull()).select("order_day", "total_revenue")
    day_no = F.datediff(F.col("order_day"), F.lit("1970-01-01").cast("date"))
    days = days.withColumn("__day_no", day_no)
    running = Window.orderBy("__day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("__day_no").rangeBetween(-6, 0)
    return days.select("order_day", "total_revenue",
                       F.sum("total_revenue").over(running).alias("cumulative_revenue"),
                       F.sum("total_revenue").over(trailing).alias("trailing_7d_revenue"))


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    per_customer = (orders.filter(F.col("order_date").isNotNull())
                          .groupBy("customer_id")
                          .agg(F.count_distinct("order_date").alias("order_days"),
                               F.min("order_date").alias("first_order_day"),
                               F.max("order_date").alias("last_order_day")))
    span = F.datediff("last_order_day", "first_order_day")
    return (per_customer.filter(F.col("order_days") >= 2)
                        .withColumn("avg_gap_days", span / (F.col("order_days") - 1)))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("order_month"))
    active = dated.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between("order_month", "cohort_month").cast("int")
    activity = (active.join(cohorts, "customer_id", "inner")
                      .groupBy("cohort_month", months.alias("months_since"))
                      .agg(F.count(F.lit(1)).alias("active_customers")))
    return (activity.join(sizes, "cohort_month", "inner")
                    .select("cohort_month", "months_since", "active_customers", "cohort_size",
                            (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def payment_delay_profile(payments: DataFrame, orders: DataFrame) -> DataFrame:
    joined = payments.select("order_id", "payment_date", "amount").join(
        orders.select("order_id", "order_date"), "order_id", "inner")
    delay = F.datediff("payment_date", "order_date").cast("int")
    return joined.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Group customers that are probably one person.

    Customers are linked by an equal non-NULL email, or by an equal
    lower-cased name together with an equal city (both non-NULL); clusters
    are the connected components of those links.
    """
    name_city = F.when(F.col("customer_name").isNotNull() & F.col("city").isNotNull(),
                       F.concat_ws("\u0001", F.lower("customer_name"), F.col("city")))
    links = {"email": F.col("email"), "name_city": name_city}
    comps = connected_components(customers, "customer_id", links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
                 .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per ordering customer: revenue to date and orders per active month.

    Orders are first summed per customer and month, so the distinct months
    need no shuffle of their own.
    """
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    dated = F.sum(F.when(F.col("month").isNotNull(), F.col("orders")))
    return (monthly.groupBy("customer_id")
                   .agg(F.sum("orders").alias("total_orders"), F.sum("revenue").alias("revenue_to_date"),
                        F.count("month").alias("active_months"), dated.alias("dated"))
                   .select("customer_id", "total_orders", "revenue_to_date", "active_months",
                           (F.col("dated") / F.col("active_months")).alias("orders_per_active_month")))


PRICE_BANDS = (0, 10, 25, 50, 100, 250)


def category_price_bands(orders: DataFrame, products: DataFrame, edges: tuple[int, ...] = PRICE_BANDS) -> DataFrame:
    """Orders and revenue per category and band of the product's list price.

    Orders are summed per product before they meet the prices.  Infinity and
    NaN sort above every edge and fall into the last band.
    """
    sold = orders.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount"))
    band = F.coalesce(*[F.when(F.col("price") >= e, F.lit(e)) for e in sorted(edges, reverse=True)])
    return (sold.join(products.select("product_id", "price"), "product_id")
                .groupBy("category", band.cast("int").alias("price_from"))
                .agg(F.sum("orders").alias("total_orders"), F.sum("amount").alias("total_revenue")))


def order_payment_balance(orders: DataFrame, payments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """What each order cost against what was successfully paid for it."""
    paid = (payments.filter(F.col("payment_status") == "SUCCESS")
                    .groupBy("order_id").agg(F.sum("amount").alias("paid_amount")))
    rows = orders.select("order_id", "order_amount").join(paid, "order_id", "left").select(
        "order_id", "order_amount", F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"))
    open_amount = F.col("order_amount") - F.col("paid_amount")
    balance = F.when(F.abs(open_amount) < tolerance, F.lit(0.0)).otherwise(open_amount)
    state = (F.when(F.isnan("balance"), "unclear").when(F.col("balance") == 0, "settled")
              .when(F.col("balance") > 0, "open").otherwise("overpaid"))
    return rows.withColumn("balance", balance).withColumn("state", state)


def product_gross_profit(performance: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue less purchase cost of every ordered product, from its sales totals."""
    cost = F.col("total_quantity") * F.col("cost")
    return (performance.join(products.select("product_id", "cost"), "product_id")
                       .select("product_id", "product_name", "category", "total_revenue", cost.alias("total_cost"),
                               (F.col("total_revenue") - cost).alias("gross_profit")))
