"""Row-count audits, raw-data profiles and the quarantine of rejected rows.

Counts are built as DataFrames (one small aggregate per table or stage,
unioned), so a whole audit runs as one Spark job whose scans and shuffles
are shared, instead of one action per number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_unreadable, to_day, to_double
from ..operators.keys import exists_flag
from . import rules
from .silver import JudgedSilver, RetailSilver

TABLE_KEYS = {"customers": "customer_id", "products": "product_id",
              "orders": "order_id", "payments": "payment_id"}


def count_rows(df: DataFrame, **tags: str) -> DataFrame:
    """One row: the given tag columns and ``row_count``."""
    return df.agg(*[F.lit(v).alias(k) for k, v in tags.items()],
                  F.count(F.lit(1)).alias("row_count"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_counts(silver: RetailSilver) -> DataFrame:
    """Rows after cleaning and after each key check, per table."""
    stages = [
        ("customers", "raw", silver.customers_raw),
        ("customers", "clean", silver.clean_customers()),
        ("products", "raw", silver.products_raw),
        ("products", "clean", silver.clean_products()),
        ("orders", "raw", silver.orders_raw),
        ("orders", "clean", silver.clean_orders()),
        ("orders", "known_customer", silver.orders_with_known_customer()),
        ("orders", "known_product", silver.orders_with_product()),
        ("payments", "raw", silver.payments_raw),
        ("payments", "clean", silver.clean_payments()),
        ("payments", "known_order", silver.payments_with_known_order()),
    ]
    return union_all([count_rows(df, table_name=t, stage=s) for t, s, df in stages])


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL cells and distinct non-NULL values of every column.

    Each table is unpivoted to (column, value-as-text) and counted in one
    aggregation; distinct values are counted per (column, value) with a
    map-side pre-aggregation, so a frequent value costs nothing extra.
    """
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("cell")).select("cell.*")
        stats = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
            F.count_distinct("value").alias("distinct_values"))
        # Every column has a row, also when the table is empty.
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_values")]
        parts.append(names.join(stats, "column_name", "left").select(
            F.lit(table_name).alias("table_name"), "column_name", *numbers))
    return union_all(parts)


# Raw text columns read as numbers or dates by the cleaning rules.
PARSED_COLUMNS = {
    "retail_products": {"price": "number", "cost": "number"},
    "retail_orders": {"order_date": "date", "quantity": "number", "discount": "number",
                      "order_amount": "number"},
    "retail_payments": {"payment_date": "date", "amount": "number"},
}


def unparseable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: non-NULL cells, unreadable cells, negative numbers."""
    parts = []
    for table_name, columns in PARSED_COLUMNS.items():
        df = tables[table_name]
        aggs = []
        for c, kind in columns.items():
            parsed = to_day(c) if kind == "date" else to_double(c)
            negative = F.lit(False) if kind == "date" else parsed < F.lit(0)
            aggs.append(F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.col(c)).alias("non_null"),
                F.count(F.when(is_unreadable(c, parsed), 1)).alias("unparseable"),
                F.count(F.when(negative, 1)).alias("negative")))
        row = df.agg(F.array(*aggs).alias("cols"))
        parts.append(row.select(F.inline("cols")).select(
            F.lit(table_name).alias("table_name"), "column_name", "non_null",
            "unparseable", "negative"))
    return union_all(parts)


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: distinct keys, repeated keys, surplus rows, conflicting keys.

    Rows are first collapsed to distinct whole rows with their copy counts
    (a map-side pre-aggregated shuffle), then grouped by key; neither step
    gathers a key's rows in one place before reducing them.
    """
    parts = []
    for table_name, key in TABLE_KEYS.items():
        df = tables[table_name].filter(F.col(key).isNotNull())
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = copies.groupBy(key).agg(F.sum("__copies").alias("n"),
                                          F.count(F.lit(1)).alias("variants"))
        parts.append(per_key.agg(
            F.lit(table_name).alias("table_name"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
            F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_keys")))
    return union_all(parts)


def quarantined_rows(silver: RetailSilver) -> dict[str, DataFrame]:
    """Raw rows that do not reach silver, per table, with the first reason.

    Reasons in order: null_key, duplicate_key, invalid_value, then the key
    checks: unknown_customer and unknown_product for orders, unknown_order
    for payments.  Rows keep their raw values.

    Each table is ranked once.  The rows that passed the key checks are then
    looked up by the key the ranking has dealt them by, so that only their
    ids move, and only rejected rows are looked at further.  A build that has
    judged its tables already hands out the rejected rows itself.
    """
    raw = {"customers": silver.customers_raw, "products": silver.products_raw,
           "orders": silver.orders_raw, "payments": silver.payments_raw}
    if isinstance(silver, JudgedSilver):
        return {name: _with_null_keys(silver.rejected(name), df, name) for name, df in raw.items()}
    out = {name: rules.judged_by_rule(df, rules.RULES[name]) for name, df in raw.items()}

    def rejected(name: str, key: str, valid: DataFrame) -> DataFrame:
        known = valid.select(key, F.lit(True).alias("__valid"))
        return (out[name].join(known, key, "left")
                         .filter(F.col("reason").isNotNull() | F.col("__valid").isNull())
                         .select(*out[name].columns))

    orders = exists_flag(rejected("orders", "order_id", silver.orders_with_product()),
                         silver.customer_keys(), "customer_id", "__customer")
    unknown = F.when(F.col("__customer"), "unknown_product").otherwise("unknown_customer")
    out["orders"] = orders.withColumn("reason", F.coalesce("reason", unknown)).drop("__customer")
    payments = rejected("payments", "payment_id", silver.payments_with_known_order())
    out["payments"] = payments.withColumn("reason", F.coalesce("reason", F.lit("unknown_order")))
    return {name: _with_null_keys(df.filter(F.col("reason").isNotNull()), raw[name], name) for name, df in out.items()}


def _with_null_keys(rejected: DataFrame, raw: DataFrame, name: str) -> DataFrame:
    return rejected.unionByName(raw.filter(~rules.RULES[name].keys_present()).withColumn("reason", F.lit("null_key")))


def quarantine_counts(quarantine: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "reason", "row_count")
             for name, df in quarantine.items()]
    return union_all(parts)
