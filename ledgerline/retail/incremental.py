"""Keeping bronze, silver and gold current as raw rows arrive in batches.

A batch is kept in bronze under its name.  The keys it can affect are then
followed through deduplication and joins, and only their rows are computed
again, from all raw rows with these keys: a late copy can replace the chosen
one, and a late customer or product can admit orders that were dropped
before.  Stored rows that come out the same stay as they are, stamps
included, and only the parts of a table with other rows are written.

A batch that was stopped can be taken in again.  The groups whose marts have
to follow are noted before silver changes and crossed out after gold has,
so they are not forgotten in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.changes import row_changes
from ..operators.keys import attach_first_child, attach_lookup, keep_known, require_keys
from ..session import stored
from ..sources.layers import LayerStore
from . import marts, rules
from .refresh import RETAIL_INPUTS, month_of
from .silver import ORDER_PRODUCT_FIELDS, PAYMENT_FIELDS, run_timestamp, stamp

STAMPS = ("_ingestion_timestamp", "silver_processed_at")
KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "payments": "payment_id"}
#: Grouping columns of the marts; the overall figures are one group.
GROUPS = {"daily_sales": {"order_day": "order_date"},
          "product_performance": {c: c for c in ("product_id", "product_name", "category")},
          "customer_analytics": {"customer_id": "customer_id"},
          "category_sales": {"category": "category"},
          "payment_analytics": {c: c for c in ("payment_method", "payment_status")},
          "overall_kpi": {}}
ORDER_GROUPS = ["order_date", "product_id", "product_name", "category", "customer_id"]
PAYMENT_GROUPS = ["payment_method", "payment_status"]


def part_of(name: str) -> Column:
    """The part of a silver table that a row lies in: its month where rows have a date, else a share of the keys."""
    dates = {"orders": "order_date", "payments": "payment_date"}
    return month_of(dates[name]) if name in dates else F.pmod(F.xxhash64(KEYS[name]), F.lit(32)).cast("string")


def _ids(name: str, *frames: DataFrame) -> DataFrame:
    """The distinct keys of table ``name`` in any of the frames."""
    key = KEYS[name]
    return reduce(DataFrame.union, [require_keys(df.select(key), [key]) for df in frames]).distinct()


def _current(store: LayerStore, name: str, like: DataFrame) -> DataFrame:
    return store.read("silver", name) if store.exists("silver", name) else like.limit(0)


def _merge(store: LayerStore, name: str, ids: DataFrame, fresh: DataFrame) -> None:
    """Bring the silver rows with keys ``ids`` to ``fresh``; rows that are the same stay."""
    key, now = KEYS[name], _current(store, name, fresh)
    changed = stored(row_changes(now.join(ids, key, "left_semi").select(*fresh.columns), fresh, [key], ignore=STAMPS)
                     .select(key), f"changed-{name}")
    new = fresh.join(changed, key, "left_semi").select(*fresh.columns)
    part = part_of(name).alias("part")
    parts = [r.part for r in now.join(changed, key, "left_semi").select(part).union(new.select(part)).distinct().collect()]
    if parts or not store.exists("silver", name):
        rest = now.filter(part_of(name).isin(parts)).join(changed, key, "left_anti").select(*fresh.columns)
        store.write_parts(rest.union(new).withColumn("part", part), "silver", name, "part", parts)


def _affected_orders(store: LayerStore, raw: Mapping[str, DataFrame], batch: Mapping[str, DataFrame],
                     products: DataFrame) -> DataFrame:
    """Ids of orders whose silver row can differ now that ``batch`` is in bronze."""
    found = [batch["orders"], raw["payments"].join(_ids("payments", batch["payments"]), "payment_id", "left_semi")]
    waiting = raw["orders"]
    if store.exists("silver", "orders"):
        now = store.read("silver", "orders")
        waiting = waiting.join(now.select("order_id"), "order_id", "left_anti")
        # orders that carry an outdated name or category, or a product that is none any more
        listed = products.select("product_id", F.struct(*ORDER_PRODUCT_FIELDS).alias("listed"))
        carried = now.join(_ids("products", batch["products"]), "product_id", "left_semi").join(listed, "product_id", "left")
        found.append(carried.filter(~F.col("listed").eqNullSafe(F.struct(*ORDER_PRODUCT_FIELDS))))
    for name in ("customers", "products"):  # orders that a late customer or product admits
        found.append(waiting.join(_ids(name, batch[name]), KEYS[name], "left_semi"))
    return _ids("orders", *found)


def _noted(store: LayerStore, name: str, columns: Sequence[str], *frames: DataFrame) -> None:
    """Add groups to those whose marts have to follow."""
    if store.exists("pending", name):
        frames = (*frames, store.read("pending", name))
    store.write(reduce(DataFrame.union, [df.select(*columns) for df in frames]).distinct(), "pending", name)


def take_in(store: LayerStore, batch: Mapping[str, DataFrame], name: str, run_at: dt.datetime | None = None) -> None:
    """Take in a batch of the four raw tables and bring silver and gold up to date.

    Afterwards they stand for all rows received so far, whatever their order
    and cut into batches.  A batch taken in again under its ``name`` replaces
    its rows; under another name its rows are copies, which change nothing.
    """
    run_at = run_at or run_timestamp()
    for table in RETAIL_INPUTS:
        rows = stamp(batch[table], "_ingestion_timestamp", run_at).withColumn("batch", F.lit(name))
        store.write_parts(rows, "bronze", table, "batch", [name])
    raw = {table: store.read("bronze", table) for table in RETAIL_INPUTS}

    for table, rule in (("customers", rules.CUSTOMERS), ("products", rules.PRODUCTS)):
        ids = _ids(table, batch[table])
        fresh = rules.apply_rule(raw[table].join(ids, KEYS[table], "left_semi").select(*raw[table].columns), rule)
        _merge(store, table, ids, stored(stamp(fresh, "silver_processed_at", run_at), f"fresh-{table}"))
    customers, products = store.read("silver", "customers"), store.read("silver", "products")

    order_ids = stored(_affected_orders(store, raw, batch, products), "affected-orders")
    valid = rules.apply_rule(raw["orders"].join(order_ids, "order_id", "left_semi").select(*raw["orders"].columns), rules.ORDERS)
    valid = stored(attach_lookup(keep_known(valid, customers, "customer_id"), products, "product_id", ORDER_PRODUCT_FIELDS),
                   "valid-orders")
    payment_ids = stored(_ids("payments", batch["payments"], raw["payments"].join(order_ids, "order_id", "left_semi")),
                         "affected-payments")
    payments = rules.apply_rule(raw["payments"].join(payment_ids, "payment_id", "left_semi").select(*raw["payments"].columns),
                                rules.PAYMENTS)
    orders = stamp(attach_first_child(valid, payments, "order_id", "payment_id", PAYMENT_FIELDS)
                   .withColumn("revenue", F.col("order_amount")), "silver_processed_at", run_at)
    orders = stored(orders, "fresh-orders")
    now = _current(store, "orders", orders)
    known = now.join(order_ids, "order_id", "left_anti").select("order_id").union(orders.select("order_id"))
    payments = stored(stamp(keep_known(payments, known, "order_id"), "silver_processed_at", run_at), "fresh-payments")

    _noted(store, "orders", ORDER_GROUPS, now.join(order_ids, "order_id", "left_semi"), orders)
    _noted(store, "payments", PAYMENT_GROUPS,
           _current(store, "payments", payments).join(payment_ids, "payment_id", "left_semi"), payments)
    _merge(store, "orders", order_ids, orders)
    _merge(store, "payments", payment_ids, payments)
    refresh_marts(store)


def refresh_marts(store: LayerStore) -> None:
    """Compute the noted groups of every mart again from silver, then cross them out."""
    silver = {name: store.read("silver", name) for name in ("orders", "payments")}
    pending = {name: store.read("pending", name) for name in silver}
    for mart, columns in GROUPS.items():
        source = "payments" if mart == "payment_analytics" else "orders"
        touched = pending[source].select(*[F.col(c).alias(f"_{m}") for m, c in columns.items()]).distinct()
        same = lambda df, names: reduce(Column.__and__, [df[c].eqNullSafe(touched[f"_{m}"]) for m, c in names.items()])
        rows, build = silver[source], getattr(marts, mart)
        if not columns:
            store.write(build(rows), "gold", mart)
            continue
        fresh = build(rows.join(touched, same(rows, columns), "left_semi"))
        if store.exists("gold", mart):
            before = store.read("gold", mart)
            fresh = before.join(touched, same(before, {m: m for m in columns}), "left_anti").union(fresh.select(*before.columns))
        store.write(fresh, "gold", mart)
    for name, groups in pending.items():
        store.write(groups.limit(0), "pending", name)
