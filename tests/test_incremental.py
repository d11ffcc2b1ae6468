"""Batches of raw retail rows against full rebuilds, and changes between table versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.changes import row_changes
from ledgerline.retail import incremental, marts
from ledgerline.retail.incremental import STAMPS, take_in
from ledgerline.retail.silver import RetailSilver
from ledgerline.session import scratch_path
from ledgerline.sources.layers import LayerStore
from ledgerline.sources.tables import read_retail
from tests.compare import rows_equal


def assert_same(got, expected, name):
    columns = [c for c in expected.columns if c not in STAMPS]
    assert [c for c in got.columns if c not in STAMPS] == columns, name
    problems = rows_equal(got.select(*columns).collect(), expected.select(*columns).collect(), columns)
    assert not problems, (name, problems)


def assert_current(store, raw):
    silver = RetailSilver(*(raw[n] for n in ("customers", "products", "orders", "payments")))
    tables = silver.silver_tables()
    for name, expected in tables.items():
        assert_same(store.read("silver", name), expected, name)
    for name, expected in marts.gold_marts(tables["orders"], tables["payments"]).items():
        assert_same(store.read("gold", name), expected, name)


def cut(raw, seed, n=3):
    """Deal rows to batches by all their values, so that copies of a key and related rows are parted."""
    batch = lambda df: F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(n))
    return [{name: df.filter(batch(df) == i) for name, df in raw.items()} for i in range(n)]


@pytest.mark.parametrize("tables, order", [("sf0.001", (0, 1, 2)), ("odd", (2, 0, 1))])
def test_batches_equal_a_full_rebuild(spark, data_dir, tables, order):
    raw = read_retail(spark, f"{data_dir}/{tables}")
    batches = cut(raw, seed=7)
    store = LayerStore(spark, scratch_path(spark, "incremental"))
    for i in order:
        take_in(store, batches[i], f"b{i}")
    assert_current(store, raw)
    # once more, under its name and as copies: no silver row is written again
    versions = [store.superseded("silver", name) for name in batches[0]]
    take_in(store, batches[1], "b1")
    take_in(store, batches[0], "b0-again")
    assert versions == [store.superseded("silver", name) for name in batches[0]]
    assert_current(store, raw)


def test_a_stopped_batch_can_be_repeated_and_other_rows_stay(spark, monkeypatch):
    def batch(customers=(), products=(), orders=(), payments=()):
        return {"customers": spark.createDataFrame(list(customers), "customer_id long, customer_name string, email string, city string, state string, country string"),
                "products": spark.createDataFrame(list(products), "product_id long, product_name string, category string, subcategory string, price string, cost string"),
                "orders": spark.createDataFrame(list(orders), "order_id long, customer_id long, product_id long, order_date string, quantity string, discount string, order_amount string"),
                "payments": spark.createDataFrame(list(payments), "payment_id long, order_id long, payment_date string, payment_method string, payment_status string, amount string")}

    store = LayerStore(spark, scratch_path(spark, "incremental-stop"))
    person = lambda i: (i, f"c{i}", None, "x", "y", "z")
    take_in(store, batch([person(1)], [(5, "Pen", "Office", "Ink", "3", "1")],
                         [(10, 1, 5, "2026-01-05", "1", None, "3"), (11, 2, 5, "2026-01-06", "2", None, "6"), (12, 1, 5, "2026-03-01", "1", None, "4")],
                         [(90, 10, "2026-01-05", "card", "SUCCESS", "3"), (91, 11, None, "upi", "SUCCESS", "6")]),
            "first", dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    assert {r.order_id for r in store.read("silver", "orders").collect()} == {10, 12}

    # a late customer admits order 11; a copy of order 10 with smaller values moves it to another day
    late = batch([person(2)], orders=[(10, 1, 5, "2026-01-02", "1", None, "3")])
    rebuild = incremental.refresh_marts
    monkeypatch.setattr(incremental, "refresh_marts", lambda store: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        take_in(store, late, "late")
    monkeypatch.setattr(incremental, "refresh_marts", rebuild)
    take_in(store, late, "late", dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc))
    daily = {str(r.order_day): r.total_revenue for r in store.read("gold", "daily_sales").collect()}
    assert daily == {"2026-01-02": 3.0, "2026-01-06": 6.0, "2026-03-01": 4.0}
    assert store.read("gold", "overall_kpi").first().total_orders == 3
    untouched = store.read("silver", "orders").filter("order_id = 12").select(F.date_format("silver_processed_at", "yyyy-MM-dd")).first()[0]
    assert untouched == "2026-04-01"


def test_row_changes(spark):
    nan = float("nan")
    columns = "id long, a double, b string, at int"
    old = spark.createDataFrame([(1, nan, None, 1), (2, 1.0, "x", 1), (3, None, "x", 1), (4, 0.0, "gone", 1)], columns)
    new = spark.createDataFrame([(1, nan, None, 2), (2, 2.0, "X", 2), (3, 0.0, "x", 2), (5, 0.0, None, 2)], columns)
    got = sorted((r.id, r.change, r.changed_columns) for r in row_changes(old, new.select("b", "id", "at", "a"), ["id"], ["at"]).collect())
    assert got == [(2, "changed", ["b", "a"]), (3, "changed", ["a"]), (4, "removed", None), (5, "added", None)]
    with pytest.raises(ValueError):
        row_changes(old, new.drop("b"), ["id"])
