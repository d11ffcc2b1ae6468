"""From raw retail tables to the key-checked silver tables.

The chain is: clean each table by its rule, keep orders whose customer is a
clean customer, keep those whose product is a clean product (adding the
product name and category), keep payments whose order survived, attach the
lowest-id payment to each order, derive revenue, and stamp every row with one
run timestamp.  ``RetailSilver`` holds the four raw inputs and exposes every
intermediate as a lazily built DataFrame, so one query plan shares the same
subtrees and Spark can reuse their shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import attach_first_child, attach_lookup, first_child, keep_known
from . import rules

ORDER_PRODUCT_FIELDS = ("product_name", "category")
PAYMENT_FIELDS = ("payment_method", "payment_status")


def run_timestamp() -> dt.datetime:
    """One instant for a whole run (UTC, whole seconds, zone-aware)."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, name: str, at: dt.datetime) -> DataFrame:
    """Append a timestamp column holding one fixed instant."""
    return df.withColumn(name, F.lit(at).cast("timestamp"))


@dataclass
class RetailSilver:
    """The silver build over four raw (or bronze) retail tables."""

    customers_raw: DataFrame
    products_raw: DataFrame
    orders_raw: DataFrame
    payments_raw: DataFrame
    run_at: dt.datetime = field(default_factory=run_timestamp)
    # Called with (name, frame) for each shared intermediate; may store the
    # frame and return a scan of it, so a build that writes many outputs
    # computes every intermediate once and cuts its lineage there.
    keep: Callable[[str, DataFrame], DataFrame] | None = None
    _kept: dict = field(default_factory=dict, init=False, repr=False)

    def _shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.keep is None:
            return build()
        if name not in self._kept:
            self._kept[name] = self.keep(name, build())
        return self._kept[name]

    # -- cleaning -------------------------------------------------------
    def clean_customers(self) -> DataFrame:
        return self._shared("clean_customers",
                            lambda: rules.apply_rule(self.customers_raw, rules.CUSTOMERS))

    def clean_products(self) -> DataFrame:
        return self._shared("clean_products",
                            lambda: rules.apply_rule(self.products_raw, rules.PRODUCTS))

    def clean_orders(self) -> DataFrame:
        return self._shared("clean_orders",
                            lambda: rules.apply_rule(self.orders_raw, rules.ORDERS))

    def clean_payments(self) -> DataFrame:
        return self._shared("clean_payments",
                            lambda: rules.apply_rule(self.payments_raw, rules.PAYMENTS))

    # -- key checks -----------------------------------------------------
    def customer_keys(self) -> DataFrame:
        """Ids of clean customers (stored ones when intermediates are kept)."""
        if self.keep is not None:
            return self.clean_customers().select("customer_id")
        return rules.surviving_keys(self.customers_raw, rules.CUSTOMERS)

    def orders_with_known_customer(self) -> DataFrame:
        return keep_known(self.clean_orders(), self.customer_keys(), "customer_id")

    def orders_with_product(self) -> DataFrame:
        return self._shared("orders_with_product", lambda: attach_lookup(
            self.orders_with_known_customer(), self.clean_products(),
            "product_id", ORDER_PRODUCT_FIELDS))

    def payments_with_known_order(self) -> DataFrame:
        return self._shared("payments_with_known_order", lambda: keep_known(
            self.clean_payments(), self.orders_with_product(), "order_id"))

    def payment_per_order(self) -> DataFrame:
        return first_child(self.payments_with_known_order(), "order_id",
                           "payment_id", PAYMENT_FIELDS)

    def invalid_payments(self) -> DataFrame:
        """Clean payments whose order is not a valid order, as one count."""
        valid_orders = self.orders_with_product().select("order_id")
        orphans = self.clean_payments().join(valid_orders, "order_id", "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("invalid_payments"))

    def orders_with_payment(self) -> DataFrame:
        """Valid orders with their product fields and their first payment."""
        # For a valid order, its clean payments are exactly its payments of
        # known orders, so the first clean payment is attached directly and
        # the valid orders are not computed a second time for a semi join.
        payments = (self.payments_with_known_order() if self.keep is not None
                    else self.clean_payments())
        return attach_first_child(self.orders_with_product(), payments,
                                  "order_id", "payment_id", PAYMENT_FIELDS)

    # -- silver tables --------------------------------------------------
    def silver_orders(self) -> DataFrame:
        orders = self.orders_with_payment().withColumn("revenue", F.col("order_amount"))
        return stamp(orders, "silver_processed_at", self.run_at)

    def silver_payments(self) -> DataFrame:
        return stamp(self.payments_with_known_order(), "silver_processed_at", self.run_at)

    def silver_customers(self) -> DataFrame:
        return stamp(self.clean_customers(), "silver_processed_at", self.run_at)

    def silver_products(self) -> DataFrame:
        return stamp(self.clean_products(), "silver_processed_at", self.run_at)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.silver_customers(),
            "products": self.silver_products(),
            "orders": self.silver_orders(),
            "payments": self.silver_payments(),
        }


# Why a raw row is not in silver; NULL for rows that are.
REASON = "__reason"


@dataclass
class JudgedSilver(RetailSilver):
    """A silver build that keeps the rejected rows beside those that pass.

    The copies of each table are ranked and its keys looked up once.  What is
    shared is the judged table: the raw rows with the reason each is rejected
    for.  Clean rows, valid rows, stage counts and the quarantine are all read
    from it.

    Payments are ranked before orders are judged: orders then get their first
    payment while the ranking of their copies has them dealt by ``order_id``,
    so that whole orders need not move again for it.
    """

    def ranked_payments(self) -> DataFrame:
        """Raw payments that have their required keys, with the ``REASON`` their own values give."""
        return self._shared("ranked_payments", lambda: rules.judged_by_rule(self.payments_raw, rules.PAYMENTS, REASON))

    def judged(self, name: str) -> DataFrame:
        """Raw rows that have their required keys, with ``REASON``; orders also with product and first payment."""
        return self._shared(f"judged_{name}", lambda: self._judge(name))

    def _judge(self, name: str) -> DataFrame:
        rows = (self.ranked_payments() if name == "payments"
                else rules.judged_by_rule(getattr(self, f"{name}_raw"), rules.RULES[name], REASON))
        if name == "orders":
            clean = rules.rewritten(self.ranked_payments().filter(F.col(REASON).isNull()), rules.PAYMENTS)
            rows = attach_first_child(rows, clean, "order_id", "payment_id", PAYMENT_FIELDS)
            rows = attach_lookup(rows, self.clean_customers(), "customer_id", (), "__customer")
            rows = attach_lookup(rows, self.clean_products(), "product_id", ORDER_PRODUCT_FIELDS, "__product")
            unknown = F.when(~F.col("__customer"), "unknown_customer").when(~F.col("__product"), "unknown_product")
        elif name == "payments":
            rows = attach_lookup(rows, self.orders_with_product(), "order_id", (), "__order")
            unknown = F.when(~F.col("__order"), "unknown_order")
        else:
            return rows
        return rows.withColumn(REASON, F.coalesce(REASON, unknown)).drop("__customer", "__product", "__order")

    def _passed(self, name: str, *later: str, added: tuple[str, ...] = ()) -> DataFrame:
        """Rewritten rows that pass, and those rejected only for a reason in ``later``."""
        raw = getattr(self, f"{name}_raw")
        rows = self.judged(name).filter(F.col(REASON).isNull() | F.col(REASON).isin(*later))
        return rules.rewritten(rows.select(*raw.columns, *added), rules.RULES[name])

    def clean_customers(self) -> DataFrame:
        return self._shared("clean_customers", lambda: self._passed("customers"))

    def clean_products(self) -> DataFrame:
        return self._shared("clean_products", lambda: self._passed("products"))

    def clean_orders(self) -> DataFrame:
        return self._passed("orders", "unknown_customer", "unknown_product")

    def clean_payments(self) -> DataFrame:
        return self._passed("payments", "unknown_order")

    def orders_with_known_customer(self) -> DataFrame:
        return self._passed("orders", "unknown_product")

    def orders_with_product(self) -> DataFrame:
        return self._passed("orders", added=ORDER_PRODUCT_FIELDS)

    def orders_with_payment(self) -> DataFrame:
        return self._passed("orders", added=(*ORDER_PRODUCT_FIELDS, "payment_id", *PAYMENT_FIELDS))

    def payments_with_known_order(self) -> DataFrame:
        return self._shared("payments_with_known_order", lambda: self._passed("payments"))

    def rejected(self, name: str) -> DataFrame:
        """Judged rows that are not in silver, with their raw values and the ``reason``."""
        raw = getattr(self, f"{name}_raw")
        rows = self.judged(name).filter(F.col(REASON).isNotNull())
        return rows.select(*[c for c in raw.columns if c != "reason"], F.col(REASON).alias("reason"))
