"""Declarative cleaning rules for the four raw retail tables.

A ``TableRule`` says which keys are required, which key is unique, how
columns are rewritten and which row checks must hold.  ``apply_rule`` runs
the steps in a fixed order: required keys, then deduplication of the raw
rows, then rewriting, then the checks.  Deduplicating before parsing means
that when the chosen copy of a key is invalid, the key is dropped even if
another copy would have passed; the choice is fixed (smallest raw values,
column by column, NULL last), so every run picks the same copy.

Columns a rule does not name pass through unchanged, so extra columns in a
source (``loyalty_tier``, ``order_note``) survive to silver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_email, to_day, to_double, to_int, trim_spaces
from ..operators.dedupe import RANK, dedupe, rank_copies
from ..operators.keys import require_keys


Getter = Callable[[str], Column]


@dataclass(frozen=True)
class TableRule:
    """How one raw table becomes its clean table.

    ``checks`` are functions of a column getter, so the same check can be
    evaluated over cleaned columns or, through the rewrites, over raw ones.
    """

    name: str
    required: tuple[str, ...]
    key: tuple[str, ...]
    rewrite: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    checks: tuple[Callable[[Getter], Column], ...] = ()

    def condition(self, get: Getter = F.col) -> Column:
        """All checks hold; a NULL comparison fails the row."""
        cond = F.lit(True)
        for check in self.checks:
            cond = cond & check(get)
        return F.coalesce(cond, F.lit(False))

    def raw_condition(self) -> Column:
        """The checks evaluated over raw columns through the rewrites."""
        return self.condition(self.rewritten_col)

    def rewritten_col(self, name: str) -> Column:
        raw = F.col(name)
        return self.rewrite[name](raw) if name in self.rewrite else raw

    def keys_present(self) -> Column:
        cond = F.lit(True)
        for c in self.required:
            cond = cond & F.col(c).isNotNull()
        return cond


def rewritten(df: DataFrame, rule: TableRule) -> DataFrame:
    """Apply the column rewrites in place, keeping the table's column order."""
    return df.select(*[rule.rewritten_col(c).alias(c) for c in df.columns])


def apply_rule(df: DataFrame, rule: TableRule) -> DataFrame:
    """Required keys, then dedupe, then rewrite, then row checks."""
    chosen = dedupe(require_keys(df, rule.required), rule.key)
    return rewritten(chosen, rule).filter(rule.condition())


def surviving_keys(df: DataFrame, rule: TableRule) -> DataFrame:
    """The keys ``apply_rule`` keeps, computed as cheaply as the rule allows.

    Without row checks every non-NULL key survives deduplication, so the key
    set is a distinct over the key columns alone: the scan reads only those
    columns and no copy has to be chosen.
    """
    if not rule.checks:
        return require_keys(df.select(*rule.required), rule.required).select(*rule.key).distinct()
    return apply_rule(df, rule).select(*rule.key)


def judged_by_rule(df: DataFrame, rule: TableRule, reason: str = "reason") -> DataFrame:
    """Raw rows with their required keys and, in column ``reason``, why the rule drops them.

    ``duplicate_key`` is a copy not chosen for its key, ``invalid_value`` the
    chosen copy when it fails parsing or a check; the reason is NULL for rows
    that pass.  Rows keep their raw values.
    """
    why = F.when(F.col(RANK) > 1, "duplicate_key").when(~rule.raw_condition(), "invalid_value")
    return rank_copies(df.filter(rule.keys_present()), rule.key).withColumn(reason, why).drop(RANK)


CUSTOMERS = TableRule(
    name="customers",
    required=("customer_id",),
    key=("customer_id",),
    rewrite={
        "customer_name": trim_spaces,
        "email": normalize_email,
        "city": trim_spaces,
        "state": trim_spaces,
        "country": trim_spaces,
    },
)

PRODUCTS = TableRule(
    name="products",
    required=("product_id",),
    key=("product_id",),
    rewrite={
        "product_name": trim_spaces,
        "category": trim_spaces,
        "subcategory": trim_spaces,
        "price": to_double,
        "cost": to_double,
    },
    checks=(lambda c: c("price") >= 0, lambda c: c("cost") >= 0),
)

ORDERS = TableRule(
    name="orders",
    required=("order_id", "customer_id", "product_id"),
    key=("order_id",),
    rewrite={
        "order_date": to_day,
        "quantity": to_int,
        "discount": to_double,
        "order_amount": to_double,
    },
    checks=(lambda c: c("quantity") > 0, lambda c: c("order_amount") >= 0),
)

PAYMENTS = TableRule(
    name="payments",
    required=("payment_id", "order_id"),
    key=("payment_id",),
    rewrite={
        "payment_date": to_day,
        "amount": to_double,
    },
    checks=(lambda c: c("amount") >= 0,),
)

RULES = {rule.name: rule for rule in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)}
