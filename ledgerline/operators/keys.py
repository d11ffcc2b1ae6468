"""Key checks between tables: existence, lookups and one attached child.

All joins here are plain equi-joins without strategy hints.  Parent tables
(customers, products, orders) grow with the data, so none is forced into a
broadcast; adaptive execution picks broadcast or sort-merge from measured
sizes.  One customer can place a large share of all orders, so the key checks
go through ``split_join``, which lets several tasks share a common key.
Existence checks are semi and anti joins, which never multiply
rows and need no distinct on the parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def split_join(df: DataFrame, parents: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key`` such that adaptive execution can split a common key over tasks.

    It splits only what comes straight from a shuffle.  Parents that were just
    reduced by the same key would be joined where they lie, and all rows of a
    common key with them in one task.  A second join key gives the reduced,
    smaller side a shuffle of its own.  It is a single bit of the key's hash,
    which compresses to almost nothing in the rows that move.
    """
    mark, bit = "__key_bit", F.pmod(F.xxhash64(key), F.lit(2))
    return df.withColumn(mark, bit).join(parents.withColumn(mark, bit), on=[key, mark], how=how).drop(mark)


def keep_known(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``parents``; columns unchanged."""
    return split_join(df, parents.select(key), key, "left_semi").select(*df.columns)


def drop_known(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not exist in ``parents``."""
    return split_join(df, parents.select(key), key, "left_anti").select(*df.columns)


def attach_lookup(df: DataFrame, lookup: DataFrame, key: str,
                  cols: Sequence[str], found: str | None = None) -> DataFrame:
    """Inner-join a keyed lookup and append ``cols`` after ``df``'s columns.

    ``lookup`` must be unique on ``key``, so the row count never grows; rows
    without a lookup row are dropped.  With ``found`` they stay, and a boolean
    column of that name tells which rows have one.  Columns that would collide
    are rejected rather than silently duplicated.
    """
    clash = set(cols) & set(df.columns)
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")
    right = lookup.select(key, *cols)
    if found is None:
        return split_join(df, right, key, "inner").select(*df.columns, *cols)
    return (split_join(df, right.withColumn(found, F.lit(True)), key, "left")
              .withColumn(found, F.coalesce(found, F.lit(False)))
              .select(*df.columns, *cols, found))


def first_child(children: DataFrame, key: str, order_col: str,
                cols: Sequence[str]) -> DataFrame:
    """One child row per ``key``: the one with the smallest ``order_col``.

    Written as a group-by on ``key`` (minimum of a struct led by
    ``order_col``), so it pre-aggregates on the map side and the optimizer
    knows the result is unique on ``key``: a left join to it that no later
    step reads is removed from the plan.  ``order_col`` must be unique within
    a key for the choice to be fixed.
    """
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in cols])).alias("__first")
    return (children.filter(F.col(key).isNotNull() & F.col(order_col).isNotNull())
                    .groupBy(key).agg(first)
                    .select(key, *[F.col(f"__first.{c}").alias(c) for c in (order_col, *cols)]))


def attach_first_child(parents: DataFrame, children: DataFrame, key: str,
                       order_col: str, cols: Sequence[str]) -> DataFrame:
    """Left-join each parent to its first child; childless parents get NULLs.

    Because the child side is reduced to one row per key first, the parent
    row count never changes.
    """
    one = first_child(children, key, order_col, cols)
    added = [order_col, *cols]
    clash = set(added) & set(parents.columns)
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")
    return parents.join(one, on=key, how="left").select(*parents.columns, *added)


def exists_flag(df: DataFrame, others: DataFrame, key: str, name: str,
                condition: Column | None = None) -> DataFrame:
    """Add a boolean column telling whether ``key`` occurs in ``others``.

    ``condition`` optionally restricts which rows of ``others`` count.
    """
    side = others if condition is None else others.filter(condition)
    marks = side.select(key).distinct().withColumn(name, F.lit(True))
    return (split_join(df, marks, key, "left")
              .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
              .select(*df.columns, name))
