"""Keyed deduplication and current-landing selection.

``dedupe`` keeps exactly one whole row per key.  The surviving copy is fixed
by an ordering, so reruns and recomputations after a lost executor choose the
same row.  It is planned as ``row_number() = 1`` over a window partitioned by
the key: Spark inserts a partial window-group limit before the shuffle, so a
key repeated millions of times is cut to one row per map task before any data
moves, and a hot key cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .broadcast import bounded_broadcast

RANK = "__copy_rank"


def value_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending order over the remaining columns in table order, NULL last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]


def dedupe(df: DataFrame, keys: Sequence[str],
           order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key.

    Without ``order_by`` the copy whose other values are smallest, column by
    column in table order with NULL after every value, is kept.  Text compares
    by code point, numbers by value.  With ``order_by`` those expressions come
    first and the remaining columns break ties.
    """
    keys = list(keys)
    order = list(order_by or []) + value_order(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(RANK, F.row_number().over(window))
              .filter(F.col(RANK) == 1)
              .drop(RANK))


def rank_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the copies of each key in ``dedupe`` order in column ``RANK``.

    Rank 1 is the copy ``dedupe`` keeps; higher ranks are the copies it drops.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*value_order(df, keys))
    return df.withColumn(RANK, F.row_number().over(window))


def latest_landing(df: DataFrame, day_col: str = "ds",
                   landed_col: str = "fetched_at",
                   max_days: int = 1_000_000, distinct: bool = True) -> DataFrame:
    """Rows of the latest landing of each day, exact repeats collapsed.

    A feed day can be landed several times (a rerun the same morning, a
    backfill later); a later landing is a complete new draw that replaces the
    earlier one.  The latest landing time per day is a tiny aggregate, one
    row per day; it is broadcast when its row count is within ``max_days``
    (checked before planning), so the feed itself is never shuffled for the
    join.  Beyond the bound the join falls back to a shuffle join.  Exact
    repeated rows (retries) are removed with a distinct that pre-aggregates
    on the map side, so a row repeated many times collapses before the
    shuffle.  ``distinct=False`` keeps exact repeats, for callers that only
    look rows up (a repeat cannot change which row matches first) and so can
    skip that shuffle.
    """
    latest = df.groupBy(day_col).agg(F.max(landed_col).alias(landed_col))
    current = df.join(bounded_broadcast(latest, max_days),
                      on=[day_col, landed_col], how="left_semi")
    return current.distinct() if distinct else current
