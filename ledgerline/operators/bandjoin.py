"""Equi-join on a key plus a time band, without all-pairs per key.

``band_join`` returns every pair of a left and a right row with the same key
and ``left_time + lower <= right_time <= left_time + upper``.  Rows are cut
into time buckets of width ``upper - lower``: a left row's band starts in
its bucket ``b`` and ends in ``b`` or ``b + 1``, so each right row is copied
into its own bucket and the previous one and the join runs on
``(key, bucket)``.  Every qualifying pair is produced exactly once, and only
rows within about two band widths of each other ever meet, so a busy key
does not turn into one quadratic task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import epoch_micros


def band_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              lower_seconds: int, upper_seconds: int) -> DataFrame:
    """All (left, right) pairs of a key within the band; left columns first."""
    if upper_seconds <= lower_seconds:
        raise ValueError("upper bound must exceed the lower bound")
    width = (upper_seconds - lower_seconds) * 1_000_000
    lower, upper = lower_seconds * 1_000_000, upper_seconds * 1_000_000
    lcols = left.columns
    rcols = [c for c in right.columns if c != key]
    l = (left.filter(F.col(key).isNotNull() & F.col(left_time).isNotNull())
             .withColumn("__lt", epoch_micros(left_time))
             .withColumn("__b", F.floor((F.col("__lt") + F.lit(lower)) / F.lit(width))))
    r = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("__rk"), *[F.col(c) for c in rcols],
        epoch_micros(right_time).alias("__rt"))
    home = F.floor(F.col("__rt") / F.lit(width))
    r = r.withColumn("__b", F.explode(F.array(home, home - 1)))
    joined = l.join(r, (l[key] == r["__rk"]) & (l["__b"] == r["__b"]), "inner")
    offset = F.col("__rt") - F.col("__lt")
    return (joined.filter((offset >= F.lit(lower)) & (offset <= F.lit(upper)))
                  .select(*[l[c] for c in lcols], *[r[c] for c in rcols]))
