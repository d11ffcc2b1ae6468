"""Forward as-of matching within a time range, without pair enumeration.

``next_within`` finds, for every left row, the first right row of the same
key whose time lies in ``[left_time + lower, left_time + upper]``.  A naive
range join would emit every (left, right) pair of a key inside the range and
then pick the minimum; for a busy key that is quadratic.  Here both sides are
cut into time buckets of width ``upper - lower`` and grouped by
``(key, bucket)``: a left row in bucket ``b`` can only match right rows of
buckets ``b`` and ``b + 1``, so each right row is copied into its own bucket
and the previous one.  Inside a group the rows are sorted by time in
descending order and a running ``last(..., ignorenulls)`` carries the nearest
right row forward to each left row: one sort, no pairs.  Groups are bounded
by a key's activity in two bucket widths, so a key that holds a large share
of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(c: str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, independent of zones."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{c}` AS TIMESTAMP_NTZ))")


@dataclass(frozen=True)
class TieBreak:
    """One tie-break column of the right side, in the preferred order."""

    column: str
    ascending: bool = True
    nulls_last: bool = True

    def reversed_order(self) -> Column:
        # The scan runs in descending time order, so every preference flips.
        c = F.col(f"__r.{self.column}")
        if self.ascending:
            return c.desc_nulls_first() if self.nulls_last else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_last else c.asc_nulls_last()


def next_within(left: DataFrame, right: DataFrame, key: str, left_time: str,
                right_time: str, lower_seconds: int, upper_seconds: int,
                take: Sequence[str], tie_breaks: Sequence[TieBreak] = (),
                prefix: str = "") -> DataFrame:
    """Left rows with the fields ``take`` of their first right match.

    The first match is the right row with the smallest ``right_time`` within
    ``[left_time + lower, left_time + upper]`` (inclusive), ties resolved by
    ``tie_breaks``.  Left rows without a match get NULLs.  Every left row is
    kept exactly once; left rows may share a right row.  Output columns are
    the left columns followed by ``prefix + name`` for each taken field.
    """
    if upper_seconds <= lower_seconds:
        raise ValueError("upper bound must exceed the lower bound")
    width = (upper_seconds - lower_seconds) * 1_000_000
    lower = lower_seconds * 1_000_000
    upper = upper_seconds * 1_000_000
    right_fields = list(dict.fromkeys([right_time, *take, *[t.column for t in tie_breaks]]))

    left_t = epoch_micros(left_time) + F.lit(lower)
    usable = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    lrow = F.struct(*[F.col(c) for c in left.columns])
    # Left rows without a key or time can match nothing; they stay in the
    # same pass under a NULL key, each row in a group of its own.
    lside = left.select(
        F.when(usable, F.col(key)).alias("__k"),
        F.when(usable, left_t).alias("__t"),
        F.lit(0).alias("__kind"),
        lrow.alias("__l"),
        F.when(usable, F.floor(left_t / F.lit(width)))
         .otherwise(F.xxhash64(lrow)).alias("__b"))

    right_t = epoch_micros(right_time)
    rside = (right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
                  .select(F.col(key).alias("__k"),
                          right_t.alias("__t"),
                          F.lit(1).alias("__kind"),
                          F.struct(*[F.col(c) for c in right_fields]).alias("__r")))
    home = F.floor(F.col("__t") / F.lit(width))
    rside = rside.withColumn("__b", F.explode(F.array(home, home - 1)))

    null_l = F.lit(None).cast(lside.schema["__l"].dataType)
    null_r = F.lit(None).cast(rside.schema["__r"].dataType)
    events = (lside.withColumn("__r", null_r)
                   .unionByName(rside.withColumn("__l", null_l)))

    # Descending time; at equal time right rows come first so that a right
    # row exactly at the lower bound is visible to the left row.
    order = [F.col("__t").desc_nulls_last(), F.col("__kind").desc(),
             *[t.reversed_order() for t in tie_breaks]]
    scan = (Window.partitionBy("__k", "__b").orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.col("__r"), ignorenulls=True).over(scan)
    matched = (events.withColumn("__m", carried)
                     .filter(F.col("__kind") == 0))
    in_range = (F.col("__k").isNotNull() & F.col("__m").isNotNull()
                & (epoch_micros_struct("__m", right_time)
                   <= F.col("__t") - F.lit(lower) + F.lit(upper)))
    return matched.select(
        "__l.*", *[F.when(in_range, F.col(f"__m.{c}")).alias(prefix + c) for c in take])


def epoch_micros_struct(struct_col: str, field: str) -> Column:
    return F.expr(
        f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{struct_col}`.`{field}` AS TIMESTAMP_NTZ))")
