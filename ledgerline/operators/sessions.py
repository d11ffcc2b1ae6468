"""Gap-based sessionization that stays balanced when one key is very busy.

A session is a run of a key's events where consecutive events are at most
``gap`` apart.  The straightforward plan sorts each key's whole history in
one task, so a key holding a large share of all events overloads a single
task.  This plan works in two levels:

1. Events are grouped by ``(key, time chunk)`` and cut into local sessions
   inside each chunk; each local session is summarized (start, end, sums).
2. Local summaries, far fewer than events, are ordered per key and merged
   when the gap between one summary's end and the next one's start is at
   most ``gap``.

Both levels use the same gap rule, so the result equals sessionizing the full
ordered history: two consecutive events in different chunks are exactly the
last event of one local session and the first event of the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .asof import epoch_micros


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int,
               measures: Mapping[str, Column], chunk_seconds: int = 3600) -> DataFrame:
    """One row per session: key, ``session_start``, ``session_end`` and sums.

    ``measures`` maps output names to per-event numeric expressions that are
    summed over the session.
    """
    gap = gap_seconds * 1_000_000
    chunk = chunk_seconds * 1_000_000
    ev = events.select(
        F.col(key).alias("__key"), F.col(time_col).alias("__time"),
        epoch_micros(time_col).alias("__us"),
        *[expr.alias(name) for name, expr in measures.items()])
    # Events of one instant are summed before the shuffle, however many a busy key has.
    ev = (ev.filter(F.col("__us").isNotNull()).groupBy("__key", "__time", "__us")
            .agg(*[F.sum(name).alias(name) for name in measures])
            .withColumn("__chunk", F.floor(F.col("__us") / F.lit(chunk))))

    # Level 1: local sessions inside each (key, chunk).
    w1 = Window.partitionBy("__key", "__chunk").orderBy("__us")
    starts = F.coalesce((F.col("__us") - F.lag("__us").over(w1)) > F.lit(gap), F.lit(True))
    ev = ev.withColumn("__new", starts.cast("int"))
    ev = ev.withColumn("__local", F.sum("__new").over(
        w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = ev.groupBy("__key", "__chunk", "__local").agg(
        F.min("__us").alias("__start_us"), F.max("__us").alias("__end_us"),
        F.min("__time").alias("session_start"), F.max("__time").alias("session_end"),
        *[F.sum(name).alias(name) for name in measures])

    # Level 2: merge neighbouring local sessions of a key.
    w2 = Window.partitionBy("__key").orderBy("__start_us")
    prev_end = F.lag("__end_us").over(w2)
    merged_start = F.coalesce((F.col("__start_us") - prev_end) > F.lit(gap), F.lit(True))
    local = local.withColumn("__new", merged_start.cast("int"))
    local = local.withColumn("__sid", F.sum("__new").over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = local.groupBy("__key", "__sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in measures])
    return sessions.select(F.col("__key").alias(key), "session_start", "session_end",
                           *measures.keys())
