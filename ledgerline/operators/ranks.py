"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def rank_in_group(df: DataFrame, group: str, order: list[Column], rank: str, total_of: str, total: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``rank``, the row's place in its group by ``order``, and ``total``, the group's sum of ``total_of``.

    Rows are first sorted into ranges over the whole table, so a group with
    most of the rows lies in many of them.  Each range ranks its own rows, and
    the rows of the same group in earlier ranges are added as a number.
    ``order`` should leave no ties.  NULL is a group of its own.

    The ranges are written once: ranks and offsets must come from the same
    cuts, also when a lost task runs again.  ``ranges`` sets their number;
    without it Spark sizes them.
    """
    cuts = [F.col(group).asc(), *order]
    cut = df.repartitionByRange(ranges, *cuts) if ranges else df.repartitionByRange(*cuts)
    rows = stored(cut.withColumn("_range", F.spark_partition_id()), "rank-ranges")
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")) \
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum(total_of).alias("_sum"))
    parts = parts.select("_group", "_at", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_sum").over(whole).alias(total))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (rows.withColumn("_own", own)
                .join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
                .select(*df.columns, (F.col("_before") + F.col("_own")).alias(rank), total))
