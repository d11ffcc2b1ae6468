"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, repeated as
often as the mix may repeat it and cut into blocks of equal length.  Points
of the golden-ratio sequence, mapped through the sources' cumulative shares,
say which source fills each slot of the mix; the r-th slot of a source takes
its r-th block.  Sources are thus spread evenly over the whole mix, any run
of slots is close to the target weights, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import read_corpus, word_count

GOLDEN = 0.6180339887498949
GROUP_ROWS = 100_000


def running_total(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` before this one by ``order``.

    ``order`` is a long below 2^62 in size, spread evenly over its range.  Groups
    are cut into ranges of ``order``, so that a group with most of the rows is
    summed in many tasks; ties are broken by all columns.
    """
    stats = df.agg(F.count("*"), F.min(order), F.max(order)).first()
    width = max(1, -(-((stats[2] or 0) - (stats[1] or 0) + 1) // (stats[0] // GROUP_ROWS + 1)))
    part = F.expr(f"(`{order}` - ({stats[1] or 0}L)) div {width}L")
    cut = df.withColumn("_part", part)
    sums = cut.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    rows = Window.partitionBy(group, "_part").orderBy(order, *[c for c in df.columns if c != order]) \
                 .rowsBetween(Window.unboundedPreceding, -1)
    inner = cut.withColumn("_own", F.coalesce(F.sum(value).over(rows), F.lit(0)))
    return (inner.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
                 .select(*df.columns, (F.col("_base") + F.col("_own")).alias(out)))


def source_targets(sizes: DataFrame, weights: list[float], total_share: float,
                   max_repeats: float) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    Sources take ``weights`` in turn, in code-point order with NULL last.
    Targets share ``total_share`` times all words by weight; a source stops at
    ``max_repeats`` times its own size and the excess is shared again among
    the others.  Capping starts with the smallest ratio of size to weight, so
    one ordered pass over the sources finds who is capped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     ((F.row_number().over(by_name) - 1) % len(weights) + 1)
                                                     .cast("int"))))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    table = (table.withColumn("limit", limit)
                  .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
                  .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                              / F.sum("weight").over(later))
                  .withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
                  .withColumn("level", F.min(F.when(~F.col("capped"), F.struct(limit / F.col("weight"), "level")))
                              .over(everything)["level"]))
    target = F.when(F.col("capped") | F.col("level").isNull(), F.col("limit")) \
              .otherwise(F.col("level") * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def slot_schedule(quotas: DataFrame, group: str = "source", quota: str = "quota") -> DataFrame:
    """``slot, source, rank``: which source fills each slot, ``quota`` slots for each.

    The unit interval is cut into cells; a point meets only the sources whose
    share overlaps its cell.  Sources that the sequence leaves short of their
    quota get their last slots at the end.
    """
    total, sources = quotas.agg(F.sum(quota), F.count("*")).first()
    if not total:
        return quotas.select(F.lit(0).cast("long").alias("slot"), group, F.lit(0).cast("long").alias("rank")).limit(0)
    cells = 4 * sources
    upto = F.sum(quota).over(Window.orderBy(F.col(group).asc_nulls_last())) / F.lit(float(total))
    spans = quotas.withColumn("hi", upto).withColumn("lo", F.col("hi") - F.col(quota) / F.lit(float(total)))
    spans = spans.select(group, "lo", "hi", F.explode(F.sequence(
        F.floor(F.greatest("lo", F.lit(0.0)) * cells), F.floor(F.least("hi", F.lit(1.0)) * cells))).alias("cell"))
    point = (F.col("id") + 0.5) * F.lit(GOLDEN)
    points = quotas.sparkSession.range(int(total)).select("id", (point - F.floor(point)).alias("at")) \
                   .withColumn("cell", F.floor(F.col("at") * cells))
    filled = points.join(spans, "cell").filter((F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi"))) \
                   .select("id", group, F.lit(1).alias("one"))
    ranked = running_total(filled, group, "id", "one", "rank")
    have = ranked.groupBy(group).agg(F.count("*").alias("have")).withColumnRenamed(group, "_group")
    short = (quotas.join(have, F.col(group).eqNullSafe(F.col("_group")), "left")
                   .withColumn("have", F.coalesce("have", F.lit(0))).filter(F.col("have") < F.col(quota)))
    late = short.select((F.lit(int(total)) + F.col("have")).alias("slot"), group,
                        F.explode(F.sequence("have", F.col(quota) - 1)).alias("rank"))
    in_time = ranked.join(quotas.select(F.col(group).alias("_group"), quota),
                          F.col(group).eqNullSafe(F.col("_group"))).filter(F.col("rank") < F.col(quota))
    return in_time.select(F.col("id").alias("slot"), group, F.col("rank").cast("long")) \
                  .unionByName(late.select("slot", group, F.col("rank").cast("long")))


def mix_sources(docs: DataFrame, weights: list[float], total_share: float = 1.5, max_repeats: int = 2,
                block_words: int = 8192, id_col: str = "doc_id", source_col: str = "source",
                size: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix and its plan.

    The mix has one row per piece of a document in a slot: ``slot, source,
    id_col, epoch, piece_start, n_words`` (``piece_start`` counts words of the
    document).  The plan has ``id_col, size, source, source_size, target`` for
    every document.  NULL is a source of its own; documents without words are
    in the plan but in no slot; an empty table gives two empty frames.  Rows
    that repeat an id count as separate documents.
    """
    size = word_count(F.col("text")) if size is None else size
    sizes = stored(docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), size.alias("size"),
                               F.shiftright(F.xxhash64(F.lit("mix"), F.col(id_col)), 2).alias("shuffled")), "sizes")
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "targets")
    near = targets.select(F.col("source").alias("_source"), "source_size", "target")
    plan = sizes.join(near, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    stream = running_total(plan.filter("size > 0"), "source", "shuffled", "size", "start")
    copies = (stream.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
                    .withColumn("start", F.col("start") + F.col("epoch") * F.col("source_size"))
                    .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
                    .filter("start < end")
                    .withColumn("rank", F.explode(F.expr(
                        f"sequence(start div {block_words}, (end - 1) div {block_words})"))))
    first = F.greatest("start", F.col("rank") * block_words)
    pieces = copies.select("source", "doc", "epoch", "rank", (first - F.col("start")).alias("piece_start"),
                           (F.least("end", (F.col("rank") + 1) * block_words) - first).alias("n_words"))
    quotas = targets.select("source", F.ceil(F.round("target") / block_words).cast("long").alias("quota"))
    slots = slot_schedule(quotas.filter("quota > 0")).withColumnRenamed("source", "_source")
    mix = pieces.join(slots, pieces.source.eqNullSafe(slots._source) & (pieces["rank"] == slots["rank"])) \
                .select("slot", "source", F.col("doc").alias(id_col), "epoch", "piece_start", "n_words")
    return mix, plan.select(F.col("doc").alias(id_col), "size", "source", "source_size", "target")


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it starts them.

    A document cut off by the end of its source's share stays whole.
    Documents without words are not in the mix; rows that repeat an id come together.
    """
    mix, _ = mix_sources(docs, weights, **options)
    starts = mix.filter("piece_start = 0").select("doc_id", "epoch").distinct().select("doc_id")
    return docs.join(starts, "doc_id").select(*[docs[c] for c in docs.columns])


def mixed_corpus(spark, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    mix, plan = mix_sources(read_corpus(spark, root), weights=[5, 2, 1])
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return plan.join(taken, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long"), F.col("source_size").cast("long"), "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
