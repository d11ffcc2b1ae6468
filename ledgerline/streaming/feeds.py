"""Structured Streaming jobs over the clickstream feeds.

Feed rows arrive as files in any order, and a later landing of a day
replaces the earlier one whole, however late it arrives.  Append-only
streaming aggregates cannot retract rows of a replaced landing, so every
job here is a ``foreachBatch`` merge:

1. rows of the micro-batch are merged into a stored table of current rows,
   partitioned by ``ds``: for each day the batch touches, the stored rows of
   that day and the new rows are combined, only the latest landing is kept
   and exact repeats collapse;
2. results that depend on those days are recomputed for the touched days
   only and written with dynamic partition overwrite.

Each step is a function of stored state plus the batch, so replaying a
batch after a failure gives the same tables (exactly-once results on top of
the at-least-once sink), and the stream's checkpoint records which input
files are done, so a restart neither loses nor repeats rows.  The combined
rows of touched days are checkpointed to the shared checkpoint folder before
their partitions are overwritten, because a plan must not overwrite files
it is still reading.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..clickstream import gate
from ..clickstream.feeds import landing_summary
from ..operators.bandjoin import band_join
from ..operators.dedupe import latest_landing
from ..session import checkpoint_root
from ..sources.feed_files import write_daily
from ..sources.layers import path_exists

FMT = "parquet"
#: Rows that travel as JSON text keep their microseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.format(FMT).schema(schema).load(path).select(*schema.fieldNames())


def merge_landing(batch: DataFrame, table: str) -> DataFrame:
    """Merge a batch into the current-rows table; return the touched days' rows.

    Rows that are combined with stored ones are checkpointed first, since
    their files are replaced.
    """
    spark = batch.sparkSession
    touched = batch.select("ds").distinct()
    stored = _read(spark, table, batch.schema)
    combined = batch if stored is None else batch.unionByName(
        stored.join(touched, "ds", "left_semi"))
    current = latest_landing(combined)
    if stored is not None:
        current = current.checkpoint(eager=True)
    write_daily(current, table, fmt=FMT)
    return _read(spark, table, batch.schema) if stored is None else current


def _affected_dates(dates: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The dates a batch affects, as found when it was first tried.

    Dates of replaced rows can't be found again once the batch is merged, so
    they are stored first; a batch that is replayed after a stop takes these.
    """
    spark = dates.sparkSession
    schema = StructType().add("on", "date").add("batch", "long")
    if path_exists(spark, f"{path}/_SUCCESS"):
        kept = spark.read.format(FMT).schema(schema).load(path)
        if not kept.filter(F.col("batch") == batch_id).isEmpty():
            return kept.select("on")
    (dates.select("on", F.lit(batch_id).cast("long").alias("batch")).distinct()
          .write.mode("overwrite").option("partitionOverwriteMode", "static").format(FMT).save(path))
    return spark.read.format(FMT).schema(schema).load(path).select("on")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], progress: str,
         once: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", progress)
                    .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def land_feed_streams(spark: SparkSession, sources: Mapping[str, str], out: str,
                      schemas: Mapping[str, StructType]) -> dict[str, str]:
    """Land each feed stream into ``out/current/<feed>``; run until caught up."""
    checkpoint_root(spark)
    tables = {}
    for feed, path in sources.items():
        table = os.path.join(out, "current", feed)

        def handler(batch: DataFrame, _batch_id: int, table: str = table) -> None:
            merge_landing(batch, table)

        query = _run(read_stream(spark, path, schemas[feed]), handler,
                     os.path.join(out, "progress", feed))
        query.awaitTermination()
        tables[feed] = table
    return tables


def landed_summary(spark: SparkSession, tables: Mapping[str, str],
                   schemas: Mapping[str, StructType]) -> DataFrame:
    current = {feed: spark.read.format(FMT).schema(schemas[feed]).load(path)
               for feed, path in tables.items() if path_exists(spark, path)}
    return landing_summary(current, current=True)


# -- checkout totals -------------------------------------------------------

def checkout_totals_stream(spark: SparkSession, source: str, schema: StructType,
                           out: str) -> str:
    """Keep per-day checkout totals of current rows up to date; return the table."""
    checkpoint_root(spark)
    current_table = os.path.join(out, "current", "checkout")
    totals_table = os.path.join(out, "checkout_totals")

    def handler(batch: DataFrame, _batch_id: int) -> None:
        current = merge_landing(batch, current_table)
        totals = current.groupBy("ds").agg(
            F.count(F.lit(1)).alias("checkouts"),
            F.coalesce(F.sum(F.coalesce("total_value", F.lit(0.0))), F.lit(0.0))
             .cast("double").alias("total"))
        write_daily(totals, totals_table, fmt=FMT)

    _run(read_stream(spark, source, schema), handler,
         os.path.join(out, "progress", "checkout_totals")).awaitTermination()
    return totals_table


# -- checkout gate over the three feeds ---------------------------------------

_NARROW = ["feed", "ds", "fetched_at", "row_text", "total_value"]


def _narrow(stream: DataFrame, feed: str) -> DataFrame:
    """A common shape for all feeds: the whole row as text keeps rows distinct."""
    value = F.col("total_value") if feed == "checkout" else F.lit(None).cast("double")
    row = F.to_json(F.struct(*[F.col(c) for c in stream.columns]), EXACT_TIMES)
    return stream.select(F.lit(feed).alias("feed"), "ds", "fetched_at",
                         row.alias("row_text"), value.alias("total_value"))


def checkout_gate_stream(spark: SparkSession, sources: Mapping[str, str],
                         schemas: Mapping[str, StructType], out: str) -> str:
    """Route every day seen in any feed; one query, so updates never race.

    Each routed day also has its notice in ``out/notices``.
    """
    checkpoint_root(spark)
    days_table = os.path.join(out, "days")
    checkout_table = os.path.join(out, "current", "checkout_narrow")
    gate_table = os.path.join(out, "checkout_gate")
    stream = None
    for feed, path in sources.items():
        s = _narrow(read_stream(spark, path, schemas[feed]), feed)
        stream = s if stream is None else stream.unionByName(s)

    def handler(batch: DataFrame, _batch_id: int) -> None:
        batch_spark = batch.sparkSession
        touched = batch.select("ds").distinct()
        known = _read(batch_spark, days_table, touched.schema)
        days = touched if known is None else touched.unionByName(
            known.join(touched, "ds", "left_semi"))
        days = days.distinct().checkpoint(eager=True)
        write_daily(days.withColumn("seen", F.lit(True)), days_table, fmt=FMT)
        checkouts = batch.filter(F.col("feed") == "checkout").select(*_NARROW)
        if not checkouts.isEmpty():
            merge_landing(checkouts, checkout_table)
        stored = _read(batch_spark, checkout_table, checkouts.schema)
        current = (batch_spark.createDataFrame([], checkouts.schema) if stored is None
                   else stored.join(touched, "ds", "left_semi"))
        routed = gate.checkout_gate(gate.checkout_total(current, days.select("ds")))
        write_daily(routed, gate_table, fmt=FMT)
        write_daily(gate.daily_status(routed), os.path.join(out, "notices"), fmt=FMT)

    _run(stream, handler, os.path.join(out, "progress", "checkout_gate")).awaitTermination()
    return gate_table


# -- hourly logins -----------------------------------------------------------

def hourly_logins_stream(spark: SparkSession, source: str, schema: StructType,
                         out: str) -> str:
    """Logins and users per device in hourly event-time windows.

    Windows are recomputed for the login dates a batch can affect (dates of
    its rows and of the rows it replaces), from the current rows, so late
    rows count in their window and replaced landings leave no trace.
    """
    checkpoint_root(spark)
    current_table = os.path.join(out, "current", "login")
    hourly_table = os.path.join(out, "hourly_logins")

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch_spark = batch.sparkSession
        touched = batch.select("ds").distinct()
        before = _read(batch_spark, current_table, batch.schema)
        old_dates = (before.join(touched, "ds", "left_semi")
                           .select(F.to_date("login_time").alias("on"))
                     if before is not None else None)
        new_dates = batch.select(F.to_date("login_time").alias("on"))
        dates = _affected_dates(new_dates if old_dates is None else new_dates.unionByName(old_dates),
                                os.path.join(out, "affected", "login"), batch_id)
        merge_landing(batch, current_table)
        logins = batch_spark.read.format(FMT).schema(batch.schema).load(current_table)
        affected = logins.join(dates, F.to_date("login_time") == F.col("on"), "left_semi")
        windows = affected.groupBy(F.window("login_time", "1 hour").alias("w"), "device").agg(
            F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users"))
        out_rows = windows.select(F.col("w.start").alias("window_start"),
                                  F.col("w.end").alias("window_end"), "device", "logins",
                                  "users", F.to_date(F.col("w.start")).alias("ds"))
        markers = dates.select(*[F.lit(None).cast(t).alias(c) for c, t in (
            ("window_start", "timestamp_ntz"), ("window_end", "timestamp_ntz"),
            ("device", "string"), ("logins", "bigint"), ("users", "bigint"))],
            F.col("on").alias("ds"))
        out_rows = out_rows.unionByName(markers).checkpoint(eager=True)
        write_daily(out_rows, hourly_table, fmt=FMT)

    _run(read_stream(spark, source, schema), handler,
         os.path.join(out, "progress", "hourly_logins")).awaitTermination()
    return hourly_table


# -- views joined to checkouts -------------------------------------------------

JOIN_BAND = (300, 900)  # seconds: checkout 5 to 15 minutes after the view


def view_checkout_pairs(views: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Every (carted view, checkout) pair of a user within the time band."""
    carted = views.filter(F.col("added_to_cart") == F.lit(True))
    pairs = band_join(carted.select("ds", "user_id", "view_time", "product_id"),
                      checkouts.select("user_id", "checkout_time", "items_in_cart",
                                       "total_value"),
                      "user_id", "view_time", "checkout_time", *JOIN_BAND)
    return pairs.select("ds", "user_id", "view_time", "product_id", "checkout_time",
                        "items_in_cart", "total_value")


def view_checkout_stream(spark: SparkSession, sources: Mapping[str, str],
                         schemas: Mapping[str, StructType], out: str) -> str:
    """Maintain all view-checkout pairs of current rows, by the view's day.

    A landing of checkouts can add or remove pairs of views a little earlier,
    whatever day these were landed for.  So the pairs of all view days are
    computed anew that hold a view on a date with such checkouts among the
    new rows or the rows they replace.
    """
    checkpoint_root(spark)
    tables = {f: os.path.join(out, "current", f) for f in ("product", "checkout")}
    pairs_table = os.path.join(out, "view_checkout_pairs")
    stream = None
    for feed in tables:  # one stream with a column per feed, so that updates never race
        s = read_stream(spark, sources[feed], schemas[feed])
        s = s.select(*[(F.struct(*schemas[f].fieldNames()) if f == feed else F.lit(None).cast(schemas[f])).alias(f)
                       for f in tables])
        stream = s if stream is None else stream.unionByName(s)

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch_spark = batch.sparkSession
        affected = None
        for feed in ("product", "checkout"):
            rows = batch.filter(F.col(feed).isNotNull()).select(f"{feed}.*")
            if rows.isEmpty():
                continue
            days = rows.select("ds").distinct()
            if feed == "checkout":
                replaced = _read(batch_spark, tables[feed], schemas[feed])
                times = rows.select("checkout_time")
                if replaced is not None:
                    times = times.unionByName(replaced.join(days, "ds", "left_semi").select("checkout_time"))
                dates = _affected_dates(times.select(F.explode(F.array(*[
                    F.to_date(F.col("checkout_time") - F.expr(f"INTERVAL {s} SECONDS")) for s in JOIN_BAND]))
                    .alias("on")), os.path.join(out, "affected", "checkout"), batch_id)
            merge_landing(rows, tables[feed])
            if feed == "checkout":
                viewed = _read(batch_spark, tables["product"], schemas["product"])
                if viewed is None:
                    continue
                days = viewed.withColumn("on", F.to_date("view_time")).join(dates, "on", "left_semi") \
                             .select("ds").distinct()
            affected = days if affected is None else affected.unionByName(days)
        if affected is None:
            return
        affected = affected.distinct().checkpoint(eager=True)
        current = {f: _read(batch_spark, t, schemas[f]) for f, t in tables.items()}
        if current["product"] is None or current["checkout"] is None:
            return
        views = current["product"].join(affected, "ds", "left_semi")
        pairs = view_checkout_pairs(views, current["checkout"])
        write_daily(pairs.unionByName(_markers(affected, pairs.schema)), pairs_table, fmt=FMT)

    _run(stream, handler, os.path.join(out, "progress", "view_checkout")).awaitTermination()
    return pairs_table


def _markers(days: DataFrame, schema: StructType) -> DataFrame:
    """One all-NULL row per day, so a day whose result became empty is
    still rewritten; readers drop these rows."""
    return days.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields if f.name != "ds"], "ds")


def read_result(spark: SparkSession, table: str, marker_col: str | None = None) -> DataFrame:
    """Read a result table, leaving out day markers (NULL ``marker_col``)."""
    df = spark.read.format(FMT).load(table)
    return df if marker_col is None else df.filter(F.col(marker_col).isNotNull())
