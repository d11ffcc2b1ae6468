"""The daily retail refresh: readiness, bronze, silver, gold and exports.

Layers communicate through storage: silver is built from the bronze tables
just written and gold from the silver tables, so each layer's plan starts
from a scan and lineage never spans the whole refresh.  Every write replaces a
table whole, so a rerun after a failed or stopped run rebuilds every layer from
the inputs.  Counts are of the rows actually written.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ..session import stored
from ..sources.layers import LayerStore, export_table, has_data_files, schema_differences
from ..sources.tables import read_extract
from . import audits, marts
from .silver import JudgedSilver, run_timestamp, stamp

RETAIL_INPUTS = ("customers", "products", "orders", "payments")

COUNT_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("row_count", LongType())])
LAYER_COUNT_SCHEMA = StructType([StructField("layer", StringType()),
                                 StructField("table_name", StringType()),
                                 StructField("row_count", LongType())])


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNT_SCHEMA)


def is_readable(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds finished data whose schema can be read."""
    if not has_data_files(spark, path):
        return False
    try:
        return bool(read_extract(spark, path).columns)
    except (PySparkException, Py4JJavaError):
        return False


def input_readiness(spark: SparkSession, inputs: Mapping[str, str]) -> DataFrame:
    """One row per expected input: present when it holds a readable data file."""
    present = {name: is_readable(spark, path) for name, path in inputs.items()}
    ready = all(present.values())
    schema = StructType([StructField("input_name", StringType()),
                         StructField("present", BooleanType()),
                         StructField("ready", BooleanType())])
    return spark.createDataFrame([(n, p, ready) for n, p in present.items()], schema)


def wait_for_inputs(spark: SparkSession, inputs: Mapping[str, str], poll_seconds: float = 30,
                    timeout_seconds: float = 300) -> DataFrame:
    """Poll until every input is present or the wait runs out."""
    deadline = time.monotonic() + timeout_seconds
    while True:
        missing = [n for n, p in inputs.items() if not is_readable(spark, p)]
        if not missing or time.monotonic() >= deadline:
            return input_readiness(spark, inputs)
        time.sleep(min(poll_seconds, max(0.0, deadline - time.monotonic())))


def ingest_bronze(store: LayerStore, raw: Mapping[str, DataFrame],
                  run_at: dt.datetime) -> dict[str, int]:
    """Land every raw row with ``_ingestion_timestamp``; keep stored schemas."""
    return {name: store.write_checked(stamp(df, "_ingestion_timestamp", run_at), "bronze", name)
            for name, df in raw.items()}


def bronze_schema_report(store: LayerStore, raw: Mapping[str, DataFrame],
                         run_at: dt.datetime) -> DataFrame:
    """Compare each incoming stamped table with the stored bronze schema.

    ``refused`` tells whether the table would be kept out for any of its columns.
    """
    rows = []
    for name, df in raw.items():
        incoming = stamp(df, "_ingestion_timestamp", run_at).schema
        kept = store.read("bronze", name).schema if store.exists("bronze", name) else incoming
        found = schema_differences(incoming, kept)
        refused = any(status in ("new", "retyped") for *_, status in found)
        rows += [(name, *difference, refused) for difference in found]
    schema = StructType([StructField("table_name", StringType()),
                         StructField("column_name", StringType()),
                         StructField("stored_type", StringType()),
                         StructField("incoming_type", StringType()),
                         StructField("status", StringType()),
                         StructField("refused", BooleanType())])
    return store.spark.createDataFrame(rows, schema)


def build_silver(store: LayerStore, run_at: dt.datetime) -> dict[str, int]:
    """Write the four silver tables, the quarantine and the stage counts.

    Intermediates that are silver tables but for the stamp are written as
    such at once, and later steps read them there.
    """
    bronze = {name: store.read("bronze", name) for name in RETAIL_INPUTS}
    counts = dict.fromkeys(RETAIL_INPUTS, 0)
    finished = {"clean_customers": "customers", "clean_products": "products", "payments_with_known_order": "payments"}

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name not in finished:
            store.write(df, "staging", name)
            return store.read("staging", name)
        table = finished[name]
        counts[table] = store.write(stamp(df, "silver_processed_at", run_at), "silver", table)
        return store.read("silver", table)

    silver = JudgedSilver(bronze["customers"], bronze["products"], bronze["orders"],
                          bronze["payments"], run_at=run_at, keep=keep)
    counts["orders"] = store.write(silver.silver_orders(), "silver", "orders")
    for name, rows in audits.quarantined_rows(silver).items():
        store.write(rows, "quarantine", name, partition_by=("reason",))
    store.write(audits.stage_counts(silver), "audit", "stage_counts")
    payments = {r.stage: r.row_count for r in store.read("audit", "stage_counts").filter("table_name = 'payments'").collect()}
    counts["invalid_payments"] = payments["clean"] - payments["known_order"]
    return counts


def build_gold(store: LayerStore, show: bool = False) -> dict[str, int]:
    """Write the six gold marts from the stored silver orders and payments.

    With ``show`` the previews of the stored marts are printed.
    """
    gold = marts.gold_marts(store.read("silver", "orders"), store.read("silver", "payments"))
    counts = {name: store.write(df, "gold", name) for name, df in gold.items()}
    if show:
        for name, preview in gold_previews(store).items():
            print(name)
            preview.show(truncate=False)
    return counts


def gold_previews(store: LayerStore) -> dict[str, DataFrame]:
    """The earliest days, top products and top customers of the stored marts."""
    return {"top_days": marts.top_days(store.read("gold", "daily_sales")),
            "top_products": marts.top_products(store.read("gold", "product_performance")),
            "top_customers": marts.top_customers(store.read("gold", "customer_analytics"))}


def export_gold(store: LayerStore, dest: str, files: int | None = 1) -> dict[str, int]:
    return {name: export_table(store.read("gold", name), f"{dest}/{name}", files)
            for name in marts.GOLD_MARTS}


def export_silver(store: LayerStore, dest: str, prefix: str = "silver_",
                  files: int | None = 1) -> dict[str, int]:
    return {prefix + name: export_table(store.read("silver", name), f"{dest}/{prefix}{name}", files)
            for name in RETAIL_INPUTS}


def retail_daily_refresh(spark: SparkSession, inputs: Mapping[str, str], store_root: str | LayerStore,
                         retries: int = 2, poll_seconds: float = 30,
                         timeout_seconds: float = 300,
                         run_at: dt.datetime | None = None) -> DataFrame:
    """Check inputs, then refresh bronze, silver and gold; return written counts.

    Fails without writing when an input is still missing after the wait.  A
    failed attempt is retried up to ``retries`` times; every attempt rebuilds
    all layers from the inputs with one run timestamp.
    """
    readiness = wait_for_inputs(spark, inputs, poll_seconds, timeout_seconds)
    missing = [r["input_name"] for r in readiness.collect() if not r["present"]]
    if missing:
        raise FileNotFoundError(f"retail inputs missing: {missing}")
    run_at = run_at or run_timestamp()
    store = store_root if isinstance(store_root, LayerStore) else LayerStore(spark, store_root)
    for attempt in range(retries + 1):
        try:
            raw = {name: read_extract(spark, inputs[name]) for name in RETAIL_INPUTS}
            bronze = ingest_bronze(store, raw, run_at)
            silver = build_silver(store, run_at)
            gold = build_gold(store)
            break
        except Exception:
            if attempt == retries:
                raise
    rows = ([("bronze", k, v) for k, v in bronze.items()]
            + [("silver", k, v) for k, v in silver.items() if k != "invalid_payments"]
            + [("gold", k, v) for k, v in gold.items()])
    return spark.createDataFrame(rows, LAYER_COUNT_SCHEMA)


def merge_daily_sales(store: LayerStore, orders: DataFrame, batch: DataFrame,
                      name: str = "daily_sales_incremental") -> int:
    """Recompute the days a batch touches and replace only their rows.

    ``orders`` holds every silver order known after the batch arrived.  The
    mart is stored in parts by the month of ``order_day`` (undated orders in
    one of their own), and months the batch does not touch keep their files.
    Within a touched month the stored rows of other days are carried over as
    they are.  Merging the same batch twice gives the same mart.  Returns the
    number of days replaced.
    """
    days = stored(batch.select(F.col("order_date").alias("day")).distinct(), "touched-days")
    rows = marts.daily_sales(orders.join(days, F.col("order_date").eqNullSafe(F.col("day")), "left_semi"))
    if store.exists("gold", name):
        others = (read_daily_sales(store, name)
                  .join(days.select(month_of("day")).distinct(), month_of("order_day") == F.col("month"), "left_semi")
                  .join(days, F.col("order_day").eqNullSafe(F.col("day")), "left_anti"))
        rows = rows.unionByName(others)
    months = [r.month for r in days.select(month_of("day")).distinct().collect()]
    store.write_parts(rows.withColumn("month", month_of("order_day")), "gold", name, "month", months)
    return days.count()


def month_of(day: str) -> Column:
    """The month of a date column as text, for tables cut by it."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("undated")).alias("month")


def read_daily_sales(store: LayerStore, name: str = "daily_sales_incremental") -> DataFrame:
    return store.read("gold", name)
