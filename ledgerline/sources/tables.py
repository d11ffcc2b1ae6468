"""Reading the raw input tables of a refresh by name.

Each input is a Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files).  Reads are lazy: the scan only touches the columns and row
groups a plan needs, so filters and projections reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RETAIL_TABLES = {
    "customers": "retail_customers",
    "products": "retail_products",
    "orders": "retail_orders",
    "payments": "retail_payments",
}

FEED_TABLES = {
    "login": "login_events",
    "product": "page_views",
    "checkout": "checkout_events",
}

RESPONSES_TABLE = "feed_responses"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_retail(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw retail tables keyed customers, products, orders, payments."""
    return {short: read_table(spark, root, name) for short, name in RETAIL_TABLES.items()}


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three landed feed tables keyed login, product, checkout."""
    return {short: read_table(spark, root, name) for short, name in FEED_TABLES.items()}


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw retail extract: CSV with a header line when named ``.csv``, else Parquet.

    A CSV extract gives the same types as a Parquet one: ids are whole
    numbers, everything else is text.  An id that is no number stops the read.
    """
    if not path.rstrip("/").endswith(".csv"):
        return spark.read.parquet(path)
    df = read_csv(spark, path)
    return df.select(*[_whole_number(c).alias(c) if c.endswith("_id") else F.col(c) for c in df.columns])


def _whole_number(name: str) -> Column:
    number, text = F.col(name).try_cast("bigint"), F.col(name)
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), text)).cast("bigint")
    return F.when(text.isNotNull() & number.isNull(), wrong).otherwise(number)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a raw CSV extract with a header row.

    Quoted values may hold line breaks, commas and doubled quotes, and every
    value comes back as it was, outer spaces included; an empty cell, quoted
    or not, is NULL.  A file is read by one task, so large extracts should
    come in several files.

    With ``schema`` (a ``StructType`` or DDL string) the columns are typed as
    declared; without it every column is read as text, the way the cleaning
    rules expect dirty numbers and dates.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    df = (reader if schema is None else reader.schema(schema)).csv(path)
    return df.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
