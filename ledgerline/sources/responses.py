"""Raw feed-service responses: validation, section counts and typed records.

Each response row holds the endpoint, the HTTP status and the raw body
text.  Bodies are parsed once with ``try_parse_json`` into Spark's VARIANT
type, which rejects truncated or otherwise invalid JSON as NULL; shapes and
fields are then read with variant expressions.  Everything stays inside
Spark SQL expressions: no Python parsing, and a large batch of responses is
spread over tasks like any other table.

Envelope responses (``/getAll``) are objects with arrays ``login_users``,
``checkout_users`` and ``product_page_users`` (older responses name the
middle one ``product_users``); the three feed endpoints return one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .http_feed import fetch_envelopes
from .layers import path_exists

ENVELOPE = "/getAll"
FEED_ENDPOINTS = {"/loginUsers": "login", "/productUsers": "product",
                  "/checkoutUsers": "checkout"}
ENVELOPE_SECTIONS = {"login": ["login_users"],
                     "product": ["product_page_users", "product_users"],
                     "checkout": ["checkout_users"]}

LOGIN_RECORD = [("user_id", "string"), ("login_time", "timestamp_ntz"), ("device", "string"),
                ("browser", "string"), ("referrer", "string"), ("session_duration", "int"),
                ("geo_location", "string"), ("is_new_user", "boolean")]
VIEW_RECORD = [("user_id", "string"), ("view_time", "timestamp_ntz"), ("product_id", "int"),
               ("time_on_page", "int"), ("scroll_depth_percent", "int"),
               ("clicked_recommendations", "int"), ("added_to_wishlist", "boolean"),
               ("added_to_cart", "boolean")]
CHECKOUT_RECORD = [("user_id", "string"), ("checkout_time", "timestamp_ntz"),
                   ("items_in_cart", "int"), ("total_value", "double"),
                   ("payment_method", "string"), ("coupon_used", "boolean"),
                   ("abandoned_cart", "boolean")]
RECORDS = {"login": LOGIN_RECORD, "product": VIEW_RECORD, "checkout": CHECKOUT_RECORD}

MAX_BODY_BYTES = (128 << 20) - 1024
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _section(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _section_array(v: Column, names: list[str]) -> Column:
    """The first of ``names`` that holds an array, as ``array<variant>``."""
    return F.coalesce(*[F.try_variant_get(v, f"$.{n}", "array<variant>") for n in names])


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body in column ``doc`` (NULL if invalid).

    The body is parsed as the first of two elements of an array, so that text
    after a complete value makes it invalid.  Repeated fields are valid JSON;
    the last one counts.  A body larger than a parsed value can be stops the
    run with an error.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.hex(F.xxhash64("body"))  # a mark that the body cannot hold by chance
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), end, F.lit('"]')))
    complete = (F.size(F.try_variant_get(framed, "$", "array<variant>")) == 2) \
        & (F.try_variant_get(framed, "$[1]", "string") == end)
    doc = F.when(F.octet_length("body") > MAX_BODY_BYTES, F.raise_error(F.lit("a response body exceeds 128 MiB"))
                 .cast("variant")).when(complete, F.try_variant_get(framed, "$[0]", "variant"))
    return responses.withColumn("doc", doc)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Parsed responses with column ``outcome``: ok, malformed or http_error."""
    df = parsed(responses)
    doc = F.col("doc")
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    arrays = {feed: _section_array(doc, names) for feed, names in ENVELOPE_SECTIONS.items()}
    envelope_ok = is_object & arrays["login"].isNotNull() & arrays["product"].isNotNull() \
        & arrays["checkout"].isNotNull()
    endpoint = F.col("endpoint")
    shape_ok = (F.when(endpoint == ENVELOPE, envelope_ok)
                 .when(endpoint.isin(*FEED_ENDPOINTS), _is_array(doc))
                 .otherwise(F.lit(False)))
    outcome = (F.when(F.col("status_code") != 200, "http_error")
                .when(doc.isNull() | ~shape_ok, "malformed")
                .otherwise("ok"))
    return df.withColumn("outcome", outcome)


def validate(responses: DataFrame) -> DataFrame:
    """Classify every response as ``ok``, ``malformed`` or ``http_error``.

    For ``ok`` responses the element counts of the carried sections are
    given; sections an endpoint does not carry are NULL.
    """
    df = with_outcome(responses)
    doc = F.col("doc")
    endpoint = F.col("endpoint")
    arrays = {feed: _section_array(doc, names) for feed, names in ENVELOPE_SECTIONS.items()}
    ok = F.col("outcome") == "ok"
    whole = F.try_variant_get(doc, "$", "array<variant>")
    counts = {}
    for feed in ENVELOPE_SECTIONS:
        own = [e for e, f in FEED_ENDPOINTS.items() if f == feed][0]
        size = (F.when(endpoint == ENVELOPE, F.size(arrays[feed]))
                 .when(endpoint == own, F.size(whole)))
        counts[feed] = F.when(ok, size).cast("bigint")
    return df.select("response_id", "endpoint", "status_code", "outcome",
                     counts["login"].alias("login_count"),
                     counts["product"].alias("product_count"),
                     counts["checkout"].alias("checkout_count"))


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses whose outcome is not ``ok``, with the outcome."""
    return (with_outcome(responses).filter(F.col("outcome") != "ok")
                                   .select(*responses.columns, "outcome"))


def _usable(responses: DataFrame) -> DataFrame:
    return with_outcome(responses).filter(F.col("outcome") == "ok")


def records(responses: DataFrame, feed: str) -> DataFrame:
    """One typed row per record of ``feed`` in usable responses.

    Rows carry ``response_id`` and ``position`` (0-based index in its
    array).  A missing field or JSON null reads as NULL.  Checkout records
    also get ``value_present``: true only when ``total_value`` is a number.
    """
    df = _usable(responses)
    own = [e for e, f in FEED_ENDPOINTS.items() if f == feed][0]
    arr = (F.when(F.col("endpoint") == ENVELOPE, _section_array(F.col("doc"), ENVELOPE_SECTIONS[feed]))
            .when(F.col("endpoint") == own, F.try_variant_get(F.col("doc"), "$", "array<variant>")))
    elems = df.select("response_id", F.posexplode(arr).alias("position", "e"))
    cols = []
    for name, typ in RECORDS[feed]:
        if typ == "timestamp_ntz":
            c = F.try_variant_get("e", f"$.{name}", "string").try_cast("timestamp_ntz")
        else:
            c = F.try_variant_get("e", f"$.{name}", typ)
        if feed == "checkout" and name == "total_value":
            is_number = F.coalesce(
                F.schema_of_variant(_section(F.col("e"), name)).rlike(_NUMBER_TYPES), F.lit(False))
            cols.append(F.when(is_number, c).alias(name))
            cols.append(is_number.alias("value_present"))
            continue
        cols.append(c.alias(name))
    return elems.select("response_id", F.col("position").cast("int").alias("position"), *cols)


def section_counts(responses: DataFrame) -> DataFrame:
    """One row per top-level field of every valid object body.

    ``record_count`` is the number of elements when the value is an array,
    else NULL with ``skipped`` true.  Field names are kept as written.
    """
    df = parsed(responses.filter(F.col("status_code") == 200))
    fields = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    exploded = df.select("response_id", F.explode(fields).alias("section", "value"))
    as_array = F.try_variant_get(F.col("value"), "$", "array<variant>")
    count = F.when(as_array.isNotNull(), F.size(as_array)).cast("bigint")
    return exploded.select("response_id", "section", count.alias("record_count"),
                           as_array.isNull().alias("skipped"))


def snapshots(responses: DataFrame) -> DataFrame:
    """Successful, valid envelope responses named by their fetch second (UTC)."""
    df = parsed(responses)
    keep = ((F.col("endpoint") == ENVELOPE) & (F.col("status_code") == 200)
            & F.col("doc").isNotNull())
    utc_wall = F.expr("convert_timezone(current_timezone(), 'UTC', CAST(fetched_at AS TIMESTAMP_NTZ))")
    return df.filter(keep).select("response_id",
                                  F.date_format(utc_wall, "yyyyMMdd_HHmmss").alias("snapshot"),
                                  "body")


def save_snapshots(responses: DataFrame, dest: str) -> int:
    """Append new snapshots under ``dest``, partitioned by snapshot name.

    Responses already saved (by ``response_id``) are skipped, so saving the
    same responses twice changes nothing, and earlier snapshots are never
    overwritten.  Returns the number of newly saved responses.
    """
    spark = responses.sparkSession
    new = snapshots(responses)
    if path_exists(spark, dest):
        saved = read_snapshots(spark, dest).select("response_id")
        new = new.join(saved, "response_id", "left_anti")
    new = new.cache()
    n = new.count()
    if n:
        new.write.mode("append").partitionBy("snapshot").json(dest)
    new.unpersist()
    return n


def read_snapshots(spark: SparkSession, dest: str) -> DataFrame:
    """Saved snapshots: response id, snapshot name and the exact body."""
    schema = "response_id BIGINT, body STRING, snapshot STRING"
    return (spark.read.schema(schema).option("basePath", dest).json(dest)
                 .select("response_id", "snapshot", "body"))


def save_envelopes(requests: DataFrame, base_url: str, dest: str, **options) -> DataFrame:
    """Request the full envelope for every row of ``requests`` and save the good answers.

    ``options`` are those of ``fetch_envelopes``.  Answers are written down
    once, since a service may answer differently the next time, and then
    saved as snapshots.  Returns ``response_id, saved, snapshot, body`` per
    request, read back from the snapshots.
    """
    spark = requests.sparkSession
    save_snapshots(stored(fetch_envelopes(requests, base_url, **options), "envelopes"), dest)
    kept = read_snapshots(spark, dest) if path_exists(spark, dest) else \
        spark.createDataFrame([], "response_id long, snapshot string, body string")
    return requests.select("response_id").join(kept, "response_id", "left") \
                   .select("response_id", F.col("snapshot").isNotNull().alias("saved"), "snapshot", "body")
