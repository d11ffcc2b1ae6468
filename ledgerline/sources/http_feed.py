"""Fetching the clickstream feeds from the authenticated HTTP feed service.

``FeedServiceSource`` is a Python data source: the driver plans one input
partition per (endpoint, day) request and executors perform the requests,
so many days are fetched in parallel and no response passes through the
driver.  Each request POSTs ``{"start_date", "end_date"[, "limit"]}`` as
JSON with the caller's headers; the row keeps the endpoint, the requested
day, the HTTP status, the raw body and the fetch time, the same shape as
stored raw responses, so the response parsers apply unchanged.

HTTP calls are not repeatable (the service may return new data on every
call, and Spark may rerun a task), so a fetch should be landed once and all
later work should read the landed copy.  Credentials are passed in by the
caller and never logged or stored in the rows.

The transport is replaceable: any picklable callable
``transport(url, payload, headers, timeout) -> (status, body)``.  The
default uses ``urllib`` from the standard library.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

# This module needs only pyspark, pyarrow and the standard library on executors, so
# its reader classes are shipped by value and the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_ENDPOINTS = ("/loginUsers", "/productUsers", "/checkoutUsers")
DEFAULT_TIMEOUT = 30.0

RESPONSE_SCHEMA = StructType([
    StructField("endpoint", StringType()),
    StructField("ds", DateType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
])

ENVELOPE_ANSWERS = "response_id long, endpoint string, status_code int, body string, fetched_at timestamp"

Transport = Callable[[str, dict, Mapping[str, str], float], tuple[int, str | None]]


def urllib_transport(url: str, payload: dict, headers: Mapping[str, str],
                     timeout: float) -> tuple[int, str | None]:
    """POST ``payload`` as JSON; return the status and the body text."""
    data = json.dumps(payload).encode("utf-8")
    request = urllib.request.Request(url, data=data, method="POST",
                                     headers={"Content-Type": "application/json", **headers})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body


class MappingTransport:
    """Canned responses keyed by (endpoint, ISO day); 404 for anything else.

    Useful for replays of stored responses and for tests; it is shipped to
    executors with the reader.
    """

    def __init__(self, responses: Mapping[tuple[str, str], tuple[int, str | None]]):
        self.responses = dict(responses)

    def __call__(self, url: str, payload: dict, headers: Mapping[str, str],
                 timeout: float) -> tuple[int, str | None]:
        endpoint = "/" + url.rstrip("/").rsplit("/", 1)[-1]
        return self.responses.get((endpoint, payload["start_date"]),
                                  (404, '{"detail": "not found"}'))


class FeedRequest(InputPartition):
    def __init__(self, endpoint: str, day: dt.date):
        super().__init__((endpoint, day.isoformat()))
        self.endpoint = endpoint
        self.day = day


class FeedServiceReader(DataSourceReader):
    def __init__(self, base_url: str, endpoints: Sequence[str], days: Sequence[dt.date],
                 headers: Mapping[str, str], transport: Transport, timeout: float,
                 limit: int | None):
        self.base_url = base_url.rstrip("/")
        self.endpoints = list(endpoints)
        self.days = list(days)
        self.headers = dict(headers)
        self.transport = transport
        self.timeout = timeout
        self.limit = limit

    def partitions(self) -> list[InputPartition]:
        return [FeedRequest(e, d) for d in self.days for e in self.endpoints]

    def read(self, partition: FeedRequest) -> Iterator[tuple]:
        payload = {"start_date": partition.day.isoformat(), "end_date": partition.day.isoformat()}
        if self.limit is not None:
            payload["limit"] = self.limit
        status, body = self.transport(self.base_url + partition.endpoint, payload,
                                      self.headers, self.timeout)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        yield (partition.endpoint, partition.day, int(status), body, fetched_at)


def make_source(base_url: str, endpoints: Sequence[str], days: Iterable[dt.date],
                headers: Mapping[str, str] | None = None, transport: Transport | None = None,
                timeout: float = DEFAULT_TIMEOUT, limit: int | None = None) -> type[DataSource]:
    """A data source class bound to one fetch; register it and read it."""
    bound = dict(base_url=base_url, endpoints=tuple(endpoints), days=tuple(sorted(set(days))),
                 headers=dict(headers or {}), transport=transport or urllib_transport,
                 timeout=timeout, limit=limit)

    class FeedServiceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "ledgerline_feed_service"

        def schema(self) -> StructType:
            return RESPONSE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return FeedServiceReader(**bound)

    return FeedServiceSource


def fetch_feeds(spark: SparkSession, base_url: str, days: Iterable[dt.date],
                endpoints: Sequence[str] = FEED_ENDPOINTS,
                headers: Mapping[str, str] | None = None, transport: Transport | None = None,
                timeout: float = DEFAULT_TIMEOUT, limit: int | None = None) -> DataFrame:
    """Raw responses of one request per endpoint and day."""
    source = make_source(base_url, endpoints, days, headers, transport, timeout, limit)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()


def fetch_envelopes(requests: DataFrame, base_url: str, headers: Mapping[str, str] | None = None,
                    transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
                    endpoint: str = "/getAll", at_once: int = 8) -> DataFrame:
    """One request per row of ``response_id, start_date, end_date, row_limit``, ``at_once`` at a time.

    NULL dates and limits are not sent.  The id goes along as
    ``X-Request-ID``, so that the service's log can be matched.  A request
    that gets no answer has a NULL status; the others go on.  A transport may
    add the time of the answer to status and body.
    """
    transport, url = transport or urllib_transport, base_url.rstrip("/") + endpoint

    def ask(batches):
        for batch in batches:
            answers = []
            for row in batch.to_pylist():
                days = {k: row[k].isoformat() for k in ("start_date", "end_date") if row[k] is not None}
                payload = days | ({} if row["row_limit"] is None else {"limit": row["row_limit"]})
                try:
                    answer = transport(url, payload, {**(headers or {}), "X-Request-ID": str(row["response_id"])}, timeout)
                except OSError:  # no connection, or no answer in time
                    answer = None, None
                status, body, at = (*answer, dt.datetime.now(dt.timezone.utc))[:3]
                answers.append((row["response_id"], endpoint, status, body, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*answers) if answers else [[]] * 5, (
                    pa.int64(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC")))],
                ["response_id", "endpoint", "status_code", "body", "fetched_at"])

    return requests.select("response_id", "start_date", "end_date", "row_limit").repartition(at_once) \
                   .mapInArrow(ask, ENVELOPE_ANSWERS)


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses with a 4xx or 5xx status, which a daily run treats as errors."""
    return responses.filter((responses.status_code >= 400) | responses.status_code.isNull())
