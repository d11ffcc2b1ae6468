"""Query plans over the raw feed-service responses in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import responses
from ..sources.layers import LayerStore
from ..sources.tables import RESPONSES_TABLE, read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESPONSES_TABLE)


def response_validation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Set unusable responses aside in a quarantine table and classify all of them."""
    raw = _responses(spark, root)
    LayerStore(spark, scratch_path(spark, "responses")).write(responses.quarantined(raw), "quarantine", "responses")
    return responses.validate(raw)


def response_logins_plan(spark: SparkSession, root: str) -> DataFrame:
    return responses.records(_responses(spark, root), "login")


def response_views_plan(spark: SparkSession, root: str) -> DataFrame:
    return responses.records(_responses(spark, root), "product")


def response_checkouts_plan(spark: SparkSession, root: str) -> DataFrame:
    return responses.records(_responses(spark, root), "checkout")


def section_counts_plan(spark: SparkSession, root: str) -> DataFrame:
    return responses.section_counts(_responses(spark, root))


def snapshot_candidates_plan(spark: SparkSession, root: str) -> DataFrame:
    """The responses a snapshot save would keep, without saving them."""
    return responses.snapshots(_responses(spark, root))
