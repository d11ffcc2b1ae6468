"""Streaming jobs: restart from checkpoints, late landings, equality with batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ledgerline.plans import clickstream as click_plans
from ledgerline.plans import streams as stream_plans
from ledgerline.streaming import feeds as streams

from .compare import assert_matches
from ledgerline.clickstream import reference_sql as click_sql

D1, D2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
EARLY, LATE, LATER = (dt.datetime(2026, 7, 2, 0, 5), dt.datetime(2026, 7, 2, 9, 0),
                      dt.datetime(2026, 7, 9, 0, 5))
SCHEMA = ("ds date, fetched_at timestamp, user_id string, checkout_time timestamp_ntz, "
          "items_in_cart int, total_value double, payment_method string, coupon_used boolean, "
          "abandoned_cart boolean")


def _row(ds, fetched, user, minute, value):
    return (ds, fetched, user, dt.datetime(ds.year, ds.month, ds.day, 12, minute), 1, value,
            "upi", False, False)


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_totals_follow_later_landings_across_restarts(spark, scratch):
    src = tempfile.mkdtemp(prefix="stream-src-", dir=scratch)
    out = tempfile.mkdtemp(prefix="stream-out-", dir=scratch)
    landing = os.path.join(src, "landings")
    os.makedirs(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, landing, "a", [_row(D1, LATE, "u1", 1, 10.0), _row(D1, LATE, "u1", 1, 10.0),
                                _row(D1, LATE, "u2", 2, None), _row(D2, EARLY, "u3", 3, 5.0)])

    def run():
        table = streams.checkout_totals_stream(spark, landing + "/*", schema, out)
        return {r.ds: (r.checkouts, r.total) for r in streams.read_result(spark, table).collect()}

    assert run() == {D1: (2, 10.0), D2: (1, 5.0)}
    # An older landing of D1 arrives late: nothing changes.
    _drop(spark, landing, "b", [_row(D1, EARLY, "u9", 9, 1000.0)])
    assert run() == {D1: (2, 10.0), D2: (1, 5.0)}
    # A later backfill of D2 replaces the day whole, even with fewer rows.
    _drop(spark, landing, "c", [_row(D2, LATER, "u4", 4, 7.5)])
    assert run() == {D1: (2, 10.0), D2: (1, 7.5)}
    # A restart with no new files repeats nothing.
    assert run() == {D1: (2, 10.0), D2: (1, 7.5)}


def test_stream_results_equal_batch(spark, small_root):
    batch = sorted(tuple(r) for r in click_plans.land_feed_days_plan(spark, small_root).collect())
    streamed = sorted(tuple(r) for r in
                      stream_plans.stream_feed_landing_plan(spark, small_root).collect())
    assert streamed == batch
    gate_batch = sorted((r.ds, round(r.total, 6), r.route)
                        for r in click_plans.checkout_gate_plan(spark, small_root).collect())
    gate_stream = sorted((r.ds, round(r.total, 6), r.route)
                         for r in stream_plans.stream_checkout_gate_plan(spark, small_root).collect())
    assert gate_stream == gate_batch


def test_stream_joins_and_windows_match_reference(spark, small_root):
    assert_matches(stream_plans.stream_view_checkout_join_plan(spark, small_root),
                   click_sql.STREAM_VIEW_CHECKOUT_JOIN_SQL, small_root)
    assert_matches(stream_plans.stream_hourly_logins_plan(spark, small_root),
                   click_sql.STREAM_HOURLY_LOGINS_SQL, small_root)
    assert_matches(stream_plans.stream_checkout_totals_plan(spark, small_root),
                   click_sql.STREAM_CHECKOUT_TOTALS_SQL, small_root)


def test_replaced_login_dates_survive_a_stop_within_a_batch(spark, scratch, monkeypatch):
    src = tempfile.mkdtemp(prefix="stream-src-", dir=scratch)
    out = tempfile.mkdtemp(prefix="stream-out-", dir=scratch)
    columns = "ds date, fetched_at timestamp, user_id string, login_time timestamp_ntz, device string"
    schema = spark.createDataFrame([], columns).schema

    def land(name, fetched, day):
        rows = [(D1, fetched, "u1", dt.datetime(2026, 7, day, 12, 30), "phone")]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(os.path.join(src, name))

    def run():
        table = streams.hourly_logins_stream(spark, src + "/*", schema, out)
        return {r.window_start for r in streams.read_result(spark, table, "window_start").collect()}

    land("a", EARLY, 1)
    assert run() == {dt.datetime(2026, 7, 1, 12)}
    # The new landing moves the login to another date; the job stops before it writes the windows.
    land("b", LATER, 5)
    write = streams.write_daily

    def stops(df, path, **options):
        if path.endswith("hourly_logins"):
            raise OSError("stopped")
        write(df, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "write_daily", stops)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert run() == {dt.datetime(2026, 7, 5, 12)}


def test_joined_pairs_are_written_once(spark, small_root, monkeypatch):
    frames, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: frames.append(df.columns) or checkpoint(df, eager))
    assert stream_plans.stream_view_checkout_join_plan(spark, small_root).count() > 0
    assert frames and all(columns == ["ds"] for columns in frames)
