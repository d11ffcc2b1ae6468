"""Validating and unpacking raw feed-service responses.

The bodies below are made up for the test: a few users and events in the
shape the service returns, plus truncated, empty and error responses.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ledgerline.session import scratch_path
from ledgerline.sources import responses
from ledgerline.sources.tables import read_table

LOGIN = {"user_id": "user_1", "login_time": "2026-07-01T10:00:00", "device": "mobile",
         "browser": "Chrome", "referrer": "ad", "session_duration": 40, "geo_location": "IN",
         "is_new_user": True}
VIEW = {"user_id": "user_1", "view_time": "2026-07-01T10:05:00", "product_id": 1234,
        "time_on_page": 30, "scroll_depth_percent": 50, "clicked_recommendations": 1,
        "added_to_wishlist": False, "added_to_cart": True}
CHECKOUT = {"user_id": "user_1", "checkout_time": "2026-07-01T10:15:00", "items_in_cart": 2,
            "total_value": 99.5, "payment_method": "upi", "coupon_used": False,
            "abandoned_cart": False}

FETCHED = dt.datetime(2026, 7, 2, 1, 2, 3)
ROWS = [
    (1, "/getAll", 200, json.dumps({"login_users": [LOGIN], "product_page_users": [VIEW],
                                    "checkout_users": [CHECKOUT]}, indent=2)),
    (2, "/getAll", 200, json.dumps({"login_users": [], "product_users": [VIEW, VIEW],
                                    "checkout_users": [], "note": "x"})),
    (3, "/getAll", 200, json.dumps({"login_users": [LOGIN]})[:-5]),
    (4, "/loginUsers", 200, json.dumps([LOGIN, {"user_id": "user_2"}])),
    (5, "/checkoutUsers", 200, json.dumps([
        CHECKOUT, {k: v for k, v in CHECKOUT.items() if k != "total_value"},
        {**CHECKOUT, "total_value": None}])),
    (6, "/productUsers", 401, json.dumps({"detail": "Invalid API key"})),
    (7, "/checkoutUsers", 504, None),
    (8, "/productUsers", 200, "[]"),
    (9, "/loginUsers", 200, json.dumps({"login_users": []})),
    (10, "/getAll", 500, "Internal Server Error"),
]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(
        [(i, e, s, b, FETCHED) for i, e, s, b in ROWS],
        "response_id long, endpoint string, status_code int, body string, fetched_at timestamp")


def test_validation(frame):
    got = {r.response_id: (r.outcome, r.login_count, r.product_count, r.checkout_count)
           for r in responses.validate(frame).collect()}
    assert got == {
        1: ("ok", 1, 1, 1), 2: ("ok", 0, 2, 0), 3: ("malformed", None, None, None),
        4: ("ok", 2, None, None), 5: ("ok", None, None, 3), 6: ("http_error", None, None, None),
        7: ("http_error", None, None, None), 8: ("ok", None, 0, None),
        9: ("malformed", None, None, None), 10: ("http_error", None, None, None)}


def test_records_keep_positions_and_null_fields(frame):
    logins = sorted((r.response_id, r.position, r.user_id, r.login_time, r.device)
                    for r in responses.records(frame, "login").collect())
    assert logins == [(1, 0, "user_1", dt.datetime(2026, 7, 1, 10), "mobile"),
                      (4, 0, "user_1", dt.datetime(2026, 7, 1, 10), "mobile"),
                      (4, 1, "user_2", None, None)]
    views = sorted((r.response_id, r.position) for r in responses.records(frame, "product").collect())
    assert views == [(1, 0), (2, 0), (2, 1)]


def test_absent_and_null_values_are_kept_apart_from_zero(frame):
    got = sorted((r.response_id, r.position, r.total_value, r.value_present)
                 for r in responses.records(frame, "checkout").collect())
    assert got == [(1, 0, 99.5, True), (5, 0, 99.5, True), (5, 1, None, False), (5, 2, None, False)]


def test_section_counts(frame):
    got = sorted(tuple(r) for r in responses.section_counts(frame).collect())
    assert got == [
        (1, "checkout_users", 1, False), (1, "login_users", 1, False),
        (1, "product_page_users", 1, False),
        (2, "checkout_users", 0, False), (2, "login_users", 0, False), (2, "note", None, True),
        (2, "product_users", 2, False),
        (9, "login_users", 0, False)]


def test_snapshots_keep_exact_bodies_and_utc_names(spark, frame, scratch):
    saved = {r.response_id: (r.snapshot, r.body) for r in responses.snapshots(frame).collect()}
    assert set(saved) == {1, 2}
    assert saved[1] == ("20260702_010203", ROWS[0][3])
    dest = scratch + "/snapshots-test"
    assert responses.save_snapshots(frame, dest) == 2
    assert responses.save_snapshots(frame, dest) == 0
    back = {r.response_id: r.body for r in responses.read_snapshots(spark, dest).collect()}
    assert back == {1: ROWS[0][3], 2: ROWS[1][3]}


def test_invariants_on_odd_responses(spark, odd_root):
    raw = read_table(spark, odd_root, "feed_responses")
    verdicts = responses.validate(raw).collect()
    assert len(verdicts) == raw.count()
    for v in verdicts:
        counts = (v.login_count, v.product_count, v.checkout_count)
        if v.outcome != "ok":
            assert counts == (None, None, None)
        if v.status_code != 200:
            assert v.outcome == "http_error"
    ok_logins = {v.response_id: v.login_count for v in verdicts
                 if v.outcome == "ok" and v.login_count is not None}
    records = responses.records(raw, "login").groupBy("response_id").count().collect()
    assert {r.response_id: r["count"] for r in records} == {k: n for k, n in ok_logins.items() if n}


def test_each_request_for_the_envelope_stands_alone(spark):
    # answers made up for this test, some damaged on purpose
    at = dt.datetime(2026, 8, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    answers = {"1": (200, '{"login_users": []}', at), "2": (200, '{"login_users": []}', at), "3": (200, '{"login', at),
               "4": (500, "{}", at), "5": (200, "{} more", at), "6": (504, None, at)}
    sent = {"1": {"start_date": "2026-07-01", "end_date": "2026-07-03", "limit": 0}, "2": {}}

    def service(url, payload, headers, timeout):
        name = headers["X-Request-ID"]
        if name not in answers:
            raise ConnectionError("no route")
        assert url == "http://feeds.invalid/getAll" and headers["Authorization"] == "token" and sent.get(name, payload) == payload
        return answers[name]

    day = dt.date(2026, 7, 1)
    runs = spark.createDataFrame([(1, day, day + dt.timedelta(days=2), 0)] + [(i, None, None, None) for i in range(2, 8)],
                                 "response_id long, start_date date, end_date date, row_limit int")
    dest = scratch_path(spark, "fetched")
    for _ in range(2):  # a second run keeps the snapshots of the first
        got = responses.save_envelopes(runs, "http://feeds.invalid/", dest, headers={"Authorization": "token"}, transport=service)
        assert sorted(map(tuple, got.collect())) == [
            (i, True, "20260801_235959", '{"login_users": []}') for i in (1, 2)] + [(i, False, None, None) for i in range(3, 8)]
    failed = responses.save_envelopes(runs.filter("response_id > 2"), "http://feeds.invalid", scratch_path(spark, "none"),
                                      headers={"Authorization": "token"}, transport=service)
    assert failed.filter("saved").count() == 0
