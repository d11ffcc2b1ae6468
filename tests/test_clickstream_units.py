"""Day documents, the gate, status notices, the feed window and CSV extracts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerline.clickstream import activity, funnel
from ledgerline.clickstream.feeds import FIELDS, EVENT_TIME
from ledgerline.plans import clickstream as plans
from ledgerline.sources.tables import read_csv


def _sort_key(feed):
    order = [EVENT_TIME[feed]] + [f for f in FIELDS[feed] if f != EVENT_TIME[feed]]
    return lambda rec: tuple((rec[f] is not None, rec[f]) for f in order)


def test_status_names_the_day(spark, small_root):
    for r in plans.daily_status_plan(spark, small_root).collect():
        assert r.ds.isoformat() in r.message
        assert r.status in ("alarm", "success")


def test_feed_window_parameters(spark, small_root):
    _, cur = plans.load_current_feeds(spark, small_root)
    logins = cur["login"]
    default = activity.feed_window(logins, dt.date(2026, 7, 1), dt.date(2026, 8, 31), 0)
    assert default.count() == 50
    rows = activity.feed_window(logins, dt.date(2026, 7, 10), dt.date(2026, 7, 10), 5).collect()
    assert len(rows) == 5
    assert all(r.login_time.date() == dt.date(2026, 7, 10) for r in rows)
    assert [r.login_time for r in rows] == sorted(r.login_time for r in rows)
    with pytest.raises(ValueError):
        activity.feed_window(logins, dt.date(2026, 7, 12), dt.date(2026, 7, 10))


def test_csv_extracts_read_as_text_or_declared_types(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    path = os.path.join(folder, "orders.csv")
    with open(path, "w") as f:
        f.write('order_id,order_amount,order_note\n1," 12.50\t",\n2,abc,"a, b"\n')
    text = read_csv(spark, path).collect()
    assert [(r.order_id, r.order_amount, r.order_note) for r in text] == [
        ("1", " 12.50\t", None), ("2", "abc", "a, b")]
    typed = read_csv(spark, path, "order_id BIGINT, order_amount STRING, order_note STRING")
    assert [r.order_id for r in typed.collect()] == [1, 2]


def test_funnel_edge_cases(spark):
    # Made-up events: one user logs in twice two minutes apart; one view
    # follows both logins; the carted view's checkout falls after midnight and
    # lands on the next day; a second user's checkout has no value.
    fetched = dt.datetime(2026, 7, 2, 0, 5)
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)

    def t(hour, minute):
        return dt.datetime(2026, 7, 1) + dt.timedelta(hours=hour, minutes=minute)

    logins = spark.createDataFrame([
        (d1, fetched, "u1", t(23, 40), "mobile", "Chrome", "ad", 60, "IN", True),
        (d1, fetched, "u1", t(23, 42), "mobile", "Chrome", "ad", 60, "IN", True),
        (d1, fetched, "u2", t(10, 0), "desktop", "Edge", None, 30, None, False),
    ], "ds date, fetched_at timestamp, user_id string, login_time timestamp_ntz, device string, "
       "browser string, referrer string, session_duration int, geo_location string, "
       "is_new_user boolean")
    views = spark.createDataFrame([
        (d1, fetched, "u1", t(23, 47), 5000, 10, 50, 0, False, True),
        (d1, fetched, "u2", t(10, 5), 6000, 10, 50, 0, False, True),
    ], "ds date, fetched_at timestamp, user_id string, view_time timestamp_ntz, product_id int, "
       "time_on_page int, scroll_depth_percent int, clicked_recommendations int, "
       "added_to_wishlist boolean, added_to_cart boolean")
    checkouts = spark.createDataFrame([
        (d2, fetched, "u1", t(24, 0), 1, 80.0, "upi", False, False),
        (d1, fetched, "u2", t(10, 12), 1, None, "cod", False, False),
    ], "ds date, fetched_at timestamp, user_id string, checkout_time timestamp_ntz, "
       "items_in_cart int, total_value double, payment_method string, coupon_used boolean, "
       "abandoned_cart boolean")
    rows = sorted((r.user_id, r.login_time, r.view_time, r.checkout_time, r.total_value)
                  for r in funnel.link_funnel(logins, views, checkouts).collect())
    assert rows == [("u1", t(23, 40), t(23, 47), t(24, 0), 80.0),
                    ("u1", t(23, 42), t(23, 47), t(24, 0), 80.0),
                    ("u2", t(10, 0), t(10, 5), t(10, 12), None)]
    daily = {r.ds: (r.with_checkout, r.checkout_value)
             for r in funnel.funnel_conversion_daily(
                 funnel.link_funnel(logins, views, checkouts)).collect()}
    assert daily == {d1: (3, 160.0)}


def test_coviewed_pairs_equal_all_pairs_within_ten_minutes(spark):
    minute = lambda m: dt.datetime(2026, 7, 1, 12 + m // 60, m % 60)
    rows = [(user, p, minute(m)) for user in ("u1", "u2") for m in range(0, 90, 3) for p in (m % 7, m % 5, 3)]
    views = spark.createDataFrame(rows + [("u3", 1, minute(0)), ("u3", 2, minute(10)), ("u3", 4, minute(11))],
                                  "user_id string, product_id int, view_time timestamp_ntz")
    pairs = lambda **options: sorted(tuple(r) for r in activity.coviewed_product_pairs(views, min_users=1, **options).collect())
    expected = {}
    for i, (u, p, t) in enumerate(data := [tuple(r) for r in views.collect()]):
        for v, q, s in data[i + 1:]:
            if u == v and p != q and abs(t - s) <= dt.timedelta(minutes=10):
                users, n = expected.get((min(p, q), max(p, q)), (set(), 0))
                expected[min(p, q), max(p, q)] = users | {u}, n + 1
    expected = sorted((*pair, len(users), n) for pair, (users, n) in expected.items())
    assert pairs() == expected
