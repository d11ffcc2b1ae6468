"""Generic operators against brute-force Python on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.asof import TieBreak, next_within
from ledgerline.operators.bandjoin import band_join
from ledgerline.operators.components import connected_components
from ledgerline.operators.dedupe import dedupe, latest_landing
from ledgerline.operators.sessions import sessionize
from ledgerline.session import scale_conf

BASE = dt.datetime(2026, 7, 1, 23, 40, 0)


def _times(rng, n, span_minutes=90):
    # Whole seconds plus some exact boundary offsets.
    return [BASE + dt.timedelta(seconds=rng.randrange(span_minutes * 60)) for _ in range(n)]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    users = ["u1", "u2", "u3", None]
    left = [(rng.choice(users), t, i) for i, t in enumerate(_times(rng, 80))]
    # Right rows at exact band edges of some left rows, plus random ones.
    right = []
    for u, t, i in left[:20]:
        right.append((u, t + dt.timedelta(seconds=60), rng.randrange(5), rng.random() < 0.5))
        right.append((u, t + dt.timedelta(seconds=600), rng.randrange(5), rng.random() < 0.5))
    right += [(rng.choice(users), t, rng.randrange(5), rng.random() < 0.5)
              for t in _times(rng, 120)]
    right.append(("u1", None, 1, True))
    ldf = spark.createDataFrame(left, "user_id string, login_time timestamp_ntz, n int")
    rdf = spark.createDataFrame(right, "user_id string, view_time timestamp_ntz, "
                                       "product_id int, added_to_cart boolean")
    return left, right, ldf, rdf


def test_next_within_matches_brute_force(events):
    left, right, ldf, rdf = events
    got = {r.n: (r.view_time, r.product_id, r.added_to_cart) for r in next_within(
        ldf, rdf, "user_id", "login_time", "view_time", 60, 600,
        take=["view_time", "product_id", "added_to_cart"],
        tie_breaks=[TieBreak("product_id"), TieBreak("added_to_cart", ascending=False)]
    ).collect()}
    expected = {}
    for u, t, n in left:
        cands = [r for r in right if u is not None and r[0] == u and r[1] is not None
                 and t + dt.timedelta(seconds=60) <= r[1] <= t + dt.timedelta(seconds=600)]
        cands.sort(key=lambda r: (r[1], r[2], not r[3]))
        expected[n] = (cands[0][1], cands[0][2], cands[0][3]) if cands else (None, None, None)
    assert got == expected


def test_band_join_matches_brute_force(events):
    left, right, ldf, rdf = events
    got = sorted((r.n, r.view_time, r.product_id) for r in band_join(
        ldf, rdf, "user_id", "login_time", "view_time", 300, 900).collect())
    expected = sorted((n, r[1], r[2]) for u, t, n in left for r in right
                      if u is not None and r[0] == u and r[1] is not None
                      and t + dt.timedelta(seconds=300) <= r[1] <= t + dt.timedelta(seconds=900))
    assert got == expected


def test_sessionize_across_chunk_boundaries(spark):
    rng = random.Random(3)
    rows = []
    for u in ("a", "b"):
        t = BASE
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45]))
            rows.append((u, t, rng.choice([0.0, 1.5, 2.0])))
    df = spark.createDataFrame(rows, "user_id string, t timestamp_ntz, v double")
    # A ten-minute chunk forces sessions to be stitched across chunks.
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "t", 30 * 60,
                                              {"n": F.lit(1), "v": F.col("v")},
                                              chunk_seconds=600).collect())
    expected = []
    for u in ("a", "b"):
        ts = sorted((t, v) for uu, t, v in rows if uu == u)
        start, prev, n, total = ts[0][0], ts[0][0], 0, 0.0
        for t, v in ts:
            if t - prev > dt.timedelta(minutes=30):
                expected.append((u, start, prev, n, total))
                start, n, total = t, 0, 0.0
            prev, n, total = t, n + 1, total + v
        expected.append((u, start, prev, n, total))
    assert got == sorted(expected)


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["e1", "e2", "e3", None, None, f"x{i}"]),
             rng.choice(["k1", "k2", None, f"y{i}", f"z{i}"])) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    got = {r.id: r.component for r in connected_components(
        df, "id", {"a": F.col("a"), "b": F.col("b")}).collect()}
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for attr in (1, 2):
        first = {}
        for row in rows:
            if row[attr] is None:
                continue
            if row[attr] in first:
                a, b = find(first[row[attr]]), find(row[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[row[attr]] = row[0]
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = {i: min(members) for members in groups.values() for i in members}
    assert got == expected


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    place = {v: i for i, v in enumerate(order)}
    df = spark.createDataFrame([(v, f"a{(place[v] + 1) // 2}", f"b{place[v] // 2}") for v in order],
                               "id long, a string, b string")
    got = connected_components(df, "id", {"a": F.col("a"), "b": F.col("b")})
    assert {r.component for r in got.collect()} == {0} and got.count() == 1000


def test_dedupe_is_deterministic_and_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, "a", None), (1, "a", "c"), (2, None, None)],
                               "k long, x string, y string")
    for parts in (1, 3):
        out = sorted(tuple(r) for r in dedupe(df.repartition(parts), ["k"]).collect())
        assert out == [(1, "a", "c"), (2, None, None)]


def test_latest_landing_replaces_whole_days(spark):
    early, late = dt.datetime(2026, 7, 2, 0, 5), dt.datetime(2026, 7, 9, 0, 5)
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    rows = [(d1, early, "a"), (d1, early, "b"), (d1, late, "c"), (d1, late, "c"),
            (d2, early, "x"), (d2, early, "x")]
    df = spark.createDataFrame(rows, "ds date, fetched_at timestamp, v string")
    assert sorted(tuple(r) for r in latest_landing(df).collect()) == [
        (d1, late, "c"), (d2, early, "x")]


def test_scale_conf_sizes_partitions_from_input():
    assert scale_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(1024**4)["spark.sql.shuffle.partitions"] == "4096"
    assert scale_conf(100 * 1024**4)["spark.sql.shuffle.partitions"] == "200000"
