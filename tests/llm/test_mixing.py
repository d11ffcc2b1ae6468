"""Targets, schedule and mix against plain computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources, running_total, slot_schedule


def plain_targets(sizes, weights, share, cap):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] >= cap * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["big"] * 12 + ["b", "é", "Z", "", None]), rng.choice([0, 3, 40, 900]), "x")
            for i in range(400)] + [(1000, "tiny", 5, "x"), (1001, "none", 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int, target string")
    run = lambda: mix_sources(df, [5, 2, 1], block_words=64, size=F.col("words").cast("long"))
    mix, plan = run()
    sizes = {}
    for _, s, n, _ in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = plain_targets(sizes, [5, 2, 1], 1.5, 2)
    got = {r.source: r.target for r in plan.collect()}
    assert got == pytest.approx(want)
    taken, used = {}, {}
    pieces = mix.collect()
    for r in pieces:
        taken[r.source] = taken.get(r.source, 0) + r.n_words
        used[r.doc_id] = used.get(r.doc_id, 0) + r.n_words
    assert {s: taken.get(s, 0) for s in want} == {s: round(t) for s, t in want.items()}
    assert all(used.get(i, 0) <= 2 * n for i, _, n, _ in rows)
    slots = {}
    for r in pieces:
        slots.setdefault(r.slot, set()).add(r.source)
    assert max(map(len, slots.values())) == 1
    assert sorted(map(str, pieces)) == sorted(map(str, run()[0].collect()))


def test_schedule_is_even(spark):
    quotas = spark.createDataFrame([("a", 500), ("b", 300), (None, 199), ("c", 1)], "source string, quota long")
    rows = sorted(slot_schedule(quotas).collect())
    assert sorted((r.source or "", r["rank"]) for r in rows) == sorted(
        (s, i) for s, n in (("a", 500), ("b", 300), ("", 199), ("c", 1)) for i in range(n))
    head = [r.source for r in rows[:100]]
    assert abs(head.count("a") - 50) <= 3 and abs(head.count("b") - 30) <= 3


def test_running_total_and_empty(spark):
    df = spark.createDataFrame([("g", i * i, i) for i in range(50)], "grp string, at long, n long")
    got = {r.n: r.total for r in running_total(df, "grp", "at", "n", "total").collect()}
    assert got == {i: i * (i - 1) // 2 for i in range(50)}
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    mix, plan = mix_sources(empty, [1])
    assert mix.collect() == [] and plan.collect() == []
