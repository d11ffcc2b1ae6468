"""Line removal against a plain computation, and its reversibility."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.cuckoo import CuckooFilter
from ledgerline.llm.lines import LineIndex

WHITE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def brute(rows, seen):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = {}
    for i, text in seen:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(-2**63, 2**63, 30000))
    held = CuckooFilter()
    for part in np.array_split(keys, 4):
        held.add(part)
    held = CuckooFilter(held.to_bytes())
    assert held.contains(keys).all()
    assert held.contains(rng.integers(-2**63, 2**63, 20000)).mean() < 0.01
    held.remove(keys[:500])
    assert held.contains(keys[500:]).all() and held.contains(keys[:500]).mean() < 0.05


def test_removal_loses_no_key_of_another_table():
    keys = np.unique(np.random.default_rng(5).integers(-2**63, 2**63, 130_000))
    np.random.default_rng(6).shuffle(keys)
    held = CuckooFilter()
    for part in np.array_split(keys, 5):
        held.add(part)
    assert len(held.tables) > 1
    held.remove(keys[::10])
    left = np.delete(keys, np.arange(0, len(keys), 10))
    assert held.contains(left).all()
    assert held.contains(keys[::10]).mean() < 0.05


def test_insert_clean_delete(spark):
    common, cased = "all rights reserved by them", "  ALL rights Reserved by thÉm\t"
    first = [(1, f"{common}\nown line of this document\n{common.upper()} "), (2, f"\n{common}\r\nshort\nshort"),
             (3, None), (4, ""), (5, cased), (6, cased.strip() + "\n\n" + "é" * 20)]
    second = [(7, common), (8, "é" * 20), (9, f"{'é' * 20}\n{cased}\n" + "\n".join(["x" * 30] * 50)), (10, common)]
    make = lambda rows: spark.createDataFrame([(i, t, "lines") for i, t in rows],
                                              "doc_id long, text string, lines string").repartition(3)
    got = lambda index, rows: sorted(map(tuple, index.clean(make(rows)).collect()))
    one = LineIndex.empty(spark, shards=4).insert(make(first))
    assert got(one, first) == brute(first, first)
    both = one.insert(make(second))
    rows = first + second
    assert got(both, rows) == brute(rows, rows)
    assert sum(r[2] for r in brute(rows, rows)) > 4
    gone = spark.createDataFrame([(7,), (10,)], "doc_id long")
    left = [r for r in rows if r[0] not in (7, 10)]
    assert got(both.delete(gone), rows) == brute(rows, left)
    back = both.delete(make(second).select("doc_id"))
    assert got(back, first) == brute(first, first)
    assert got(one, []) == []
