"""Removal of repeated byte strings against brute force."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import suffixes


def brute(rows, length):
    seen = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i, t in texts.items():
        for k in range(len(t) - length + 1):
            seen[t[k:k + length]] = seen.get(t[k:k + length], 0) + 1
    out = []
    for i, t in sorted(texts.items()):
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k + 1:k + length + 1] = True
        out.append((i, len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                    bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


def corpus(rng, length):
    text = lambda n: "".join(rng.choices("abcdefghijklé \n", k=n))
    quote, base = text(length + 9), text(7 * length)
    rows = [None, "", " ", "é", "z" * 5 * length, "xyz" * 3 * length, quote + quote, base, base, quote[:length - 1]]
    for _ in range(40):
        rows.append(text(rng.randrange(length)) + quote + text(rng.randrange(2 * length)))  # a hot quotation
        at = rng.randrange(len(base))
        rows.append(base[rng.randrange(9):at] + "#" + base[at + 1:])  # near copies
        rows.append(text(rng.randrange(4 * length)))
    rng.shuffle(rows)
    return [(3 * i, t) for i, t in enumerate(rows)]


def removed(spark, rows, length, parts=5):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, at string, core int").repartition(parts)
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in suffixes.without_repeated_bytes(df, length).collect())


def test_repeats_match_brute_force(spark, monkeypatch):
    for length, bucket in ((12, 1 << 20), (40, 1 << 8), (40, 1 << 6)):  # small buckets part equal suffixes
        monkeypatch.setattr(suffixes, "BUCKET", bucket)
        rows = corpus(random.Random(length + bucket), length)
        assert removed(spark, rows, length) == brute(rows, length)


def test_full_length_and_long_texts(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefghé", k=30_000))
    rows = [(1, long), (2, long[5_000:5_400]), (3, long[9_000:9_399]), (4, "ab" * 4_000), (5, long[20_000:] + long[:700])]
    assert removed(spark, rows, 400) == brute(rows, 400)


def test_empty_table(spark):
    assert removed(spark, [], 400) == []


def test_multikey_quicksort_orders_by_all_keys():
    keys = list(np.random.default_rng(1).integers(0, 4, (3, 500)))
    order = suffixes.multikey_quicksort(keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys))
    assert sorted(order) == list(range(500))
