"""Passage removal and the index behind it against brute force."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import passages
from ledgerline.llm.fm_index import FMIndex


def brute(rows, length):
    words = {i: [w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = []
    for i, w in words.items():
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(k, k + length)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def corpus(rng, length):
    vocab = [f"w{i}é" for i in range(400)]
    text = lambda n: rng.choices(vocab, k=n)
    quote, base = text(length + 7), text(6 * length)
    rows = [None, "", " \n", "short text", " ".join(["again"] * 5 * length)]
    for _ in range(40):
        rows.append(text(rng.randrange(length)) + quote + text(rng.randrange(3 * length)))
        copy = list(base)
        copy[rng.randrange(len(copy))] = "edit"
        rows.append(copy[rng.randrange(9):])
        rows.append(text(rng.randrange(5 * length)))
    rows += [base, base, quote + quote, quote[:length - 1], quote[:length], quote[5:] + text(3)]
    rng.shuffle(rows)
    return [(i * 2, r if r is None or isinstance(r, str) else rng.choice(["  ", "\n", "\t"]).join(r)) for i, r in enumerate(rows)]


def test_passages_match_brute_force(spark, monkeypatch):
    for length, hot in ((12, 500), (12, 5), (50, 5)):
        monkeypatch.setattr(passages, "HOT_DOCS", hot)
        rows = corpus(random.Random(length + hot), length)
        df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(4)
        got = sorted(map(tuple, passages.without_repeated_passages(df, length).collect()))
        assert got == brute(rows, length)


def test_copies_next_to_a_much_quoted_passage_are_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "HOT_DOCS", 5)
    rng, length = random.Random(6), 12
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    quote, base = text(length + 7), text(8 * length)
    rows = [base, base[:50] + quote + base[50:]] + [text(9) + quote + text(20) for _ in range(30)]
    rows = [(i, " ".join(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, passages.without_repeated_passages(df, length).collect()))
    assert got == brute(rows, length)
    assert got[1][3] == " ".join(quote)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_repeated_passages(df).collect() == []


def test_index_finds_what_smaller_owners_hold():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 5, rng.integers(1, 70)) for _ in range(60)]
    owners = rng.integers(0, 20, len(texts))
    found = [set() for _ in texts]
    for text, start, stop in zip(*FMIndex(texts, owners).repeated(6)):
        found[text].update(range(start, stop))
    first = {}
    for text, owner in zip(texts, owners):
        for i in range(len(text) - 5):
            first[tuple(text[i:i + 6])] = min(owner, first.get(tuple(text[i:i + 6]), 99))
    assert found == [{j for i in range(len(t) - 5) if first[tuple(t[i:i + 6])] < o for j in range(i, i + 6)}
                     for t, o in zip(texts, owners)]
