"""Text counts against plain Python, and rejection of planted outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm.outliers import COUNTS, quality_verdicts, text_counts

TEXTS = [None, "", " \n ", "a b c", "a b c a b c x", "x x x x x x", "one\n\none\none \n two | # <b>",
         "é ü\tß ß", "w " * 3000, "a b c d\ra b c\x0bd e"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts(spark):
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)],
                               "doc_id long, text string, lang string, source string")
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_counts(df).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}
    assert quality_verdicts(df.limit(0)).collect() == []


def test_outliers_are_rejected_and_others_kept(spark):
    rng = random.Random(6)
    vocab = ["w%d" % i + "a" * rng.randrange(9) for i in range(3000)]
    clean = lambda: " ".join(rng.choices(vocab, k=rng.choice([60, 150, 400, 900])))
    marked = lambda: " ".join(w + "$$$" for w in rng.choices(vocab, k=200))
    rows = [(i, clean() if i % 5 else marked(), rng.choice(["en", None]), rng.choice(["a", "a", "a", "b", None]), 1.0)
            for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, d2 double")
    got = {r.doc_id: r.kept for r in quality_verdicts(df).collect()}
    assert got == {i: bool(i % 5) for i in range(1500)}


def test_null_sources_and_small_ones_have_their_own_limits(spark):
    rng = random.Random(9)
    vocab = ["w%d" % i for i in range(3000)]
    text = lambda end: " ".join(w + end for w in rng.choices(vocab, k=rng.choice([80, 150, 300])))
    # the NULL source marks every word, the others none; one document of each has the other's style
    rows = [(i, text("$$"), "en", None) for i in range(400)] + [(i, text(""), "en", f"s{i % 40}") for i in range(400, 1000)]
    rows += [(1000, text(""), "en", None), (1001, text("$$"), "en", "s3")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_verdicts(df).collect() if not r.kept} == {1000, 1001}


def test_limits_do_not_jump_with_the_size_of_a_source(spark):
    rng = random.Random(10)
    vocab = ["w%d" % i for i in range(3000)]
    text = lambda end, k: " ".join(w + end for w in rng.choices(vocab, k=k))
    others = [(i, text("", 150), "en", "a") for i in range(1000, 1600)]
    own = [(i, text("$", 100 + i % 90), "en", "b") for i in range(230)]
    far = []
    for n in (199, 200, 230):
        df = spark.createDataFrame(own[:n] + others, "doc_id long, text string, lang string, source string")
        far.append(next(r.d2 for r in quality_verdicts(df).collect() if r.doc_id == 0))
    assert max(far) < 1.5 * min(far)
