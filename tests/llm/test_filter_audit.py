"""The streamed filter audit against applying every order of the filters."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from itertools import permutations

from ledgerline.llm import filter_audit

DOCS = "doc_id long, text string, lang string, mask string"
LABELS = "doc_id long, quality int, toxic int"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def brute(docs, labels):
    first, marks = {}, {i: (q, t) for i, q, t in labels}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    rows = [(lang or "", failed(text or "") | ({"E"} if first[text or ""] < i else set()), *marks.get(i, (0, 0))) for i, text, lang in docs]
    out, total = {}, Counter()
    for order in permutations("ABCDE"):
        for step, name in enumerate(order, 1):
            for part in {r[0] for r in rows}:
                mine = [r for r in rows if r[0] == part]
                before, gone = set(order[:step - 1]), [r for r in mine if name in r[1] and not r[1] & set(order[:step - 1])]
                out[part, "".join(order), step] = [
                    sum(not r[1] & (before | {name}) for r in mine), len(gone), sum(name in r[1] and bool(r[1] & before) for r in mine),
                    sum(r[1] == {name} for r in mine), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
                total[part, name] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def corpus(rng):
    words = [f"w{i}é" for i in range(400)] + ["LOUD", "SHOUT", "a", "the"]
    text = lambda: rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.choice([3, 99, 100, 101, 130, 300]))) + rng.choice(["", "", " $", " |", " A" * 40])
    texts = [text() for _ in range(60)] + [None, "", " ", "é" * 5000]
    ids = rng.sample(range(10_000), 150)
    docs = [(i, rng.choice(texts), rng.choice(["en", "en", "de", "", None])) for i in ids]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in rng.sample(ids, 90)] + [(20_000, 1, 1)]
    return docs, labels


def audited(spark, files, labels, folder=None, **options):
    """Each entry of ``files`` is written as one file, in this order."""
    folder = folder or tempfile.mkdtemp(prefix="filter-audit-")
    for rows in files:
        spark.createDataFrame([(*r, "x") for r in rows], DOCS).coalesce(1).write.mode("append").parquet(folder + "/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.mode("overwrite").parquet(folder + "/labels.parquet")
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(folder + "/documents.parquet")
    counts = filter_audit.mask_counts(stream, spark.read.parquet(folder + "/labels.parquet"), folder + "/state", **options)
    return counts, folder


def by_step(df):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in df.collect()}


def test_every_order_matches_brute_force_and_files_can_follow(spark):
    docs, labels = corpus(random.Random(1))
    docs.sort(key=lambda d: -d[0])  # smaller ids come later, so that earlier first ones are taken back
    expected = brute(docs, labels)
    assert len(expected) == 3 * 120 * 5
    counts, folder = audited(spark, [docs[:50], docs[50:90]], labels, states=3)
    assert by_step(filter_audit.filter_orders(counts)) == brute(docs[:90], labels)
    counts, _ = audited(spark, [docs[90:]], labels, folder, states=3)
    assert by_step(filter_audit.filter_orders(counts)) == expected


def test_whole_corpus_from_its_folder(spark):
    docs, labels = corpus(random.Random(2))
    _, folder = audited(spark, [docs[:70], docs[70:]], labels)
    assert by_step(filter_audit.audited_filters(spark, folder)) == brute(docs, labels)


def test_empty_table(spark):
    counts, _ = audited(spark, [[]], [])
    assert filter_audit.filter_orders(counts).collect() == []
