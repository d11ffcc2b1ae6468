"""Source comparison against a plain count over all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from ledgerline.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows, least, top):
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(ASCII_LOWER))
        lang, source = lang or "", source or ""
        docs[lang].update(set(found))
        uses[lang, source].update(found)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        total = Counter()
        for s in names:
            total.update(uses[lang, s])

        def shares(counts):
            whole = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // whole for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(uses[lang, s]) for s in names}, shares(total)
        for s in names:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), "pair") for a, o in permutations(names, 2) if a == s]
            terms = [(-gap(p[s][t], q[t]), t.encode(), "term") for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for found in (sorted(pairs), sorted(terms)[:top]):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item, part) in enumerate(found, 1)]
    return sorted(out)


def audited(spark, rows, least=3, top=4):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    out = source_divergence(df.repartition(4), least, top)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(map(tuple, out.collect()))


def test_matches_a_plain_count(spark):
    rng = random.Random(2)
    words = ["The", "the", "Éa", "éa", "straße", "x1y", "don't", "名前", "a" * 300, "b", "İ", "z\x00z"] + [f"w{chr(97 + i)}" for i in range(20)]
    text = lambda: rng.choice([" ", "\n", "-"]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30)))
    rows = [(text(), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", "c", None])) for _ in range(160)]
    rows += [rows[0]] * 40 + [(rows[0][0], "en", s) for s in "aabbc"]  # copies within and between sources
    rows += [(None, "en", "silent"), ("", "en", "silent"), ("rare words only", "fr", "a"), ("123 $", "fr", "b"), ("solo " * 3, "it", "one")] * 2
    assert audited(spark, rows) == brute(rows, 3, 4)


def test_empty_table(spark):
    assert audited(spark, []) == []
