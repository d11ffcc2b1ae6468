"""SimHash groups against a brute-force computation over small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerline.llm.simhash import simhash_components, trie_links


def brute_print(text, shingle=3):
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in (text or "").translate(table).replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j))
            for b in base for i, j in rng.integers(0, 64, (6, 2))]
    keys = np.unique(np.concatenate([base, np.array(near, np.uint64)]))
    for shared in (0, 9):
        got = {(int(a), int(b)) for x, y in trie_links(keys, shared, 2) for a, b in zip(x, y)}
        want = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
                if bin(int(keys[i] ^ keys[j])).count("1") <= 2
                and (not shared or int(keys[i]) >> 55 == int(keys[j]) >> 55)}
        assert got == want


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    vocab = ["Alpha", "beta", "gamßa", "DELTA", "eps", "zeta", "Éta", "theta"]
    texts = [None, "", " \n\t ", "one", "One", "two words", "x " * 4000]
    for _ in range(12):
        words = [rng.choice(vocab) + str(rng.randrange(30)) for _ in range(rng.choice([5, 120, 300]))]
        texts += [" ".join(words), "\n".join(words).upper()]
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "edit"
            texts.append("  ".join(words))
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    prints = {i: brute_print(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2)
            changed, group[i] = changed or low < group[i], min(low, group[i])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_components(df).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(texts)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_components(df).collect() == []
