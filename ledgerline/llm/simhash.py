"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Every document gets a 64-bit fingerprint.  Equal fingerprints are one node of
the similarity graph, so a large group of copies costs one row.  Two
fingerprints within ``max_bits`` bits agree on all but ``max_bits`` of the
``max_bits + 2`` blocks they are cut into; each fingerprint therefore goes to
one group per choice of two equal blocks.  Inside a group the fingerprints
form a binary trie which is joined with itself: pairs of nodes are followed
down together, differing bits add up, and a pair ends as soon as it exceeds
the budget.  A task returns its links as stars, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import stored
from .words import joined, slices, split_words

BITS = 64
FRONTIER = 1 << 20


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text over its lower-cased word shingles, as unsigned 64-bit values.

    A text with fewer words than a shingle has one shingle, all its words;
    a text without words has fingerprint zero.
    """
    words, counts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    out = np.zeros(len(counts), np.uint64)
    if not len(words):
        return out
    data = b" ".join(joined(words, counts).filter(pa.array(counts > 0)).cast(pa.binary()).to_pylist())
    sizes = pc.binary_length(words).to_numpy()
    ends = np.cumsum(sizes.astype(np.int64) + 1) - 1
    starts = ends - sizes
    grams = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(grams) - grams), grams) + np.arange(grams.sum())
    last = first + np.repeat(np.minimum(counts, shingle), grams) - 1
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(data[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                    np.uint64, len(first))
    filled = grams > 0
    at, half = (np.cumsum(grams) - grams)[filled], grams[filled].astype(np.uint64)
    result, low = np.zeros(len(at), np.uint64), np.uint64(0xFFFFFFFF)
    for bit in range(BITS // 2):  # two counters of 32 bits in each sum
        sums = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1 << 32 | 1), at)
        result |= ((sums & low) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        result |= ((sums >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    out[filled] = result
    return out


def _fingerprint_batches(batches, id_col: str, text_col: str, shingle: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, text_col):
        prints = text_fingerprints(part.column(text_col), shingle).view(np.int64)
        yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(prints)], [id_col, "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` for every document; the 64 bits are held in a signed long."""
    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        partial(_fingerprint_batches, id_col=id_col, text_col=text_col, shingle=shingle),
        f"`{id_col}` {kind}, fingerprint long")


def trie_links(keys: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``a < b`` of sorted distinct ``keys`` that share their first
    ``shared_bits`` bits and differ in at most ``max_bits`` others.

    A trie node is a range of ``keys`` with a common prefix.  Node pairs are
    expanded in batches, deepest first, which bounds the memory they take.
    """
    top = keys >> np.uint64(BITS - shared_bits) if shared_bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
    lo, hi = cuts[:-1], cuts[1:]
    keep = hi - lo > 1
    lo, hi = lo[keep], hi[keep]
    stack = [(BITS - shared_bits - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(bit, pairs[:, FRONTIER:]), (bit, pairs[:, :FRONTIER])]
            continue
        alo, ahi, blo, bhi, _ = pairs
        leaf = (ahi - alo == 1) & (bhi - blo == 1)
        a, b = alo[leaf], blo[leaf]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        if near.any():
            yield a[near], b[near]
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1] or bit < 0:
            continue
        alo, ahi, blo, bhi, diff = pairs
        split = lambda at: np.searchsorted(
            keys, (keys[at] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit))
        amid, bmid = np.clip(split(alo), alo, ahi), np.clip(split(blo), blo, bhi)
        own = alo == blo
        below = np.concatenate([
            np.stack([alo, amid, blo, bmid, diff]), np.stack([amid, ahi, bmid, bhi, diff]),
            np.stack([alo, amid, bmid, bhi, diff + 1]),
            np.stack([amid, ahi, blo, bmid, diff + 1])[:, ~own]], axis=1)
        alo, ahi, blo, bhi, diff = below
        stack.append((bit - 1, below[:, (ahi > alo) & (bhi > blo) & (diff <= max_bits)]))


def _stars(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position linked to each of ``n`` positions."""
    root = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = root[a], root[b]
            open_ = ra != rb
            if not open_.any():
                break
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    return root


def _choices(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each choice of two equal blocks, all blocks as (lowest bit, width), the equal ones first."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    spans = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [[spans[i] for i in pick] + [s for i, s in enumerate(spans) if i not in pick]
            for pick in combinations(range(blocks), 2)]


def _arranged(prints: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros(len(prints), np.uint64)
    for low, width in order:
        out = (out << np.uint64(width)) | ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def _link_batches(batches, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Stars of the groups in a partition sorted by (choice, group); a group may span batches."""
    orders = _choices(max_bits)

    def linked(choice: int, prints: np.ndarray) -> pa.RecordBatch:
        keys = _arranged(prints, orders[choice])
        at = np.argsort(keys)
        shared = orders[choice][0][1] + orders[choice][1][1]
        root = _stars(len(keys), trie_links(keys[at], shared, max_bits))
        moved = np.flatnonzero(root != np.arange(len(root)))
        values = prints[at].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush(final: bool):
        choice, group, prints = (np.concatenate(x) for x in zip(*held))
        held.clear()
        last = len(choice)
        if not final:  # the last group may go on in the next batch
            last = int(np.flatnonzero((choice != choice[-1]) | (group != group[-1]))[-1:].sum() + 1) \
                if (choice != choice[-1]).any() or (group != group[-1]).any() else 0
            held.append((choice[last:], group[last:], prints[last:]))
        for c in np.unique(choice[:last]):
            yield linked(int(c), prints[:last][choice[:last] == c])

    for batch in batches:
        if batch.num_rows:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                         batch.column(2).to_numpy().view(np.uint64)))
            yield from flush(False)
    if held:
        yield from flush(True)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits.

    Fingerprints joined through others in the same group are linked through
    the group's smallest one.
    """
    fp = F.col("fingerprint")
    groups = []
    for i, order in enumerate(_choices(max_bits)):
        (a, wa), (b, wb) = order[:2]
        cut = lambda low, width: F.shiftrightunsigned(fp, low).bitwiseAND((1 << width) - 1)
        groups.append(F.struct(F.lit(i).alias("choice"),
                               (F.shiftleft(cut(a, wa), wb) + cut(b, wb)).alias("grp")))
    return (distinct.select(F.explode(F.array(*groups)).alias("g"), "fingerprint")
                    .select("g.choice", "g.grp", "fingerprint")
                    .repartition("choice", "grp").sortWithinPartitions("choice", "grp")
                    .mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long"))


def simhash_components(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  NULL and empty
    texts have fingerprint zero and are linked like any other; repeated rows
    stay; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("smallest"))
    roots = component_roots(fingerprint_links(nodes.select("fingerprint"), max_bits), "a", "b")
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left") \
                  .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_copies(spark, root: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = simhash_components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
