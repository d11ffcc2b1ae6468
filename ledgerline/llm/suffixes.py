"""Removing byte strings that stand more than once in a corpus.

Suffixes are put in order across the cluster, so that equal strings become
neighbours: sampled splitters deal suffixes to buckets by their leading
tokens, each bucket sorts its own by multikey quicksort, and the last suffix
of a bucket is compared with the first of the next.  Copies of a string may
fall into several buckets, so a very common one burdens no task.

To keep suffixes few, one stands for many windows of ``length`` bytes at
first: all windows in a row whose smallest hash lies at the same place.
Suffixes that equal a neighbour in full are repeats; those that share only
the bytes common to all their windows are taken up again with ``STEP``
windows each, and what is then left with one window each.  All others occur
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import gram_hashes, inside, mix, read_corpus, slices, text_bytes

STEP = 16
SLICE = 1 << 20
BUCKET = 1 << 20
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
TOKENS = ["lead", "core", "whole"]
ROW = "mark long, at long, n long, lead long, core long, whole long"


def tokens(data: np.ndarray, first: np.ndarray, n: np.ndarray, core: np.ndarray, size: int, length: int) -> list[np.ndarray]:
    """Sort keys of suffixes that begin at ``core`` and stand for ``n`` windows from ``first`` on.

    They are the first eight bytes, a name for the ``size`` bytes that all
    the windows share, and one for all bytes of the windows.
    """
    lead = np.zeros(len(first), np.uint64)
    for i in range(min(8, size)):
        lead = lead << np.uint64(8) | data[core + i]
    view, name = memoryview(data), xxhash.xxh3_64_intdigest
    shared = np.fromiter((name(view[a:a + size]) for a in core.tolist()), np.uint64, len(core))
    whole = np.fromiter((name(view[a:b]) for a, b in zip(first.tolist(), (first + n - 1 + length).tolist())),
                        np.uint64, len(first))
    return [t.view(np.int64) for t in (lead, shared, whole)]


def _sparse_batches(batches, length: int) -> Iterator[pa.RecordBatch]:
    """One suffix for every run of windows that agree on the place of their smallest hash.

    Suffixes repeated within a slice are repeats already: one goes on, and all
    are reported as ranges without tokens.
    """
    size = max(1, length // 6)
    for part in slices(batches, max_bytes=SLICE):
        data, counts = text_bytes(part.column("text"))
        start = inside(counts, length)
        if not len(start):
            continue
        place = np.arange(max(len(data) - size + 1, 0), dtype=np.uint64)
        least, span, need = gram_hashes(BYTES[data], size) >> np.uint64(32) << np.uint64(32) | place, 1, length - size + 1
        while span * 2 <= need:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        anchor = (np.minimum(least[start], least[start + need - span]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        first, n, anchor = start[new], np.diff(np.append(new, len(start))), anchor[new]
        keys = tokens(data, first, n, anchor, size, length)
        _, one, which, times = np.unique(keys[2], return_index=True, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        text = np.repeat(np.arange(len(counts)), counts)
        head = np.flatnonzero(np.append(True, (first[again][1:] != (first + n)[again][:-1])
                                        | (text[first[again][1:]] != text[first[again][:-1]]))[:len(again)])
        tail = np.append(head[1:], len(again))[:len(head)] - 1
        begin, stop = first[again][head], (first + n)[again][tail]
        base = np.cumsum(counts) - counts
        columns = [np.concatenate([first[one] - base[text[first[one]]], begin - base[text[begin]]]),
                   np.concatenate([n[one], stop - begin])]
        none = pa.nulls(len(begin), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(np.concatenate([text[first[one]], text[begin]]))),
             pa.array(np.concatenate([(anchor - base[text[first]])[one], np.zeros(len(begin), np.int64)])),
             *map(pa.array, columns), *(pa.concat_arrays([pa.array(k[one]), none]) for k in keys)],
            ["doc_id", "mark", "at", "n", *TOKENS])


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys; only rows that tie on the keys so far are sorted by the next."""
    order = np.argsort(keys[0])
    tie = np.append(False, keys[0][order][1:] == keys[0][order][:-1])
    for key in keys[1:]:
        open_ = np.flatnonzero(tie | np.append(tie[1:], False))
        group = np.cumsum(~tie)[open_]
        rows = order[open_]
        by_key = np.argsort(key[rows])
        rows = rows[by_key[np.argsort(group[by_key], kind="stable")]]
        order[open_] = rows
        tie[open_] &= np.append(False, key[rows][1:] == key[rows][:-1])
    return order


def _neighbour_batches(batches) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and report the suffixes that share their core with a neighbour, and its first and last."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    keys = [rows.column(t).to_numpy() for t in TOKENS]
    order = multikey_quicksort(keys)
    lead, core, whole = (k[order] for k in keys)
    near = np.append(False, (lead[1:] == lead[:-1]) & (core[1:] == core[:-1]))
    equal = near & np.append(False, whole[1:] == whole[:-1])
    group = np.cumsum(~near) - 1
    mixed = np.bincount(group, near & ~equal)[group] > 0
    same, open_, edge = equal | np.append(equal[1:], False), mixed & ~equal, np.zeros(len(order), bool)
    edge[[0, -1]] = True
    told = np.flatnonzero(same | open_ | edge)
    out = rows.take(pa.array(order[told]))
    for name, flag in (("same", same), ("open", open_), ("edge", edge)):
        out = out.append_column(name, pa.array(flag[told]))
    yield from out.to_batches()


def compared(suffixes: DataFrame, purpose: str) -> DataFrame:
    """Sort suffixes over the cluster and tell which are repeated (``same``) or share their core only (``open``)."""
    suffixes = stored(suffixes, purpose)
    named, kind = suffixes.filter("core is not null"), dict(suffixes.dtypes)["doc_id"]
    rows, cores = named.count(), suffixes.sparkSession.sparkContext.defaultParallelism
    buckets = max(-(-rows // BUCKET), min(cores, -(-rows // (BUCKET >> 5))), 1)
    found = stored(named.repartitionByRange(buckets, *TOKENS, "doc_id", "at").mapInArrow(
        _neighbour_batches, f"doc_id {kind}, {ROW}, same boolean, open boolean, edge boolean"), purpose + "-sorted")
    place = F.struct("doc_id", "at")
    several = lambda *keys: F.min(place).over(Window.partitionBy(*keys)) < F.max(place).over(Window.partitionBy(*keys))
    edges = found.filter("edge").withColumn("same", F.col("same") | several(*TOKENS)) \
                 .withColumn("open", F.col("open") | several("lead", "core"))
    known = suffixes.filter("core is null").withColumns({"same": F.lit(True), "open": F.lit(False)})
    return found.filter("not edge").unionByName(edges).drop("edge").unionByName(known)


def _piece_batches(batches, length: int) -> Iterator[pa.RecordBatch]:
    """The text of every suffix listed with a document."""
    for part in slices(batches):
        data, counts = text_bytes(part.column("text"))
        places, raw = part.column("places"), memoryview(data)
        text = np.repeat(np.arange(len(counts)), pc.list_value_length(places).to_numpy())
        at, n, mark = (places.flatten().field(k).to_numpy() for k in ("at", "n", "mark"))
        begin = at + (np.cumsum(counts) - counts)[text]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text)), pa.array(at), pa.array(n), pa.array(mark),
             pa.array([raw[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + n - 1 + length).tolist())], pa.binary())],
            ["doc_id", "at", "n", "anchor", "text"])


def _spread(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from ``lo`` to ``hi`` inclusive of every row, and their rows."""
    times = hi - lo + 1
    row = np.repeat(np.arange(len(lo)), times)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(times) - times - lo, times)


def _dense_batches(batches, length: int, step: int) -> Iterator[pa.RecordBatch]:
    """Suffixes for up to ``step`` windows each, from the pieces or from the parts of them still open.

    Windows are dealt by their distance to the piece's anchor, so that equal
    windows of different pieces fall into equal parts.
    """
    for part in slices(batches, max_bytes=SLICE):
        data, counts = text_bytes(part.column("text"))
        base, at, n, anchor = np.cumsum(counts) - counts, *(part.column(c).to_numpy() for c in ("at", "n", "anchor"))
        if step > 1:
            row, cell = _spread((anchor - at - n + 1) // step, (anchor - at) // step)
            first = np.maximum(anchor[row] - (cell + 1) * step + 1, at[row])
            last = np.minimum(anchor[row] - cell * step, (at + n - 1)[row])
            core = anchor[row] - cell * step
        else:
            places = part.column("places")
            owner = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
            begin, times = (places.flatten().field(k).to_numpy() for k in ("at", "n"))
            inner, first = _spread(begin, begin + times - 1)
            row, last, core = owner[inner], first, first
        shift = (base - at)[row]
        keys = tokens(data, first + shift, last - first + 1, core + shift, length - step + 1, length)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row)), *map(pa.array, (at[row], first, last - first + 1, *keys))],
            ["doc_id", "mark", "at", "n", *TOKENS])


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, start, stop``: byte ranges that cover every string of ``length`` bytes found more than once.

    Texts are taken as UTF-8; a string may repeat in its own text.
    ``doc_id`` is unique.  NULL and short texts hold no such strings.
    """
    kind, step = dict(docs.dtypes)["doc_id"], min(STEP, length)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") >= length)
    sparse = compared(texts.mapInArrow(partial(_sparse_batches, length=length), f"doc_id {kind}, {ROW}"), "suffixes")
    places = F.collect_list(F.struct("at", "n", "mark")).alias("places")
    pieces = stored(texts.join(sparse.filter("open").groupBy("doc_id").agg(places), "doc_id").mapInArrow(
        partial(_piece_batches, length=length), f"doc_id {kind}, at long, n long, anchor long, text binary"), "suffix-pieces")
    parts = compared(pieces.mapInArrow(partial(_dense_batches, length=length, step=step), f"doc_id {kind}, {ROW}"),
                     "suffix-parts")
    left = parts.filter("open").groupBy("doc_id", F.col("mark").alias("at")).agg(places)
    single = compared(pieces.join(left, ["doc_id", "at"]).mapInArrow(
        partial(_dense_batches, length=length, step=1), f"doc_id {kind}, {ROW}"), "suffix-windows")
    return sparse.unionByName(parts).unionByName(single).filter("same") \
                 .select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + length).alias("stop"))


def _kept_batches(batches) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, counts = text_bytes(part.column("text"))
        ends, cuts = np.cumsum(counts), part.column("cuts")
        own = np.repeat(ends - counts, pc.list_value_length(cuts).to_numpy())
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, cuts.flatten().field("start").to_numpy() + own, 1)
        np.add.at(change, cuts.flatten().field("stop").to_numpy() + own, -1)
        keep = np.cumsum(change)[:-1] == 0
        bounds = np.append(0, ends)
        kept = np.diff(np.append(0, np.cumsum(keep))[bounds])
        opens = ~keep & np.append(True, keep[:-1])[:len(keep)]
        opens[(ends - counts)[counts > 0]] = ~keep[(ends - counts)[counts > 0]]
        spans = np.diff(np.append(0, np.cumsum(opens))[bounds])
        raw, at = data[keep].tobytes(), np.append(0, np.cumsum(kept)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), pa.array(counts - kept), pa.array(spans),
             pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(at), pa.py_buffer(raw)])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without any byte of a repeated string.

    Every occurrence goes, the first one too; ``kept`` is binary, since a cut
    may part a character.  NULL and empty texts keep zero bytes, an empty
    table gives no rows, other columns are ignored.  Ids should be unique:
    rows that share an id lose the ranges found in any of them.
    """
    kind = dict(docs.dtypes)["doc_id"]
    cuts = repeated_bytes(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    return docs.select("doc_id", "text").join(cuts, "doc_id", "left").withColumn("cuts", F.coalesce("cuts", none)) \
               .mapInArrow(_kept_batches, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeated_bytes(spark, root: str) -> DataFrame:
    """Bytes removed from every document, and a digest of the bytes left."""
    return without_repeated_bytes(read_corpus(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
