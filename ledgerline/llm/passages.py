"""Removing passages that an earlier document already holds.

Every window of ``length`` words is filed under its smallest word n-gram, so
equal windows meet whatever surrounds them.  Only stretches filed under an
n-gram that several documents share can repeat; they are sent to shards by
that n-gram.  A shard keeps its distinct stretches in a compressed FM-index
and streams them through it by backward search, which gives the intervals
that a document with a smaller id holds too.

Stretches of a passage that very many documents quote differ in the words
around it.  They are first cut to the n-grams found in several documents;
what is left of them is the same in all and is indexed once.  Windows filed
under rarer n-grams form stretches of their own, which stay whole: equal
windows are filed alike, so either both are cut or neither is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .fm_index import FMIndex
from .words import gram_hashes, hash_words, inside, joined, mix, read_corpus, slices, split_words

SHARD_WORDS = 600_000
HOT_DOCS = 500


def _runs(h: np.ndarray, counts: np.ndarray, length: int, n: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under one n-gram: ``text, key, first window, last window``.

    A text that repeats itself files many windows under one n-gram; its runs
    are cut after ``2 * length`` windows.
    """
    starts = inside(counts, length)
    if not len(starts):
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    least, size, need = gram_hashes(h, n), 1, length - n + 1
    while size * 2 <= need:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    key = np.minimum(least[starts], least[starts + need - size])
    text = np.repeat(np.arange(len(counts)), counts)[starts]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (starts[1:] != starts[:-1] + 1)
                                         | (text[1:] != text[:-1])]))
    place = np.arange(len(starts)) - np.repeat(new, np.diff(np.append(new, len(starts))))
    new = np.flatnonzero(place % (2 * length) == 0)
    last = np.append(new[1:], len(starts)) - 1
    return text[new], key[new], starts[new], starts[last]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _key_batches(batches, length: int, n: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, counts = split_words(part.column("text"))
        text, key, _, _ = _runs(hash_words(words), counts, length, n)
        yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), _signed(key)], ["doc_id", "key"])


def _stretch_batches(batches, length: int, n: int) -> Iterator[pa.RecordBatch]:
    """Maximal stretches of windows with shared keys, hot and other keys apart; words are kept as 32-bit hashes."""
    for part in slices(batches):
        words, counts = split_words(part.column("text"))
        h = hash_words(words)
        text, key, first, last = _runs(h, counts, length, n)
        marks = part.column("keys")
        owner = np.repeat(np.arange(len(counts)), np.diff(marks.offsets.to_numpy()))
        flat = marks.flatten()
        known = {(t, k): hot for t, k, hot in zip(owner.tolist(), flat.field("key").to_pylist(), flat.field("hot").to_pylist())}
        state = np.array([known.get(x, -1) for x in zip(text.tolist(), key.view(np.int64).tolist())], np.int64)
        keep = state >= 0
        text, first, last, hot = text[keep], first[keep], last[keep], state[keep]
        if not len(text):
            continue
        new = np.flatnonzero(np.concatenate([[True], (first[1:] > last[:-1] + length) | (text[1:] != text[:-1])
                                             | (hot[1:] != hot[:-1])]))
        stop = np.append(last[np.append(new[1:], len(text)) - 1], 0)[:len(new)] + length
        base = (np.cumsum(counts) - counts)[text[new]]
        small = (h >> np.uint64(32)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text[new])), pa.array(first[new] - base),
             pa.array([small[a:b].tobytes() for a, b in zip(first[new], stop)]),
             pa.array(hot[new] > 0)], ["doc_id", "at", "words", "hot"])


def _word_arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    blobs = part.column("words").to_pylist()
    return (np.frombuffer(b"".join(blobs), np.uint32),
            np.fromiter((len(b) // 4 for b in blobs), np.int64, len(blobs)))


def _gram_batches(batches, n: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "words"):
        words, counts = _word_arrays(part)
        at = inside(counts, n)
        text = np.repeat(np.arange(len(counts)), counts)[at]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text)), part.column("at").take(pa.array(text)),
             pa.array(at - (np.cumsum(counts) - counts)[text]),
             _signed(gram_hashes(mix(words.astype(np.uint64) + np.uint64(1)), n)[at])], ["doc_id", "at", "place", "gram"])


def _cut_batches(batches, length: int, n: int) -> Iterator[pa.RecordBatch]:
    """The parts of stretches in which every n-gram is shared."""
    for part in slices(batches, "words"):
        rows = []
        for doc, at, blob, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "at", "words", "places"))):
            places = np.sort(np.array(places))
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                a, b = int(run[0]), int(run[-1]) + n
                if b - a >= length:
                    rows.append((doc, at + a, blob[4 * a:4 * b]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                part.schema.field("doc_id").type, pa.int64(), pa.binary()))], ["doc_id", "at", "words"])


def _piece_batches(batches, length: int, n: int, with_words: bool) -> Iterator[pa.RecordBatch]:
    """The windows of each key as one piece with a digest of its words."""
    for part in slices(batches, "words"):
        words, counts = _word_arrays(part)
        text, key, first, last = _runs(mix(words.astype(np.uint64) + np.uint64(1)), counts, length, n)
        raw = words.tobytes()
        bodies = [raw[4 * a:4 * b] for a, b in zip(first.tolist(), (last + length).tolist())]
        digests = [hashlib.blake2b(b, digest_size=16).digest() for b in bodies]
        base = np.cumsum(counts) - counts
        columns = {"doc_id": part.column("doc_id").take(pa.array(text)), "key": _signed(key),
                   "digest": pa.array(digests, pa.binary())}
        if with_words:
            wanted = [set(w) for w in part.column("wanted").to_pylist()]
            columns["words"] = pa.array(bodies, pa.binary())
            yield pa.RecordBatch.from_pydict(columns).filter(
                pa.array([d in wanted[t] for d, t in zip(digests, text.tolist())], pa.bool_()))
        else:
            yield pa.RecordBatch.from_pydict(columns | {
                "at": part.column("at").take(pa.array(text)), "start": pa.array(first - base[text]),
                "n": pa.array(last - first + length)})


def _index_batches(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Build an index for every few hundred thousand words, never parting the pieces of a key.

    Windows are in no other piece than those of their key, so a key with one
    piece needs no search.
    """
    held: list[tuple[int, int, bytes, bytes]] = []
    size = 0

    def searched():
        texts = [np.frombuffer(w, np.uint32) for *_, w in held]
        piece, start, stop = FMIndex(texts, np.array([o for o, *_ in held])).repeated(length)
        return pa.RecordBatch.from_arrays([pa.array([held[i][2] for i in piece], pa.binary()), pa.array(start), pa.array(stop)],
                                          ["digest", "start", "stop"])

    rows = (row for batch in batches
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "digest", "words"))))
    for _, group in groupby(rows, key=lambda row: row[1]):
        group = list(group)
        if len(group) > 1:
            held += group
            size += sum(len(row[3]) // 4 for row in group)
        if size > SHARD_WORDS:
            yield searched()
            held, size = [], 0
    if held:
        yield searched()


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, start, stop``: word intervals that a document with a smaller id holds too.

    Together they cover every window of ``length`` words whose words also
    stand, in this order, in a document with a smaller id.  ``doc_id`` is a
    unique integer; NULL and short texts have no windows.
    """
    n = max(1, length // 3)
    kind = dict(docs.dtypes)["doc_id"]
    made = lambda df, step, columns, **more: df.mapInArrow(partial(step, n=n, **more), f"doc_id {kind}, {columns}")
    texts = docs.select("doc_id", "text").filter(F.length("text") >= 2 * length - 1)
    keys = stored(made(texts, _key_batches, "key long", length=length), "window-keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")) \
                 .filter("a < b").select("key", (F.col("n") > HOT_DOCS).cast("int").alias("hot"))
    marks = keys.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "hot")).alias("keys"))
    stretches = stored(made(texts.join(marks, "doc_id"), _stretch_batches, "at long, words binary, hot boolean",
                            length=length), "stretches")

    quoted = stretches.filter("hot").drop("hot")
    grams = made(quoted, _gram_batches, "at long, place long, gram long")
    common = grams.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    places = grams.join(common.select("gram"), "gram").groupBy("doc_id", "at").agg(F.collect_list("place").alias("places"))
    cut = made(quoted.join(places, ["doc_id", "at"]), _cut_batches, "at long, words binary", length=length)
    parts = stored(stretches.filter("not hot").drop("hot").unionByName(cut), "parts")

    pieces = stored(made(parts, _piece_batches, "key long, digest binary, at long, start long, n long",
                         length=length, with_words=False), "pieces")
    owners = pieces.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    owned = stored(pieces.join(owners, "digest").drop("key"), "owned-pieces")
    first = owned.filter(F.col("doc_id") == F.col("owner"))
    wanted = first.groupBy("doc_id", "at").agg(F.collect_set("digest").alias("wanted"))
    distinct = made(parts.join(wanted, ["doc_id", "at"]), _piece_batches, "key long, digest binary, words binary",
                    length=length, with_words=True)
    found = distinct.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_index_batches, length=length), "digest binary, lo long, hi long").distinct()
    begin = F.col("at") + F.col("start")
    return first.join(found, "digest").select("doc_id", (begin + F.col("lo")).alias("start"), (begin + F.col("hi")).alias("stop")) \
                .unionByName(owned.filter(F.col("doc_id") > F.col("owner"))
                                  .select("doc_id", begin.alias("start"), (begin + F.col("n")).alias("stop")))


def _kept_batches(batches) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, counts = split_words(part.column("text"))
        ends = np.cumsum(counts)
        marks = part.column("cuts")
        own = np.repeat(np.arange(len(counts)), np.diff(marks.offsets.to_numpy()))
        flat, change = marks.flatten(), np.zeros(len(words) + 1, np.int64)
        np.add.at(change, flat.field("start").to_numpy() + (ends - counts)[own], 1)
        np.add.at(change, flat.field("stop").to_numpy() + (ends - counts)[own], -1)
        keep = np.cumsum(change)[:-1] == 0
        kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), pa.array(counts - kept), joined(words.filter(pa.array(keep)), kept)],
            ["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` with the kept words joined by single spaces.

    NULL and empty texts have no words, other columns are ignored, an empty
    table gives no rows.  Rows that repeat an id lose what either of them
    repeats of smaller ids; their ids should be unique.
    """
    kind = dict(docs.dtypes)["doc_id"]
    cuts = repeated_passages(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    return docs.select("doc_id", "text").join(cuts, "doc_id", "left") \
               .withColumn("cuts", F.coalesce("cuts", none)) \
               .mapInArrow(_kept_batches, f"doc_id {kind}, n_words long, n_removed long, text string")


def corpus_without_repeats(spark, root: str) -> DataFrame:
    """Words removed from every document, and a digest of the words left."""
    return without_repeated_passages(read_corpus(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
