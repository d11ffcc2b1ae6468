"""Comparing the sources of a corpus by the words they use.

Identical texts of a language are collapsed to one with its number of copies
per source, so each is split into terms once and its counts are weighted by
the copies.  Two sources are then compared over the terms that both have; what
the other terms add follows from how many a source has of each count.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import read_corpus, slices, split_words, text_bytes

SLICE = 16 << 20
#: Letters A-Z in lower case, a-z and the bytes of all characters beyond ASCII; spaces for the rest.
PLAIN = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order, and the number of terms of each text."""
    data, counts = text_bytes(texts)
    ends = np.append(0, np.cumsum(counts)).astype(np.int32)
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(PLAIN[data])]))


def summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the exact sums of whole-number values for each."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(key)])
    return (key[order][starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values))


def _term_batches(batches) -> Iterator[pa.RecordBatch]:
    """Weighted counts and document numbers of every term in a slice, by language and source."""
    for part in slices(batches, max_bytes=SLICE):
        words, counts = terms_of(part.column("text"))
        coded, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
        copies = part.column("copies")
        owners, per_text = copies.flatten().field("source").dictionary_encode(), pc.list_value_length(copies).to_numpy()
        size, wide = max(len(coded.dictionary), 1), max(len(owners.dictionary), 1)
        pair, times = np.unique(np.repeat(np.arange(len(counts)), counts) * size + coded.indices.to_numpy(), return_counts=True)
        text, term = pair // size, pair % size
        each = per_text[text]
        at = np.repeat((np.cumsum(per_text) - per_text)[text] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        copied = copies.flatten().field("n").to_numpy()[at]
        group = np.repeat(langs.indices.to_numpy()[text], each).astype(np.int64) * wide + owners.indices.to_numpy()[at]
        key, count, found = summed(group * size + np.repeat(term, each), np.repeat(times, each) * copied, copied)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(key // size // wide)), owners.dictionary.take(pa.array(key // size % wide)),
             coded.dictionary.take(pa.array(key % size)), pa.array(count), pa.array(found)],
            ["lang", "source", "term", "count", "docs"])


def _gap(p, q):
    """How far two shares are apart; for columns and arrays of whole numbers."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) * (p - q) // (p + q)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + 10^9 * (count + 2) / (total + 2 * terms), rounded down, in two steps that stay within 64 bits."""
    whole, a = total + 2 * terms, (count + 2) * 100_000
    rest = a % whole * 10_000
    return F.when(terms > 0, 1 + F.call_function("div", a, whole) * 10_000 + F.call_function("div", rest, whole))


def _shared_batches(batches) -> Iterator[pa.RecordBatch]:
    """For pairs of sources, what their common terms add beyond terms that only one of them had."""
    for part in slices(batches, "lang", 1 << 16):
        lists = part.column("shares")
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        langs, names = part.column("lang").dictionary_encode(), lists.flatten().field("source").dictionary_encode()
        p, none = (lists.flatten().field(k).to_numpy() for k in ("p", "none"))
        source, wide, found = names.indices.to_numpy().astype(np.int64), len(names.dictionary), []
        lang = langs.indices.to_numpy().astype(np.int64)[row]
        for step in range(1, int(np.bincount(row).max(initial=0))):
            a = np.flatnonzero(row[step:] == row[:-step])
            b = a + step
            more = _gap(p[a], p[b]) - _gap(p[a], none[b]) - _gap(none[a], p[b]) + _gap(none[a], none[b])
            found.append(summed((lang[a] * wide + source[a]) * wide + source[b], more))
        if found:
            key, more = summed(*(np.concatenate(x) for x in zip(*found)))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(key // wide // wide)), names.dictionary.take(pa.array(key // wide % wide)),
                 names.dictionary.take(pa.array(key % wide)), pa.array(more)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how sources of a language differ, and in which terms.

    Part ``pair`` compares a source with every other one of its language,
    the most different first.  Part ``term`` has up to ``top`` terms that the
    source uses more than its language does.  Terms found in fewer than
    ``least_docs`` documents of a language are left out.

    NULL text, language and source count as empty ones, repeated rows count
    as documents of their own, an empty table gives no rows, and other
    columns are ignored.  A source without terms is compared all the same.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source"))) \
                .withColumn("digest", F.sha2("text", 256))
    copies = stored(texts.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")), "text-copies")
    distinct = texts.select("lang", "digest", "text").dropDuplicates(["lang", "digest"]).join(
        copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")), ["lang", "digest"])
    counted = distinct.select("lang", "text", "copies").mapInArrow(
        _term_batches, "lang string, source string, term string, count long, docs long")
    kept = stored(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
                  .repartition("lang", "term").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all"),
                                               F.collect_list(F.struct("source", "count")).alias("uses"))
                  .filter(F.col("docs") >= least_docs).drop("docs"), "kept-terms")

    uses = kept.select("lang", "term", "all", F.inline("uses"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    groups = copies.select("lang", "source").distinct() \
                   .join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left") \
                   .join(whole, "lang", "left").na.fill(0, ["terms", "total", "lang_total"])
    groups = stored(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = uses.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))

    usual = _share(F.col("all"), F.col("lang_total"), F.col("terms"))
    telling = shares.withColumn("q", usual).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    against = lambda df: df.join(others, "lang").filter("source != item")
    plain = _gap(F.col("none"), F.col("other"))
    base = against(groups).select("lang", "source", "item", F.coalesce(F.col("terms") * plain, F.lit(0)).alias("value"))
    single = against(shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))).select(
        "lang", "source", "item", (F.col("n") * (_gap(F.col("p"), F.col("other")) - plain)).alias("value"))
    common = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("shares")) \
                   .select("lang", "shares").mapInArrow(_shared_batches, "lang string, source string, item string, value long")
    one_way = single.unionByName(common)
    pairs = base.unionByName(one_way).unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")) \
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
                .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(telling.select("*", rank).filter(F.col("rank") <= top))


def audited_sources(spark, root: str) -> DataFrame:
    """Differences between all sources of the documents."""
    return source_divergence(read_corpus(spark, root))
