"""Reversible removal of lines that many documents repeat.

The index keeps an exact table of how many documents hold each line and which
is the last of them, and per shard a cuckoo filter of the lines found in
enough documents to be removed.  Adding documents raises counts, deleting
documents lowers them, and lines that cross the threshold enter or leave the
filter, so removing a batch again restores the earlier decisions.  When
documents are cleaned, their distinct lines are looked up in the filters
first; only the few that may be common meet the exact table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .cuckoo import CuckooFilter
from .words import WHITE, read_corpus

KEY = ["a", "b"]
#: Lines per shard that a new index is laid out for, and its fewest shards.
SHARD_LINES, LEAST_SHARDS = 250_000, 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """Lines are compared without white space at their ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long enough line: ``doc_id, row, a, b, at``; two hashes stand for the line."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keyed = keyed.select("doc_id", "row", "at", line_key(F.col("line")).alias("line")) \
                 .filter(F.length("line") >= min_chars)
    return keyed.select("doc_id", "row", F.xxhash64("line").alias("a"),
                        F.xxhash64(F.lit("line"), "line").alias("b"), "at")


def _changed_filter(key, changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    cuckoo = CuckooFilter(list(held["tables"].iloc[0]) if len(held) else [])
    cuckoo.remove(changes.loc[~changes["common"], "a"].to_numpy(np.int64))
    cuckoo.add(changes.loc[changes["common"], "a"].to_numpy(np.int64))
    return pd.DataFrame({"shard": [key[0]], "tables": [cuckoo.to_bytes()]})


def _maybe_common(key, lines: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    if not len(held) or not len(lines):
        return lines.iloc[:0]
    return lines[CuckooFilter(list(held["tables"].iloc[0])).contains(lines["a"].to_numpy(np.int64))]


@dataclass(frozen=True)
class LineIndex:
    """Exact line counts with their filters; every change returns a new index.

    ``postings`` has one row per document and line, ``counts`` one per line
    (``n_docs, last_doc``), ``filters`` one per shard.  Shards should hold up
    to a few million lines each.
    """

    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int

    @classmethod
    def empty(cls, spark, min_docs: int = 3, min_chars: int = 20, shards: int = 64,
              id_type: str = "long") -> LineIndex:
        return cls(spark.createDataFrame([], f"a long, b long, doc_id {id_type}"),
                   spark.createDataFrame([], f"a long, b long, n_docs long, last_doc {id_type}"),
                   spark.createDataFrame([], "shard int, tables array<binary>"), min_docs, min_chars, shards)

    def _shard(self) -> Column:
        return F.pmod("b", F.lit(self.shards)).cast("int").alias("shard")

    def _recounted(self, postings: DataFrame, touched: DataFrame, fresh: DataFrame) -> LineIndex:
        """``fresh`` has the new counts of all ``touched`` lines that are left."""
        counts = stored(self.counts.join(touched, KEY, "left_anti").unionByName(fresh), "line-counts")
        common = lambda t: t.filter(F.col("n_docs") >= self.min_docs).select(*KEY)
        before, after = common(self.counts), common(counts)
        changes = after.join(before, KEY, "left_anti").withColumn("common", F.lit(True)).unionByName(
            before.join(after, KEY, "left_anti").withColumn("common", F.lit(False)))
        changes = changes.select(self._shard(), "a", "common")
        updated = changes.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            _changed_filter, "shard int, tables array<binary>")
        return replace(self, postings=postings, counts=counts, filters=stored(updated, "line-filters"))

    def insert(self, docs: DataFrame, lines: DataFrame | None = None) -> LineIndex:
        """Count the lines of ``docs``, whose ids must be new to the index."""
        lines = document_lines(docs, self.min_chars) if lines is None else lines
        added = stored(lines.select(*KEY, "doc_id").distinct(), "line-postings")
        new = added.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        fresh = new.unionByName(self.counts.join(new, KEY, "left_semi")).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return self._recounted(self.postings.unionByName(added), new.select(*KEY), fresh)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take documents out again; the lines they held are counted anew."""
        touched = self.postings.join(doc_ids, "doc_id", "left_semi").select(*KEY).distinct()
        left = stored(self.postings.join(doc_ids, "doc_id", "left_anti"), "line-postings")
        fresh = left.join(touched, KEY, "left_semi").groupBy(*KEY).agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        return self._recounted(left, touched, fresh)

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """``doc_id, n_lines, n_dropped, text`` with common lines only in the last document.

        NULL and empty texts are one empty line.  Repeated rows are each
        cleaned; other columns of ``docs`` are ignored.
        """
        lines = document_lines(docs, self.min_chars) if lines is None else lines
        keys = lines.select(self._shard(), *KEY).distinct()
        maybe = keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            _maybe_common, "shard int, a long, b long")
        common = self.counts.filter(F.col("n_docs") >= self.min_docs).join(maybe, KEY, "left_semi")
        drops = (lines.join(common, KEY).filter(F.col("doc_id") != F.col("last_doc"))
                      .groupBy("doc_id", "row").agg(F.collect_set("at").alias("drop")))
        text = F.coalesce("text", F.lit(""))
        rows = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("row"))
                    .join(drops, ["doc_id", "row"], "left")
                    .withColumn("lines", F.split("text", "\n")))
        kept = F.expr("transform(array_except(sequence(0, size(lines) - 1), drop), i -> lines[i])")
        return rows.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                           F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
                           F.when(F.col("drop").isNull(), F.col("text"))
                            .otherwise(F.array_join(kept, "\n")).alias("text"))


def without_common_lines(spark, root: str) -> DataFrame:
    """Line counts of every document and a digest of the text left after line removal."""
    docs = read_corpus(spark, root)
    lines = stored(document_lines(docs, min_chars=20), "lines")
    index = LineIndex.empty(spark, min_chars=20, shards=max(lines.count() // SHARD_LINES, LEAST_SHARDS))
    return index.insert(docs, lines).clean(docs, lines).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
