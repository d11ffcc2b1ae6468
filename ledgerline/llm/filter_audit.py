"""How the filters of a corpus overlap, whatever the order they are applied in.

The documents are streamed file by file.  Each gets a mask with one bit per
filter it fails.  Whether it repeats a smaller document's text is not known
until all files are read, so the stream keeps the smallest id of every text:
when a smaller one arrives, the mask counted for the earlier one is taken
back and counted anew as a repeat.  What is left are numbers of documents per
part and mask, from which every order of the filters follows.
"""

from __future__ import annotations

import json
import os
import pickle
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import scratch_path
from ..streaming.feeds import read_stream
from .words import read_corpus, slices, split_words, text_bytes

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKED, COPIED = (1 << i for i in range(5))
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 100, 80, 10
MARKS = np.isin(np.arange(256), list(b"#$%&*|"))
TEXTS = 2000
KINDS = ["part", "mask", "good", "toxic"]
KIND = "part string, mask int, good int, toxic int"
COUNTS = KIND + ", n long"


def _per_text(flags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    return np.diff(np.append(0, np.cumsum(flags))[np.append(0, np.cumsum(counts))])


def text_masks(texts: pa.Array) -> np.ndarray:
    """One bit for each filter that a text fails by itself; NULL is an empty text."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    size = max(len(coded.dictionary), 1)
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * size + coded.indices.to_numpy())
    distinct = np.bincount(pairs // size, minlength=len(counts))
    data, sizes = text_bytes(texts)
    capitals, marks = _per_text((data >= 65) & (data <= 90), sizes), _per_text(MARKS[data], sizes)
    length = pc.utf8_length(pc.fill_null(texts, "")).to_numpy()
    return (SHORT * (counts < MIN_WORDS) + REPETITIVE * (100 * distinct < MIN_DISTINCT * counts)
            + SHOUTING * (100 * capitals > MAX_CAPITALS * length) + MARKED * (marks > 0)).astype(np.int32)


def _masked_batches(batches) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        digests = [xxhash.xxh3_128_digest(t) for t in pc.fill_null(part.column("text"), "").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pc.fill_null(part.column("lang"), ""), pa.array(digests, pa.binary()),
             pa.array(text_masks(part.column("text")))], ["doc_id", "part", "digest", "mask"])


def _grouped_batches(batches) -> Iterator[pa.RecordBatch]:
    """Documents of a task that share text, part and labels as one row, however many they are."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["digest", *KINDS]).aggregate([("doc_id", "min"), ("doc_id", "count")])
        yield from rows.rename_columns(["digest", *KINDS, "doc_id", "n"]).to_batches()


def _retract(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new documents; the state has the first document of every text seen.

    Documents count as copies until they are found to be the first with their
    text; an earlier first one that loses this place becomes a copy again.
    """
    new = pd.concat(frames)[["digest", *KINDS, "doc_id", "n"]]
    old = pickle.loads(state.get[0]) if state.exists else new[:0]
    both = pd.concat([old.assign(n=0), new])
    first = both.sort_values("doc_id", kind="stable").drop_duplicates("digest")
    fresh = first[first["n"] > 0]
    gone = old[old["digest"].isin(fresh["digest"])]
    copies = pd.concat([new, fresh.assign(n=-1), gone.assign(n=1)])
    changes = pd.concat([copies.assign(mask=copies["mask"] | COPIED), fresh.assign(n=1), gone.assign(n=-1)])
    state.update((pickle.dumps(first[["digest", *KINDS, "doc_id"]]),))
    yield changes.groupby(KINDS, as_index=False)["n"].sum()


def mask_counts(docs: DataFrame, labels: DataFrame, folder: str, states: int = 1000) -> DataFrame:
    """``part, mask, good, toxic, n``: documents per language, failed filters and labels.

    ``docs`` is a stream.  It runs until all files there are at the start are
    read; ``folder`` keeps its progress, so a later call takes in the files
    that have come since.  A micro-batch that is tried again replaces its
    own changes.  Texts are dealt to ``states`` groups by their digest, each
    with one state; some thousand texts in each are a good number, and all
    calls for a folder must agree on it.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    masked = docs.select("doc_id", "text", "lang").mapInArrow(_masked_batches, f"doc_id {kind}, part string, digest binary, mask int")
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n)
                                           for c, n in (("quality", "good"), ("toxic", "toxic"))))
    known = masked.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    changes = known.select("digest", *KINDS, "doc_id").mapInArrow(_grouped_batches, f"digest binary, {KIND}, doc_id {kind}, n long") \
                   .withColumn("state", F.pmod(F.hash("digest"), F.lit(states))).groupBy("state").applyInPandasWithState(
                       _retract, COUNTS, "texts binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy(KINDS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    spark.createDataFrame([], COUNTS).write.mode("ignore").parquet(f"{folder}/changes/batch=-1")  # in case no file is there
    changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True) \
           .start().awaitTermination()
    return spark.read.schema(COUNTS).parquet(f"{folder}/changes").groupBy(KINDS).agg(F.sum("n").alias("n")).filter("n != 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its place in every order, from the numbers of documents per mask.

    ``kept`` documents pass the filters so far and ``removed`` ones fail this
    one first.  ``redundant`` ones fail it but went earlier, ``unique_fails``
    fail no other.  ``good_lost`` and ``toxic_lost`` are removed ones with
    that label; ``shapley`` is what the filter removes over all orders.
    """
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name], "earlier": sum(bit[o] for o in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    rows = counts.select("*", F.inline(listed))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("earlier")) > 0
    total = lambda test, name: F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name)
    found = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"),
        total(F.col("mask") == F.col("own"), "unique_fails"), total(fails & ~gone & (F.col("good") == 1), "good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1), "toxic_lost"))
    shapley = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(shapley, ["part", "own"]).drop("own")


def audited_filters(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Stream all documents in about ``batches`` micro-batches and compare all orders of the filters.

    NULL texts and languages count as empty ones, repeated rows of a document
    as copies of it, an empty table gives no rows, and other columns are
    ignored.
    """
    stored = read_corpus(spark, root)
    stream = read_stream(spark, os.path.join(root, "documents.parquet"), stored.schema, -(-len(stored.inputFiles()) // batches))
    counts = mask_counts(stream, read_corpus(spark, root, "labels"), scratch_path(spark, "filter-audit"),
                         states=1 + stored.count() // TEXTS)
    return filter_orders(counts)
