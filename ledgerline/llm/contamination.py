"""Finding copies of test items in training documents, edited ones included.

Word n-grams of the test items are seeds.  Where a document holds a seed, the
passage around it is aligned with the item by Smith-Waterman, so that changed,
missing and added words only lower the score.  Every n-gram is a seed however
many documents hold it, since it may be the only one that an edited copy has
left; passages with too few words of the item are set aside before they are
aligned.  Test items are taken in blocks of bounded size, each held against
all documents in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import gram_hashes, hash_words, inside, read_corpus, slices, split_words

PUNCTUATION = ".,;:!?\"'()[]{}<>*_-|#"
MATCH, OTHER, GAP = 2, -1, -1
#: Words of items that are aligned at a time, however long the items are.
ALIGNED_WORDS = 1 << 17
HITS = 1 << 20
TABLE = 1 << 22


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without punctuation around them, and words per text."""
    words, counts = split_words(texts)
    return hash_words(pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)), counts


class SeedTable:
    """The n-grams of a block of test items and where they stand in them."""

    def __init__(self, ids: list, texts: list[str], n: int):
        self.ids = ids
        self.words, self.counts = plain_words(pa.array(texts, pa.string()))
        self.starts = np.cumsum(self.counts) - self.counts
        owner = np.repeat(np.arange(len(ids)), self.counts)
        found = []
        for size in sorted({min(n, c) for c in self.counts.tolist() if c}):
            at = inside(self.counts, size)
            own = owner[at]
            mine = (self.counts[own] >= n) if size == n else (self.counts[own] == size)
            at, own = at[mine], own[mine]
            found.append(pd.DataFrame({"n": size, "gram": gram_hashes(self.words, size)[at], "item": own,
                                       "place": at - self.starts[own]}))
        self.grams = pd.concat(found) if found else pd.DataFrame(columns=["n", "gram", "item", "place"])

    def hits(self, words: np.ndarray, counts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Word positions of a slice that hold a seed, with the seed's items and places, about ``HITS`` at a time."""
        for size, seeds in self.grams.groupby("n"):
            at, grams = inside(counts, size), gram_hashes(words, size)
            known = np.zeros(TABLE, bool)
            known[(seeds["gram"].to_numpy(np.uint64) % np.uint64(TABLE)).astype(np.int64)] = True
            at = at[known[(grams[at] % np.uint64(TABLE)).astype(np.int64)]]
            found = pd.DataFrame({"at": at, "gram": grams[at]})
            found = found[found["gram"].isin(seeds["gram"])]
            if len(found):
                times = found["gram"].map(seeds["gram"].value_counts()).to_numpy(np.int64)
                for _, some in found.groupby(np.cumsum(times) // HITS):
                    yield some.merge(seeds, on="gram")


def shared_words(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """At least the number of words in each row of ``items`` that the same row of ``passages`` holds."""
    row = np.arange(len(items), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    held = np.zeros(TABLE, bool)
    held[((passages ^ row) % np.uint64(TABLE)).astype(np.int64)] = True
    return held[((items ^ row) % np.uint64(TABLE)).astype(np.int64)].sum(axis=1)


def alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each row of ``items`` with the same row of ``passages``.

    Rows are padded with values that match nothing.  Gaps in a passage are
    resolved for a whole row at once by a running maximum.
    """
    width = passages.shape[1]
    slope = -GAP * np.arange(width, dtype=np.int32)
    row, best = np.zeros(passages.shape, np.int32), np.zeros(len(items), np.int32)
    for i in range(items.shape[1]):
        step = np.where(passages == items[:, i:i + 1], MATCH, OTHER).astype(np.int32)
        step[:, 1:] += row[:, :-1]
        step = np.maximum(np.maximum(step, row + GAP), 0)
        row = np.maximum.accumulate(step + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best


def _padded(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, filler: int) -> np.ndarray:
    at = starts[:, None] + np.arange(sizes.max())
    return np.where(at < (starts + sizes)[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(filler))


def _bounded_parts(pairs: pd.DataFrame, sizes: np.ndarray) -> Iterator[pd.DataFrame]:
    """Parts of ``pairs`` with items of similar ``sizes``, at most ``ALIGNED_WORDS`` in all or a single pair."""
    widths = np.left_shift(1, np.ceil(np.log2(sizes)).astype(np.int64))
    for width in np.unique(widths):
        same = pairs[widths == width]
        step = max(ALIGNED_WORDS // int(width), 1)
        for lo in range(0, len(same), step):
            yield same.iloc[lo:lo + step]


def _match_batches(batches, seeds: SeedTable, least_score: float) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, counts = plain_words(part.column("text"))
        ends = np.cumsum(counts)
        doc = np.repeat(np.arange(len(counts)), counts)
        close = []
        for pairs in seeds.hits(words, counts):
            item = pairs["item"].to_numpy(np.int64)
            size, own = seeds.counts[item], doc[pairs["at"].to_numpy(np.int64)]
            begin = pairs["at"].to_numpy(np.int64) - pairs["place"].to_numpy(np.int64)
            # passages reach half an item beyond it, and one stands for all seeds that agree roughly on its place
            pairs = pd.DataFrame({"doc": own, "item": item, "cell": begin // np.maximum(size // 4, 1), "begin": begin})
            pairs = pairs.drop_duplicates(["doc", "item", "cell"])
            for p in _bounded_parts(pairs, seeds.counts[pairs["item"].to_numpy()]):
                item, own = p["item"].to_numpy(), p["doc"].to_numpy()
                size = seeds.counts[item]
                start = np.maximum(p["begin"].to_numpy() - size // 2 - 1, ends[own] - counts[own])
                stop = np.minimum(p["begin"].to_numpy() + size + size // 2 + 1, ends[own])
                wanted = _padded(seeds.words, seeds.starts[item], size, 1)
                passages = _padded(words, start, stop - start, 2)
                # the score can't exceed the share of the item's words that the passage holds
                able = shared_words(wanted, passages) / size >= least_score
                scores = alignment_scores(wanted[able], passages[able]) / (MATCH * size[able])
                close.append(p[able].assign(score=scores)[scores >= least_score])
        if not close:
            continue
        pairs = pd.concat(close).sort_values(["score", "begin"], ascending=[False, True]).drop_duplicates(["doc", "item"])
        at = np.maximum(pairs["begin"].to_numpy() - (ends - counts)[pairs["doc"].to_numpy()], 0)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(pairs["doc"].to_numpy())),
             pa.array([seeds.ids[i] for i in pairs["item"]], pa.int64()), pa.array(pairs["score"].to_numpy()),
             pa.array(at, pa.int64())], ["doc_id", "item_id", "score", "first_word"])


def contaminated(docs: DataFrame, items: DataFrame, n: int = 4, least_score: float = 0.5,
                 block_items: int = 20_000) -> DataFrame:
    """``doc_id, item_id, score, first_word`` for each document and test item found in it.

    ``score`` is the share of the best possible alignment score.  Items
    without words match nothing; items shorter than ``n`` words are their own
    seed.  NULL and empty texts hold nothing, repeated rows are each reported,
    empty tables give no rows, and other columns are ignored.  ``items`` is
    the query set: it passes through the driver ``block_items`` rows at a time.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, item_id long, score double, first_word long"
    texts, result = docs.select("doc_id", "text"), spark.createDataFrame([], schema)
    rows = items.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toLocalIterator()
    while block := [r for r, _ in zip(rows, range(block_items))]:
        seeds = SeedTable([r[0] for r in block], [r[1] or "" for r in block], n)
        result = result.unionByName(texts.mapInArrow(
            partial(_match_batches, seeds=seeds, least_score=least_score), schema))
    return result


def leaked_items(spark, root: str) -> DataFrame:
    """Every document that holds a test item, with the item and how closely it matches."""
    return contaminated(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
