"""Vectorized word handling inside Spark tasks.

Words are runs of characters other than space, tab and the line controls up
to carriage return.  Texts are taken in slices of bounded size, so a task's
memory does not depend on how many rows Arrow puts in a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20


def read_corpus(spark, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def word_count(text: Column) -> Column:
    """Number of words of a text column; NULL has none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x")
    return F.length(F.translate(marked, WHITE, "")).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each part (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in order, and the number of each text (NULL: 0)."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the number of words of each text (NULL: 0)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    total = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), np.diff(total[ends])


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    table = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()),
                        np.uint64, len(coded.dictionary))
    return table[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal bits of similar values spread."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def gram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; positions near the end are left out.

    The caller drops grams that cross from one text into the next.
    """
    size, block, done, out = 1, h, 0, None
    while True:
        if n & size:
            if out is None:
                out = block
            else:
                m = min(len(out), len(block) - done)
                out = mix(out[:max(m, 0)] * np.uint64(0x9E3779B97F4A7C15) + block[done:done + max(m, 0)])
            done += size
        if done == n:
            return out[:max(len(h) - n + 1, 0)]
        block = mix(block[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + block[size:]) if len(block) > size \
            else block[:0]
        size *= 2


def joined(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """The words of each text joined by single spaces."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words), " ")


def inside(counts: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words lie within one text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)
