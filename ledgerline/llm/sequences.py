"""Token ids as equal-length sequences in Arrow files with random access.

Documents are tokenized in order of their ids, each followed by an end id,
and the ids fill sequences of ``length`` tokens.  A file has record batches of
fixed-size lists: the ids, and a mask with one bit per token that is clear
only in the padding of the last sequence.  Files are uncompressed, so a memory-mapped
reader gets a sequence without copying it.  An index says where each
document lies.  Every task writes a file of its own; a file left by a task
that was lost is in no index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path, stored
from .words import WHITE, read_corpus, slices, split_words

ROWS = 64
CACHED_WORDS = 400_000
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[]^_{|}~'


class WordTokenizer:
    """Token ids of many texts, for tokenizers that never join text across white space.

    Every distinct word is encoded once and remembered while there is room;
    when room runs out, the words not met lately go first.  If the tokenizer
    also keeps letters and punctuation apart, the marks at the end of a word
    are encoded on their own, so that a word is new only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.code, self.dtype = ("I", np.uint32) if wide else ("H", np.uint16)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        marks, pre = "".join(c for c in PUNCTUATION if c not in added), self.tokenizer.pre_tokenizer
        apart = pre is not None and all([span for _, span in pre.pre_tokenize_str("a" + m)] == [(0, 1), (1, 1 + len(m))]
                                        for m in [*marks, marks])
        self.marks = marks if apart else ""
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if any(ids(f"ab{space}Cd 12") != ids("ab") + ids("Cd") + ids("12") for space in WHITE):
            raise ValueError(f"{path} joins text across white space")

    def _parts(self, word: str) -> tuple[str, ...]:
        stem = word.rstrip(self.marks) if self.marks else word
        return (stem, word[len(stem):]) if len(stem) < len(word) and stem[-1:].isalpha() else (word,)

    def _encoded_line(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words of letters, encoded as one line; nothing if the tokenizer cuts any of them before it encodes."""
        line = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        owner = np.array(line.word_ids, np.float64)  # no word: NaN
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        if len(first) == len(words) and (owner[first] == np.arange(len(words))).all():
            raw, size = array(self.code, line.ids).tobytes(), self.dtype().itemsize
            ends = np.append(first, len(owner)) * size
            yield from zip(words, (raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())))

    def _learn(self, words: list[str]) -> None:
        """Make sure that ``known`` has all ``words``."""
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        known.update((w, older[w]) for w in words if w not in known and w in older)
        new = {w: self._parts(w) for w in words if w not in known}
        parts = list({p for found in new.values() for p in found if p not in known})
        letters = [p for p in parts if p.isalpha()]
        for lo in range(0, len(letters), 4096):
            known.update(self._encoded_line(letters[lo:lo + 4096]))
        parts = [p for p in parts if p not in known]
        for lo in range(0, len(parts), 4096):
            part = parts[lo:lo + 4096]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((w, array(self.code, e.ids).tobytes()) for w, e in zip(part, found))
        known.update((w, b"".join([known[p] for p in found])) for w, found in new.items() if len(found) > 1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and the number of ids of each text, its end id included."""
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        pieces = [self.known[w] for w in distinct]
        table = np.frombuffer(b"".join(pieces), self.dtype)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype().itemsize
        at = coded.indices.to_numpy()
        lengths = sizes[at] if len(at) else np.empty(0, np.int64)
        before = np.cumsum(lengths) - lengths
        source = np.repeat((np.cumsum(sizes) - sizes)[at] - before if len(at) else lengths, lengths)
        source += np.arange(len(source))
        per_text = np.add.reduceat(np.append(lengths, 0), np.append(np.cumsum(counts) - counts, len(lengths)))[:-1]
        per_text = np.where(counts > 0, per_text, 0) + 1
        ends = np.cumsum(per_text) - 1
        ids = np.full(per_text.sum(), end_id, self.dtype)
        body = np.ones(len(ids), bool)
        body[ends] = False
        ids[body] = table[source]
        return ids, per_text


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it has met."""
    return WordTokenizer(path)


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


class SequenceWriter:
    """Fills sequences of ``length`` ids and writes them ``ROWS`` at a time."""

    def __init__(self, uri: str, length: int, dtype):
        fs, path = _filesystem(uri)
        fs.create_dir(os.path.dirname(path), recursive=True)
        self.length, self.held, self.n_held, self.dtype = length, [], 0, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.uint8(), length // 8))])
        self.sink = fs.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= ROWS * self.length:
            ids = np.concatenate(self.held)
            full = len(ids) // (ROWS * self.length) * ROWS * self.length
            for lo in range(0, full, ROWS * self.length):
                self._write(ids[lo:lo + ROWS * self.length])
            self.held, self.n_held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        room = -len(ids) % self.length
        mask = np.packbits(np.arange(len(ids) + room) < len(ids), bitorder="little")
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), size) for values, size in (
            (np.concatenate([ids, np.zeros(room, self.dtype)]), self.length), (mask, self.length // 8))]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            self._write(np.concatenate(self.held))
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, uri: str):
        fs, path = _filesystem(uri)
        local = isinstance(fs, pafs.LocalFileSystem)
        self.source = pa.memory_map(path) if local else fs.open_input_file(path)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("ids").type.list_size

    def _values(self, batch: int, column: str) -> np.ndarray:
        return self.reader.get_batch(batch).column(column).flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and packed mask bits of sequence ``i``, without a copy."""
        at, width = i % ROWS, self.length // 8
        return (self._values(i // ROWS, "ids")[at * self.length:(at + 1) * self.length],
                self._values(i // ROWS, "mask")[at * width:(at + 1) * width])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        size = ROWS * self.length
        parts = [self._values(b, "ids")[max(start - b * size, 0):stop - b * size]
                 for b in range(start // size, -(-stop // size))]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _write_batches(batches, folder: str, tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    writer, done = None, 0
    for part in slices(batches):
        if writer is None:
            encoder = word_tokenizer(tokenizer)
            uri = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
            writer = SequenceWriter(uri, length, encoder.dtype)
        ids, counts = encoder.encode(part.column("text"), end_id)
        writer.add(ids)
        starts = done + np.cumsum(counts) - counts
        done += len(ids)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([uri] * len(counts)), pa.array(starts), pa.array(counts)],
            ["doc_id", "file", "at", "n_tokens"])
    if writer is not None:
        writer.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write ``docs`` in order of ``doc_id`` and return the index that was stored with them.

    The index has ``doc_id, file, at, start, n_tokens``: where a document
    begins in its file and in the whole corpus.  ``length`` is a multiple of 8.
    NULL and empty texts are a single end id, repeated rows are all written,
    an empty table gives an empty index, and other columns are ignored.
    ``folder`` must be a URI or path that all executors share.
    """
    kind = dict(docs.dtypes)["doc_id"]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = stored(ordered.mapInArrow(
        partial(_write_batches, folder=folder, tokenizer=tokenizer, end_id=end_id, length=length),
        f"doc_id {kind}, file string, at long, n_tokens long"), "sequence-index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")) \
                 .withColumn("part", F.substring_index("file", "/", -1)) \
                 .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(files, "file").select("doc_id", "file", "at", (F.col("base") + F.col("at")).alias("start"),
                                            "n_tokens")


def _checksums(batches) -> Iterator[pa.RecordBatch]:
    uri, reader = None, None
    for batch in batches:
        found = []
        for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
            if file != uri:
                uri, reader = file, SequenceFile(file)
            found.append(zlib.crc32(reader.tokens(at, at + n).astype("<u4").tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(found, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_checksums(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` with each document's ids read back from its file."""
    kind = dict(index.dtypes)["doc_id"]
    return index.mapInArrow(_checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token sequences and read every document back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_checksums(write_sequences(read_corpus(spark, root), scratch_path(spark, "sequences"), tokenizer, 2))
