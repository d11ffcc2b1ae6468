"""Exact round trip of token ids through the sequence files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.sequences import SequenceFile, WordTokenizer, read_checksums, write_sequences
from ledgerline.session import scratch_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    texts = ["Hello, World's end", None, "", "  \n", "x<|endoftext|>y <|endoftext|>", "a b c\u0085d # ## !",
             "Οδυσσεύς ΟΔΥΣΣΕΎΣ Σ", "é ́e İstanbul", "word " * 9000, "漢字かな 12345 3.14", "tail",
             "tail. tail, (tail)!? it's' 's. don't; e\u0301. x<\u0338 a|b|. <|endoftext|>. END%%% 7.5%"]
    rows = [(i * 7 - 10, t, "x") for i, t in enumerate(texts * 3)] + [(-10, texts[0], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    index = write_sequences(df, scratch_path(spark, "sequences"), PATH, end_id=2, length=64)
    encode = Tokenizer.from_file(PATH).encode
    want, start, stream = [], 0, []
    for i, t, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = encode(t or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, stream = start + len(ids), stream + ids
    assert sorted(map(tuple, read_checksums(index).collect())) == want
    row = index.orderBy("start").first()
    reader = SequenceFile(row.file)
    ids, mask = reader.sequence(0)
    used = np.unpackbits(mask, bitorder="little").astype(bool)
    assert ids[used].tolist() == stream[:used.sum()] and len(ids) == 64
    assert not ids.flags.owndata


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert read_checksums(write_sequences(df, scratch_path(spark, "s"), PATH, 2)).collect() == []


def test_words_are_forgotten_and_learned_again(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.sequences.CACHED_WORDS", 3)
    tokenizer, plain = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    for text in ["one two, three. four", "two, five six!", "one one two, seven", "", "four. three six!"]:
        ids, counts = tokenizer.encode(pa.array([text]), 2)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids + [2]
        assert counts.tolist() == [len(ids)]
