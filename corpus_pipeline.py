"""From raw documents to training files: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes the documents its predecessor kept.  All but the last return
them with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import contaminated
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.quality_model import corpus_model, quality_scores
from ledgerline.llm.sequences import read_checksums, write_sequences
from ledgerline.llm.simhash import simhash_components
from ledgerline.llm.words import read_corpus
from ledgerline.session import scratch_path, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scores = quality_scores(docs, corpus_model(spark, sf_dir)).filter("score >= 0.3")
    return docs.join(scores.select("doc_id"), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    groups = simhash_components(docs, shingle=3, max_bits=2)
    return docs.join(groups.filter(F.col("doc_id") == F.col("component_id")), "doc_id", "left_semi")


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.join(contaminated(docs, read_corpus(spark, sf_dir, "benchmark")), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; one that the mix repeats comes twice."""
    return mixed_documents(docs, weights=[5, 2, 1])


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_checksums(write_sequences(docs, scratch_path(spark, "token-files"), tokenizer, end_id=2))


STAGES = [
    ("quality classifier", good_quality),
    ("simhash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("source mixing", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each from the written result of the last."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
