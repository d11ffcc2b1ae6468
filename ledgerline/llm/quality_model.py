"""Document quality from labels of whole documents, by attention over passages.

A document is a bag of passages.  Each passage is described by its characters
and by how its words repeat, and encoded by a small network.  A gated
attention learned from the document labels weighs the passages, and the
weighted sum gives the score, so a page of junk inside a clean document
counts, and a long clean document does not hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import read_corpus, slices, split_words

PASSAGE_WORDS = 50
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-", "!?",
           "#*$%&|<>=+~^_@/\\[]{}`"]
KIND = np.full(256, len(CLASSES))  # the rest are control characters and the bytes of other letters
for _i, _chars in enumerate(CLASSES):
    KIND[list(_chars.encode())] = _i


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    words, counts = split_words(texts)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    total, kinds = int(passages.sum()), len(CLASSES) + 1
    out = np.zeros((total, kinds + 6))
    if not len(words):
        return out, passages
    coded = words.dictionary_encode()
    raw = np.frombuffer("".join(coded.dictionary.to_pylist()).encode(), np.uint8)
    sizes = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    by_word = np.stack([np.add.reduceat((KIND[raw] == k).astype(np.int64), begin) for k in range(kinds)], axis=1)
    at = coded.indices.to_numpy().astype(np.int64)
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = np.repeat(np.cumsum(passages) - passages, counts) + place // PASSAGE_WORDS
    filled, first = np.unique(own, return_index=True)
    n = np.diff(np.append(first, len(at)))
    mean = lambda x: np.add.reduceat(x, first) / n
    chars = np.add.reduceat(by_word[at], first)
    shouted = ((by_word[:, 1] > 1) & (by_word[:, 0] == 0)).astype(float)
    marked = (by_word[:, 0] + by_word[:, 1] + by_word[:, 2] + by_word[:, -1] == 0).astype(float)
    again = np.append(False, at[1:] == at[:-1]) & (place % PASSAGE_WORDS > 0)
    distinct = np.bincount(np.unique(own * len(sizes) + at) // len(sizes), minlength=total)[filled]
    out[filled] = np.column_stack([chars / chars.sum(axis=1, keepdims=True), mean(sizes[at].astype(float)) / 10,
                                   mean(shouted[at]), mean(marked[at]), mean(again.astype(float)), distinct / n,
                                   n / PASSAGE_WORDS])
    return out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over passages, trained by gradient descent on document labels.

    A model that has learned nothing gives every document 0.5.
    """

    weights: dict[str, np.ndarray] | None = None

    def __init__(self, width: int = 16, steps: int = 250, rate: float = 0.02, decay: float = 1e-4, seed: int = 7):
        self.width, self.steps, self.rate, self.decay, self.seed = width, steps, rate, decay, seed

    def _forward(self, x: np.ndarray, bags: np.ndarray):
        p, first = self.weights, np.cumsum(bags) - bags
        own = np.repeat(np.arange(len(bags)), bags)
        h = np.tanh(x @ p["encode"] + p["encode0"])
        v, u = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        e = (v * u) @ p["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first)[own])
        weight = e / np.add.reduceat(e, first)[own]
        z = np.add.reduceat(weight[:, None] * h, first)
        return first, own, h, v, u, weight, z, _sigmoid(z @ p["score"] + p["score0"])

    def fit(self, x: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> AttentionModel:
        rng, k = np.random.default_rng(self.seed), self.width
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        p = self.weights = {"encode": start(x.shape[1], k), "encode0": np.zeros(k), "value": start(k, k),
                            "gate": start(k, k), "attend": start(k), "score": start(k), "score0": np.zeros(1)}
        moment = {n: [np.zeros_like(w), np.zeros_like(w)] for n, w in p.items()}
        for step in range(1, self.steps + 1):
            first, own, h, v, u, weight, z, score = self._forward(x, bags)
            d = (score - labels) / len(labels)
            dz = d[:, None] * p["score"]
            pull = (h * dz[own]).sum(axis=1)
            de = weight * (pull - np.add.reduceat(weight * pull, first)[own])
            dv = de[:, None] * p["attend"] * u * (1 - v * v)
            du = de[:, None] * p["attend"] * v * u * (1 - u)
            dh = (weight[:, None] * dz[own] + dv @ p["value"].T + du @ p["gate"].T) * (1 - h * h)
            slopes = {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "value": h.T @ dv, "gate": h.T @ du,
                      "attend": (v * u).T @ de, "score": z.T @ d, "score0": d.sum(keepdims=True)}
            for name, slope in slopes.items():
                a, b = moment[name]
                slope = slope + self.decay * p[name]
                a += 0.1 * (slope - a)
                b += 0.001 * (slope * slope - b)
                p[name] -= self.rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, x: np.ndarray, bags: np.ndarray) -> np.ndarray:
        return np.full(len(bags), 0.5) if self.weights is None else self._forward((x - self.mean) / self.scale, bags)[-1]


def _feature_batches(batches) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        x, bags = passage_features(part.column("text"))
        cuts = np.append(0, np.cumsum(bags))
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], ["label", "x"])


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                        sample_docs: int = 3000) -> AttentionModel:
    """Fit on at most ``sample_docs`` labelled documents, always the same ones.

    Labels without a value or a document are ignored.  When no labelled
    document is left, the model has learned nothing.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).cast("double").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_docs))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text") \
               .mapInArrow(_feature_batches, "label double, x binary").toPandas().sort_values(["label", "x"])
    if not len(rows):
        return AttentionModel()
    width = len(CLASSES) + 7
    x = np.frombuffer(b"".join(rows["x"]), float).reshape(-1, width)
    return AttentionModel().fit(x, rows["x"].str.len().to_numpy() // (8 * width), rows["label"].to_numpy())


def _score_batches(batches, model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        scores = model.score(*passage_features(part.column("text")))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` of every document, between 0 and 1.

    NULL and empty texts are scored as one empty passage; repeated rows are
    each scored, an empty table gives no rows, and other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(partial(_score_batches, model=model), f"doc_id {kind}, score double")


def held_out(doc_id="doc_id"):
    """A fifth of the documents, chosen by id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def corpus_model(spark, root: str) -> AttentionModel:
    return train_quality_model(read_corpus(spark, root), read_corpus(spark, root, "labels").filter(~held_out()))


def scored_corpus(spark, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    scores = quality_scores(read_corpus(spark, root), corpus_model(spark, root))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
