"""Toxicity scores from a sparse linear model over hashed word pairs.

Features are the words of a text, its neighbouring pairs and its pairs with one
word between, hashed into 2**20 buckets and counted once for each text.  The
model is logistic regression trained by FTRL-proximal: every coordinate has its
own learning rate, and the L1 term keeps all but a few weights at exactly zero.
Only those few travel to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrow_text import find_words, hash_spans, hash_words, row_windows, slices, text_bytes
from ledgerwatch.llm.tables import hashed_sample, key_remainder

BUCKET_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def text_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every feature of a column of texts, repeats included."""
    data, offsets = text_bytes(text)
    data = _LOWER[data]
    words = find_words(data, offsets, _BETWEEN_WORDS)
    hashes = hash_words(data, words)
    rows, keys = [words.row], [hashes]
    pairs, triples = row_windows(words, 2), row_windows(words, 3)
    rows += [words.row[pairs], words.row[triples]]
    keys.append(hash_spans(hashes, pairs, pairs + 2))
    keys.append(hashes[triples] * np.uint64(3) ^ hashes[triples + 2] * np.uint64(5))
    return np.concatenate(rows), (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by bucket, in bucket order, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
        total = np.full(n_rows, self.intercept)
        if len(self.buckets):
            table = np.zeros(1 << BUCKET_BITS)
            table[self.buckets] = self.weights
            used = table[buckets] != 0
            once = np.unique(rows[used].astype(np.int64) << BUCKET_BITS | buckets[used])
            total += np.bincount(once >> BUCKET_BITS, table[once & ((1 << BUCKET_BITS) - 1)], n_rows)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 12.0, l2: float = 1.0) -> SparseModel:
    """FTRL-proximal over examples given as arrays of distinct buckets."""
    size = 1 << BUCKET_BITS  # the last coordinate is the intercept, without L1
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(size + 1))
    used = np.flatnonzero(w[:size])
    return SparseModel(used, w[used], float(w[size]))


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows, buckets = text_features(part["text"])
            once = np.unique(rows.astype(np.int64) << BUCKET_BITS | buckets)
            ends = np.searchsorted(once >> BUCKET_BITS, np.arange(len(part) + 1)).astype(np.int32)
            features = pa.ListArray.from_arrays(ends, (once & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], features],
                                             names=["doc_id", "toxic", "features"])


def fit_toxicity(labelled: DataFrame, sample_rows: int = 12_000) -> SparseModel:
    """Train on about ``sample_rows`` rows of (doc_id, text, toxic), chosen by a hash of the key."""
    sample = (hashed_sample(labelled, "doc_id", sample_rows).select("doc_id", "text", F.col("toxic").cast("int"))
              .mapInArrow(_example_rows, "doc_id long, toxic int, features array<int>").toArrow().sort_by("doc_id"))
    examples = [np.asarray(x.values) for x in sample["features"]]
    return train_ftrl(examples, np.asarray(sample["toxic"], float))


def score_toxicity(documents: DataFrame, model: SparseModel) -> DataFrame:
    """Probability that each whole text is toxic; null and empty texts get the model's base rate."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = model.score(*text_features(part["text"]), len(part))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def rate_toxicity(documents: DataFrame, labels: DataFrame, held_out_of: int = 5, sample_rows: int = 12_000) -> DataFrame:
    """Score all ``documents`` by a model learned from ``labels`` (doc_id, toxic 0 or 1).

    Documents whose key's crc32 is divisible by ``held_out_of`` are held out:
    their labels are never read.  About ``sample_rows`` of the others, chosen by a hash
    of the key, train the model.  Rows with null labels teach nothing; without
    any label every text scores one half.  Repeated rows are scored one by one.
    """
    held_out = key_remainder(F.col("doc_id"), held_out_of) == 0
    known = (labels.where("toxic is not null").where(~held_out).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity(documents.select("doc_id", "text").join(hashed_sample(known, "doc_id", sample_rows), "doc_id"), sample_rows)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
