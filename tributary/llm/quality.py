"""Text quality from hashed word n-grams and logistic regression.

Features are single words, pairs of neighbouring words, and a mark for each word that
also stands one or two places before, hashed into a fixed number of weights. Their values are shares
of the text's features, so length doesn't count. The weights are learned with
follow-the-regularised-leader updates, which leave most of them at zero. A score is the
sparse dot product of weights and values, through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import Hasher, Words, grams, text_slices, texts
from tributary.llm.training import TOKEN_KINDS, examples, labelled_sample, sums
from tributary.session import prepare

BITS = 18
SCALE = 20.0
REPEAT = np.uint64(1)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers: first every word's own, then that of the pair which begins there."""
    pairs, first, _ = grams(words, 2)
    both = np.stack([words.hashes, words.hashes], axis=1)
    if len(pairs):
        again = words.hashes[first] == words.hashes[first + 1]
        again[1:] |= (words.hashes[first[1:] - 1] == words.hashes[first[1:] + 1]) & (np.diff(first) == 1)
        both[first, 1] = np.where(again, REPEAT, pairs)
    return (both >> np.uint64(64 - BITS)).astype(np.int64).ravel(), words.offsets * 2


def train(docs: DataFrame, labels: DataFrame, most: int = 2500, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.5, l2: float = 0.1) -> np.ndarray:
    """Weights from the texts of about ``most`` documents of each ``quality`` (0 or 1) in
    ``labels``; the last weight is the bias. Labels count alike, whatever their shares."""
    data = examples(labelled_sample(docs, labels, "quality", most), "quality", features, Hasher(lower=True, kinds=TOKEN_KINDS))
    share = {y: sum(e[0] == y for e in data) / max(len(data), 1) for y in (0, 1)}
    size = (1 << BITS) + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size, np.float32)
    for _ in range(epochs):
        for y, keys, counts in data:
            keys = np.append(keys, size - 1).astype(np.int64)
            x = np.append(counts * (SCALE / counts.sum()), 1.0)
            own = z[keys]
            w = np.where(np.abs(own) <= l1, 0.0,
                         -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[keys])) / alpha + l2))
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - y) * x * 0.5 / max(share[y], 1e-6)
            z[keys] += g - (np.sqrt(n[keys] + g * g) - np.sqrt(n[keys])) / alpha * w
            n[keys] += g * g
    live = np.abs(z) > l1
    weights[live] = -(z[live] - np.sign(z[live]) * l1) / ((beta + np.sqrt(n[live])) / alpha + l2)
    return weights


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True, kinds=TOKEN_KINDS)
        for part in text_slices(batches, "text"):
            keys, offsets = features(hasher.words(texts(part.column("text"))))
            dot = SCALE * sums(weights[keys], offsets) / np.maximum(np.diff(offsets), 1) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(dot, -30, 30))))], ["doc_id", "score"])
    return run


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """A row for each document: doc_id and score, the probability of good quality. A null
    or blank text gets the score of a text without known words. Rows that repeat are scored
    each."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(weights), "doc_id long, score double")
