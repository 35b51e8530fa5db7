"""Severity of toxic language, by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse. One set of word weights serves all
grades; each grade only has a threshold of its own. The chance that a text is worse than
grade k is logistic(weights . words - threshold k), and the expected severity is the sum
of these chances. Only words whose use sets toxic texts apart get a weight, so a
long text doesn't gather suspicion from ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import Hasher, Words, text_slices, texts
from tributary.llm.training import TOKEN_KINDS, examples, labelled_sample
from tributary.session import prepare

BITS = 20
GRADES = 3
#: Standard errors that a word's use must differ by.
SURE = 6.0


class SeverityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return (words.hashes >> np.uint64(64 - BITS)).astype(np.int64), words.offsets


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grades(toxic: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Grade of each labelled text. Clean ones have 0; toxic ones 1 to GRADES, in equal
    parts by how much they hold of the words that mark toxic texts."""
    cuts = np.quantile(evidence[toxic & (evidence > 0)], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + np.searchsorted(cuts, evidence, side="right"), 0)


def train(docs: DataFrame, labels: DataFrame, most: int = 2500, epochs: int = 60, rate: float = 0.5, l1: float = 1e-3) -> SeverityModel:
    """Learn from the texts of about ``most`` documents of each ``toxic`` (0 or 1) in
    ``labels``. Where no word marks toxic texts, the model calls none toxic."""
    data = examples(labelled_sample(docs, labels, "toxic", most), "toxic", features, Hasher(lower=True, kinds=TOKEN_KINDS))
    weights, thresholds = np.zeros(1 << BITS, np.float32), np.arange(1.0, GRADES + 1)
    if len({e[0] for e in data}) < 2:
        return SeverityModel(weights, thresholds)
    seen = np.full((2, 1 << BITS), 0.5)
    totals = np.array([sum(e[0] == y for e in data) + 1.0 for y in (0, 1)])
    for y, keys, _ in data:
        seen[int(y), keys] += 1
    # Only words that clean and toxic texts use differently, beyond chance, get a weight.
    share, both = seen / totals[:, None], seen.sum(axis=0) / totals.sum()
    telling = np.abs(share[1] - share[0]) > SURE * np.sqrt(both * (1 - np.minimum(both, 0.999)) * (1 / totals).sum())
    marks = share[1] > share[0]
    if not any(e[0] == 1 and (telling & marks)[e[1]].any() for e in data):
        return SeverityModel(weights, thresholds)
    moved, moved_t = np.full(1 << BITS, 1e-2), np.full(GRADES, 1e-2)
    bags = [(keys[telling[keys]], np.log1p(counts[telling[keys]])) for _, keys, counts in data]
    toxic = np.array([e[0] == 1 for e in data])
    level = grades(toxic, np.array([x[marks[keys]].sum() for keys, x in bags]))
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            keys, x = bags[i]
            # Each threshold is a yes-or-no question about the same weighted sum.
            error = _chance(weights[keys] @ x - thresholds) - (level[i] > np.arange(GRADES))
            g = error.sum() * x
            moved[keys] += g * g
            step = rate / np.sqrt(moved[keys])
            w = weights[keys] - step * g
            weights[keys] = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
            moved_t += error * error
            thresholds = np.maximum.accumulate(thresholds + rate / np.sqrt(moved_t) * error)
    return SeverityModel(weights, thresholds)


def _chances(model: SeverityModel, hasher: Hasher, part: pa.RecordBatch) -> np.ndarray:
    """Each text's chances to be worse than grade 0, 1 and so on."""
    keys, offsets = features(hasher.words(texts(part.column("text"))))
    return _chance(_weighed(model.weights, keys, offsets)[:, None] - model.thresholds)


def _grade(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True, kinds=TOKEN_KINDS)
        for part in text_slices(batches, "text"):
            worse = _chances(model, hasher, part)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(worse.sum(axis=1)), pa.array((worse >= 0.5).sum(axis=1), pa.int32()),
                 pa.array(worse[:, 0] >= 0.5)], ["doc_id", "severity", "grade", "toxic"])
    return run


def _clean(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True, kinds=TOKEN_KINDS)
        for part in text_slices(batches, "text"):
            yield part.filter(pa.array(_chances(model, hasher, part)[:, 0] < 0.5))
    return run


def _weighed(weights: np.ndarray, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Weighted sum of each text's words, with repeats of a word damped as in training."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    live = weights[keys] != 0
    pairs, counts = np.unique(text[live] << BITS | keys[live], return_counts=True)
    part = weights[pairs & ((1 << BITS) - 1)] * np.log1p(counts)
    return np.bincount(pairs >> BITS, part, len(offsets) - 1)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """A row for each document: doc_id, severity (expected grade), grade (the highest that
    is likelier reached than not) and toxic (grade over 0). A null or blank text has no
    words and is judged as such: clean. Rows that repeat are judged each."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _grade(model), "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text :func:`severity` calls clean."""
    prepare(docs.sparkSession)
    return docs.mapInArrow(_clean(model), docs.schema)
