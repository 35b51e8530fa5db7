"""Language of a text, from averaged subword embeddings and a linear softmax.

Subwords are runs of three and four bytes, hashed into a fixed number of embedding rows.
A text is the mean of its subwords' embeddings; a linear layer and a softmax turn it into
language probabilities. Both are trained together by stochastic gradient descent. Since
the mean and the layer are linear, the trained embeddings are multiplied out once into a
row of language scores for each subword, and scoring is a table lookup.

Part of the sample calibrates the result: a temperature that makes the probabilities
honest, and the probability below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import text_slices, texts
from tributary.llm.training import bounded_sample, sums
from tributary.session import prepare

ROWS_BITS = 15
DIMENSION = 12
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    temperature: float
    least: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every text's subwords and the offsets of each text's part."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    folded[(data >= 9) & (data <= 13)] = 32
    padded = np.concatenate([folded, np.zeros(3, np.uint32)])
    three = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    four = (three | padded[3:] << 24) * np.uint32(0x9E3779B1)
    three = three * np.uint32(0x85EBCA6B)
    rows = np.stack([three, four], axis=1) >> np.uint32(32 - ROWS_BITS)
    # The last subwords of a text would run into the next one.
    whole = np.ones(len(data) + 1, bool)
    for back in (1, 2, 3):
        whole[np.maximum(offsets[1:] - back, offsets[:-1])] = False
    whole = whole[:-1]
    return rows[whole].ravel(), np.concatenate([[0], np.cumsum(whole)])[offsets] * 2


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _bags(rows: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found, offsets = subwords(*texts(part.column("text")))
            bags = [np.unique(found[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([k.astype(np.uint32).tobytes() for k, _ in bags], pa.binary()),
                 pa.array([(n / max(n.sum(), 1)).astype(np.float32).tobytes() for _, n in bags], pa.binary())],
                ["lang", "keys", "shares"])

    found = rows.select("lang", "text").mapInArrow(run, "lang string, keys binary, shares binary").collect()
    out = [(r.lang, np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["shares"], np.float32)) for r in found]
    out = sorted((e for e in out if len(e[1])), key=lambda e: (e[0], e[1].tobytes()))
    np.random.default_rng(3).shuffle(out)
    return out


def train(labelled: DataFrame, most: int = 400, epochs: int = 8, rate: float = 2.0, precision: float = 0.99) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``most`` documents of each language.

    One in five of them is kept for calibration: ``least`` is the lowest probability from
    which on predictions reach ``precision`` there."""
    bags = _bags(bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", most))
    languages = sorted({b[0] for b in bags})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << ROWS_BITS, 1), np.float32), 1.0, 0.0)
    number = {name: i for i, name in enumerate(languages)}
    rng = np.random.default_rng(11)
    embedding = rng.normal(0, 0.1, (1 << ROWS_BITS, DIMENSION)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSION, len(languages))).astype(np.float32)
    fit, rest = [b for i, b in enumerate(bags) if i % 5], bags[::5]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(fit)):
            name, keys, shares = fit[i]
            mean = shares @ embedding[keys]
            error = _softmax(mean @ layer)
            error[number[name]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            # Shares are small, so rows move by the share's relative weight in the text.
            embedding[keys] -= step * np.outer(shares / shares.max(), back) * 0.1
    scores = embedding @ layer
    raw = np.array([shares @ scores[keys] for _, keys, shares in rest])
    truth = np.array([number[b[0]] for b in rest])
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(rest)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 30)}
    temperature = float(min(loss, key=loss.get))
    sure = _softmax(raw / temperature).max(axis=1)
    order = np.argsort(-sure)
    right = np.cumsum(raw.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(rest) + 1)
    good = np.flatnonzero(right >= precision)
    least = float(sure[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, scores, temperature, least)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            t = texts(part.column("text"))
            found, offsets = subwords(*t)
            mean = np.stack([sums(model.scores[:, k][found], offsets) for k in range(len(model.languages))], axis=1)
            share = _softmax(mean / np.maximum(np.diff(offsets), 1)[:, None] / model.temperature)
            names = [model.languages[i] for i in share.argmax(axis=1)]
            score = share.max(axis=1)
            lower = t.data | 0x20
            plain = sums(((lower >= 97) & (lower <= 122)).astype(np.int32), t.offsets) > 0
            for i in np.flatnonzero(~plain):
                if not any(c.isalpha() for c in part.column("text")[int(i)].as_py() or ""):
                    names[i], score[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array((score >= model.least) & (np.array(names) != UNKNOWN))],
                ["doc_id", "lang_pred", "score", "accepted"])
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """A row for each document: doc_id, lang_pred, score (its probability) and accepted
    (false where the model is too unsure to be trusted). A null text, and one without any
    letter, is ``und`` with score 0."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double, accepted boolean")
