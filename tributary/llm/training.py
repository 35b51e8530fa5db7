"""Bounded training data for text models that are fitted on the driver.

Models learn from a sample whose size is a parameter, so the driver's share of the work
stays the same for any corpus; the scoring of all texts runs in Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import Hasher, Words, text_slices, texts
from tributary.session import prepare

#: Kinds of bytes for words that also end where letters, digits and signs meet.
TOKEN_KINDS = np.full(256, 3, np.uint8)
TOKEN_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
TOKEN_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
TOKEN_KINDS[ord("0"):ord("9") + 1] = 2

Example = tuple[object, np.ndarray, np.ndarray]
#: From the words of some texts: feature numbers and offsets of each text's features.
Features = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def learning_rows(docs: DataFrame) -> DataFrame:
    """The documents that models may learn from: three quarters, chosen by doc_id."""
    return docs.where(~held_out("doc_id"))


def held_out(column: str):
    """Whether a document is kept for testing. A null id is neither kept nor learned from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all where there are fewer, the same each time."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)) < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of about ``most`` documents of label 0 and as many of label 1. They are chosen
    among the labels, so only a bounded list of ids goes to the texts."""
    prepare(docs.sparkSession)
    chosen = bounded_sample(labels.select("doc_id", label).where(F.col(label).isin(0, 1)), label, most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def examples(rows: DataFrame, label: str, features: Features, hasher: Hasher) -> list[Example]:
    """Label, distinct feature numbers and their counts of each row of a bounded sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            numbers, offsets = features(hasher.words(texts(part.column("text"))))
            bags = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array([k.astype(np.uint32).tobytes() for k, _ in bags], pa.binary()),
                 pa.array([n.astype(np.float32).tobytes() for _, n in bags], pa.binary())], ["label", "keys", "counts"])

    kind = rows.schema[label].dataType.simpleString()
    found = (rows.select("doc_id", F.col(label).alias("label"), "text")
             .mapInArrow(lambda b: run(b), f"label {kind}, keys binary, counts binary").collect())
    out = [(r.label, np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["counts"], np.float32)) for r in found]
    out.sort(key=lambda e: (str(e[0]), e[1].tobytes(), e[2].tobytes()))
    np.random.default_rng(7).shuffle(out)
    return [e for e in out if len(e[1])]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values; zero for a text without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]
