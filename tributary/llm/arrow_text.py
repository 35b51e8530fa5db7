"""Whole-column text work in numpy, over the Arrow buffers that Spark hands to a task.

A text column arrives as one byte buffer with offsets. Words are hashed in place: every
byte is weighted by a power of an odd constant and summed per word, then the sum is
brought back to position zero, so equal words get equal hashes wherever they stand.
No Python string is made for them. Texts are taken in slices of a quarter megabyte, which
keeps the arrays small whatever the size of an Arrow batch; a longer text is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.session import scratch_path

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACES = bytes([0x20, *range(0x09, 0x0E)])
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back: later steps
    start from the stored rows, also after executors are lost. So the shuffle files behind
    them are of no more use, and Spark removes them after the write."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


class Texts(NamedTuple):
    """``data`` holds the UTF-8 bytes of all texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a group of texts. Text i has the words offsets[i] to offsets[i + 1];
    word j lies in the bytes starts[j] to ends[j]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def texts(column: pa.Array) -> Texts:
    """The column's bytes and offsets; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0 or column.buffers()[2] is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(n + 1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that hold at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        offsets = texts(batch.column(column)).offsets
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes the words of texts. ``lower`` folds A-Z to a-z first.

    ``kinds`` gives each byte value a kind; kind 0 separates words, and with more than one
    other kind a word also ends where the kind changes. By default a word is a run of
    bytes other than white space."""

    def __init__(self, lower: bool = False, kinds: np.ndarray | None = None):
        if kinds is None:
            kinds = np.ones(256, np.uint8)
            kinds[list(SPACES)] = 0
        self.kinds = kinds
        self.split_kinds = len(np.unique(kinds)) > 2
        value = np.arange(1, 257, dtype=np.uint64)
        if lower:
            value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
        value[kinds == 0] = 0
        self.value = value
        self.powers = self.inverses = np.ones(1, np.uint64)

    def runs(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to the next one. Separators don't count."""
        n = len(data)
        if n > len(self.powers):
            self.powers, self.inverses = _powers(BASE, n), _powers(BASE_INVERSE, n)
        return mix(np.add.reduceat(self.value[data] * self.powers[:n], starts) * self.inverses[starts])

    def words(self, t: Texts) -> Words:
        n = len(t.data)
        kind = self.kinds[t.data]
        inside = kind > 0
        new = np.ones(n + 1, bool)
        new[1:-1] = kind[1:] != kind[:-1] if self.split_kinds else inside[1:] != inside[:-1]
        new[t.offsets] = True
        edges = np.flatnonzero(new)
        first = np.flatnonzero(inside[edges[:-1]])
        starts, ends = edges[first], edges[first + 1]
        if len(starts) == 0:
            none = np.zeros(0, np.int64)
            return Words(none.astype(np.uint64), np.zeros(len(t.offsets), np.int64), none, none)
        return Words(self.runs(t.data, starts), np.searchsorted(starts, t.offsets), starts, ends)


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, the index of each run's first
    word, and offsets of each text's runs."""
    h = words.hashes
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], counts)
    runs = max(len(h) - size + 1, 0)
    total = np.zeros(runs, np.uint64)
    for i, weight in enumerate(_powers(BASE_INVERSE, size)):
        total += h[i:i + runs] * weight
    return mix(total)[first] if runs else np.zeros(0, np.uint64), first, offsets
