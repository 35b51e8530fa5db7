"""Documents packed into training sequences of one length, without padding.

Each document's ids are cut into full sequences and a rest. The rests are put together by
minimum bin slack: a sequence starts with the longest rest left, and subset sums over the
others, kept as the bits of one integer, show the fullest it can get. Walking the sums
back tells how many rests of each length to take. If no choice fills the sequence, the
next rest is cut to fit.

A task packs its own documents as it reads them, so nothing is shuffled, and it holds the
rests of one batch at most. What its last rests leave over becomes shorter sequences,
each as long as a power of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import text_slices, texts
from tributary.llm.token_files import with_end
from tributary.llm.tokens import ENCODE_BYTES, encoder
from tributary.session import prepare

#: Rests are packed once this many sequences' worth is there.
WINDOW = 256
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fullest(room: int, stock: dict[int, int]) -> dict[int, int]:
    """How many of each length in ``stock`` (length to count) add up to the largest sum that
    is at most ``room``."""
    reached, steps, all_bits = 1, [], (2 << room) - 1
    for length in sorted((x for x in stock if x <= room), reverse=True):
        for _ in range(min(stock[length], room // length)):
            wider = (reached | reached << length) & all_bits
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return taken


class Packer:
    """Gives pieces (document, start, end, sequence, offset) for the documents it gets."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.sequence = capacity, first
        self.rests: dict[int, list[tuple[object, int]]] = defaultdict(list)
        self.waiting = 0

    def add(self, document: object, length: int) -> Iterator[tuple]:
        whole = length - length % self.capacity
        for start in range(0, whole, self.capacity):
            yield document, start, start + self.capacity, self.sequence, 0
            self.sequence += 1
        if length > whole:
            self._keep(document, whole, length)

    def _keep(self, document: object, start: int, end: int) -> None:
        self.rests[end - start].append((document, start))
        self.waiting += end - start

    def _take(self, length: int) -> tuple[object, int]:
        found = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.waiting -= length
        return found

    def _fill(self, size: int) -> Iterator[tuple]:
        """One sequence of exactly ``size`` ids; at least as many are waiting."""
        longest = max((x for x in self.rests if x <= size), default=0)
        chosen = [longest] if longest else []
        if 0 < longest < size:
            stock = {length: len(rows) - (length == longest) for length, rows in self.rests.items()}
            chosen += [length for length, n in fullest(size - longest, stock).items() for _ in range(n)]
        at = 0
        for length in chosen:
            document, start = self._take(length)
            yield document, start, start + length, self.sequence, at
            at += length
        while at < size:
            length = min((x for x in self.rests if x >= size - at), default=max(self.rests))
            document, start = self._take(length)
            use = min(length, size - at)
            yield document, start, start + use, self.sequence, at
            if use < length:
                self._keep(document, start + use, start + length)
            at += use
        self.sequence += 1

    def pack(self, least: int) -> Iterator[tuple]:
        while self.waiting >= max(least, self.capacity):
            yield from self._fill(self.capacity)

    def finish(self) -> Iterator[tuple]:
        yield from self.pack(0)
        while self.waiting:
            yield from self._fill(1 << self.waiting.bit_length() - 1)


def _packed(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        for part in text_slices(batches, "text", ENCODE_BYTES):
            ids, offsets = with_end(*tokens.encode(texts(part.column("text"))), end_id)
            pieces = []
            for name, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                pieces += packer.add((name, ids[a:b]), b - a)
            yield _rows(pieces + list(packer.pack(WINDOW * capacity)))
            packer.rests = defaultdict(list, {n: [((d[0], d[1].copy()) if d[1].base is ids else d, s) for d, s in rows]
                                              for n, rows in packer.rests.items()})
        yield _rows(list(packer.finish()))
    return run


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    columns = [[document[0], start, end - start, len(document[1]), sequence, at, document[1][start:end].tobytes()]
               for document, start, end, sequence, at in pieces]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([c[i] for c in columns], kind) for i, kind in enumerate(kinds)],
                                      ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """All ids of ``text``, with ``end_id`` after each document, in sequences of ``capacity``.

    Returns a row for each piece of a document: doc_id, start (its document's ids before
    it), length, doc_tokens (ids of the whole document), sequence_id, offset (its place in
    the sequence) and ids (little-endian unsigned 32-bit integers). Each id lies in one
    piece, and sequences have no gaps. A null or empty text is its end id alone. Rows that
    share a doc_id are packed as documents of their own."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packed(tokenizer, end_id, capacity), SCHEMA)
