"""Removal of word passages that an earlier document already has.

A window of consecutive words is a repeat if its word sequence also starts in a document
with a smaller id. Every repeated window is found, in three passes:

1. Each window has an anchor: the smallest hash among the short word runs in it. Equal
   windows have equal anchors. Spark groups the anchors of all documents and keeps those
   that several documents have, which leaves little of a corpus to compare.
2. The stretches of words whose windows have such an anchor go to the shard of that
   anchor. Each task builds a suffix automaton of its reference stretches, whose states
   know the smallest document id, and streams the stretches through it. The matching
   statistics give the windows that an earlier document has.
3. The covered spans go back to their documents, which lose those words.

A task sends what its batch of documents holds in common only once, under the smallest
document id, and settles the others on the spot. So a passage that a third of all
documents share reaches a shard once a batch, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import Hasher, Words, grams, mix, saved, text_slices, texts
from tributary.session import prepare

RUN = 4
LAST = (1 << 63) - 1
MERGE_BYTES = 16 << 20


class Automaton:
    """Suffix automaton over word numbers, of one or more sequences. Each state keeps the
    smallest document that any of its substrings starts in."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.document = [-1], [0], [LAST]

    def _state(self, length: int, document: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.document.append(document)
        return len(self.next) - 1

    def _clone(self, source: int, target: int, word: int) -> int:
        copy = self._state(self.length[source] + 1, self.document[target], dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def add(self, sequence: list[int], document: int) -> None:
        last = 0
        for word in sequence:
            known = self.next[last].get(word)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._clone(last, known, word)
            else:
                new = self._state(self.length[last] + 1, document, {}, 0)
                at = last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    target = self.next[at][word]
                    self.link[new] = target if self.length[target] == self.length[at] + 1 else self._clone(at, target, word)
                last = new
            self.document[last] = min(self.document[last], document)

    def settle(self) -> None:
        """Pass each state's document on to the states of its suffixes."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.document[link] = min(self.document[link], self.document[state])

    def first_documents(self, sequence: list[int], window: int) -> list[int]:
        """For each window of ``sequence``, the smallest document that has it."""
        out, state, matched = [], 0, 0
        for i, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if i >= window - 1:
                out.append(self.document[state] if matched >= window else LAST)
        return out


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's anchor and first word, and offsets of each text's windows."""
    runs, _, run_offsets = grams(words, RUN)
    _, first, offsets = grams(words, window)
    if len(first) == 0:
        return runs[:0], first, offsets
    counts = np.diff(offsets)
    at = np.arange(offsets[-1]) + np.repeat(run_offsets[:-1] - offsets[:-1], counts)
    width = window - RUN + 1
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(axis=1)[at], first, offsets


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to about MERGE_BYTES, so that more repeats are settled in the task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= MERGE_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _mark(hashes: np.ndarray) -> int:
    """31 bits that tell the texts of rows with one doc_id apart, above a word's place."""
    return (int(hashes.sum()) >> 33) << 32


def _binary(groups: list[np.ndarray]) -> pa.Array:
    return pa.array([g.tobytes() for g in groups], pa.binary())


def _send_anchors(window: int, shards: int):
    """Rows (shard, ids, anchors): distinct anchors with their document. An anchor that
    several documents of the batch have is sent once, with id LAST; those documents get a
    row with shard null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for table in _merged(batches):
            ids, anchors = [], []
            for part in text_slices(iter(table.to_batches()), "text"):
                found, _, offsets = _anchors(hasher.words(texts(part.column("text"))), window)
                own = part.column("id").to_numpy(zero_copy_only=False)
                for i in range(len(own)):
                    distinct = np.unique(found[offsets[i]:offsets[i + 1]])
                    anchors.append(distinct)
                    ids.append(np.full(len(distinct), own[i], np.int64))
            if not anchors:
                continue
            anchor, document = np.concatenate(anchors), np.concatenate(ids)
            order = np.argsort(anchor, kind="stable")
            anchor, document = anchor[order], document[order]
            same = anchor[1:] == anchor[:-1]
            shared = np.append(same, False) | np.append(False, same)
            first = np.append(True, ~same)
            rows = [(None, document[shared], anchor[shared])] if shared.any() else []
            document = np.where(shared, LAST, document)[first] if len(anchor) else document
            anchor = anchor[first] if len(anchor) else anchor
            shard = (anchor % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            rows += [(k, document[order[a:b]], anchor[order[a:b]])
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), _binary([r[1] for r in rows]), _binary([r[2] for r in rows])],
                ["shard", "ids", "anchors"])
    return run


def _dealt(document: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Documents and their values as one row for each of ``buckets`` groups of documents: a
    task's findings travel in few rows, however many documents they are for."""
    bucket = (mix(document.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    names, cuts = np.unique(bucket[order], return_index=True)
    parts = [np.split(x[order], cuts[1:]) if len(names) else [] for x in (document, values)]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *map(_binary, parts)], ["bucket", "ids", "found"])


def _collected(bucket: pa.Table) -> pa.Table:
    """A row for each document of a bucket with all its values, of one or more numbers each."""
    document, values = _numbers(bucket["ids"], np.int64), _numbers(bucket["found"], np.int64)
    values = values.reshape(len(document), -1) if len(document) else values
    order = np.argsort(document, kind="stable")
    ids, cuts = np.unique(document[order], return_index=True)
    return pa.table({"id": pa.array(ids, pa.int64()), "found": _binary(np.split(values[order], cuts[1:]))})


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_anchors(buckets: int):
    """Of one shard, the anchors that more than one sender has, with their documents."""
    def run(shard: pa.Table) -> pa.Table:
        anchor, document = _numbers(shard["anchors"], np.uint64), _numbers(shard["ids"], np.int64)
        order = np.argsort(anchor, kind="stable")
        anchor, document = anchor[order], document[order]
        same = anchor[1:] == anchor[:-1]
        shared = (np.append(same, False) | np.append(False, same)) & (document != LAST)
        return pa.Table.from_batches([_dealt(document[shared], anchor[shared], buckets)])
    return run


def _send_stretches(window: int, shards: int):
    """Rows (shard, anchor, id, place, words) for maximal runs of windows with one shared
    anchor. Of equal stretches in a batch only the smallest document's is sent; the
    others are covered, which a row with shard null tells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for table in _merged(batches):
            first_of: dict[tuple[int, bytes], int] = {}
            found = []
            for part in text_slices(iter(table.to_batches()), "text"):
                words = hasher.words(texts(part.column("text")))
                anchors, first, offsets = _anchors(words, window)
                short = words.hashes.astype(np.uint32)
                lists = part.column("found").to_pylist()
                for i, (own, shared) in enumerate(zip(part.column("id").to_pylist(), lists)):
                    a, b = offsets[i], offsets[i + 1]
                    if a == b or not shared:
                        continue
                    wanted = np.unique(np.frombuffer(shared, np.uint64))
                    mine = anchors[a:b]
                    mark = _mark(words.hashes[words.offsets[i]:words.offsets[i + 1]])
                    hit = wanted[np.minimum(np.searchsorted(wanted, mine), len(wanted) - 1)] == mine
                    cut = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
                    for x, y in zip(cut.tolist(), [*cut[1:].tolist(), b - a]):
                        if hit[x]:
                            start = first[a + x]
                            sequence = short[start:start + y - x + window - 1].tobytes()
                            key = (int(mine[x]), sequence)
                            first_of[key] = min(first_of.get(key, own), own)
                            found.append((key, own, mark + int(start - words.offsets[i])))
            sent = [(k[0] % shards if first_of[k] == d else None, k[0], d, at, k[1]) for k, d, at in found]
            if sent:
                columns = zip((pa.int32(), pa.uint64(), pa.int64(), pa.int64(), pa.binary()), zip(*sent))
                arrays = [pa.array(list(values), kind) for kind, values in columns]
                arrays[1] = pa.array(arrays[1].to_numpy().view(np.int64))
                yield pa.RecordBatch.from_arrays(arrays, ["shard", "anchor", "id", "place", "words"])
    return run


def _spans(window: int, buckets: int):
    """Documents and the spans of their words that earlier documents have, from the stretches of one
    anchor after the other."""
    def covered(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        smallest: dict[bytes, int] = {}
        for document, _, sequence in rows:
            smallest[sequence] = min(smallest.get(sequence, document), document)
        ranges: dict[bytes, list[int]] = {}
        if len(smallest) > 1:
            automaton = Automaton()
            lists = {s: np.frombuffer(s, np.uint32).tolist() for s in smallest}
            for sequence, document in smallest.items():
                automaton.add(lists[sequence], document)
            automaton.settle()
            ranges = {s: automaton.first_documents(lists[s], window) for s in smallest}
        for document, place, sequence in rows:
            if smallest[sequence] < document:
                yield document, place, len(sequence) // 4
            else:
                for i, first in enumerate(ranges.get(sequence, ())):
                    if first < document:
                        yield document, place + i, window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        spans: list[tuple[int, int, int]] = []
        last = None
        for batch in batches:
            for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "place", "words"))):
                if anchor != last:
                    spans += covered(rows)
                    rows, last = [], anchor
                rows.append(tuple(row))
            if len(spans) > 100_000:
                yield _span_rows(spans, buckets)
                spans = []
        spans += covered(rows)
        if spans:
            yield _span_rows(spans, buckets)
    return run


def _span_rows(spans: list[tuple[int, int, int]], buckets: int) -> pa.RecordBatch:
    table = np.array(spans, np.int64)
    return _dealt(table[:, 0].copy(), table[:, 1:], buckets)


def _known(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield _dealt(_numbers(table["ids"], np.int64), _numbers(table["anchors"], np.uint64), buckets)
    return run


def _whole(buckets: int):
    """Spans of stretches that are covered from end to end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = zip(*(batch.column(c).to_pylist() for c in ("id", "place", "words")))
                yield _span_rows([(d, place, len(words) // 4) for d, place, words in rows], buckets)
    return run


def _with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that have their texts only within ``row`` get them as a column, too."""
    for batch in batches:
        yield batch if "text" in batch.schema.names else batch.append_column("text", batch.column("row").field("text"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for part in text_slices(_with_text(batches), "text"):
        t = texts(part.column("text"))
        words = hasher.words(t)
        total, removed, kept = np.diff(words.offsets), [], []
        for i, found in enumerate(part.column("found").to_pylist()):
            change = np.zeros(total[i] + 1, np.int64)
            own = slice(words.offsets[i], words.offsets[i + 1])
            place, size = np.frombuffer(found or b"", np.int64).reshape(-1, 2).T
            mine = place >> 32 == _mark(words.hashes[own]) >> 32
            first = place[mine] & 0xFFFFFFFF
            np.add.at(change, first, 1)
            np.add.at(change, first + size[mine], -1)
            stay = np.cumsum(change[:-1]) == 0
            begin, end = t.offsets[i], t.offsets[i + 1]
            # Each kept word's bytes and the white space byte after it, which becomes a space.
            edge = np.zeros(end - begin + 2, np.int8)
            edge[words.starts[own][stay] - begin] += 1
            edge[words.ends[own][stay] - begin + 1] -= 1
            line = np.append(t.data[begin:end], np.uint8(32))
            line[words.ends[own] - begin] = 32
            removed.append(int(total[i] - stay.sum()))
            kept.append(line[np.cumsum(edge[:-1]) > 0].tobytes()[:-1].decode())
        columns = {"doc_id": part.column("id"), "n_words": pa.array(total, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
        if "row" in part.schema.names:
            columns["row"] = part.column("row")
        yield pa.RecordBatch.from_pydict(columns)


def without_repeated_passages(docs: DataFrame, window: int = 13, with_row: bool = False) -> DataFrame:
    """Each document without the words that lie in a window of ``window`` consecutive words
    which also starts in a document with a smaller doc_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns play no part. Words are runs of
    characters other than ASCII white space, compared unchanged. Windows are judged on the
    input, not on what is left. Returns a row for each input row: doc_id, n_words,
    n_removed and kept_text (the kept words joined by single spaces), and with ``with_row``
    the whole input row as the struct ``row``.

    A null or blank text has no words. A null doc_id counts as larger than all others.
    Rows that share a doc_id don't count as repeats of each other, but each loses the
    passages that a smaller doc_id has.
    """
    spark = prepare(docs.sparkSession)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST - 1)).alias("id")
    source = docs.select(name, "text")
    sent = saved(source.mapInArrow(_send_anchors(window, shards), "shard int, ids binary, anchors binary"), "anchors")
    dealt = "bucket int, ids binary, found binary"
    shared = sent.where("shard IS NOT NULL").groupBy("shard").applyInArrow(_shared_anchors(shards), dealt)
    known = sent.where("shard IS NULL").mapInArrow(_known(shards), dealt)
    wanted = shared.unionByName(known).groupBy("bucket").applyInArrow(_collected, "id long, found binary")
    stretches = saved(source.join(wanted, "id").mapInArrow(
        _send_stretches(window, shards), "shard int, anchor long, id long, place long, words binary"), "stretches")
    asked = (stretches.where("shard IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_spans(window, shards), dealt))
    settled = stretches.where("shard IS NULL").mapInArrow(_whole(shards), dealt)
    # Stored, so that the shuffled stretches are gone before the texts move once more.
    spans = saved(asked.unionByName(settled).groupBy("bucket").applyInArrow(_collected, "id long, found binary"), "spans")
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    if with_row:
        source = docs.select(name, F.struct(*docs.columns).alias("row"))
        schema += f", row {source.schema['row'].dataType.simpleString()}"
    out = source.join(spans, "id", "left").mapInArrow(_cut, schema)
    return out.withColumn("doc_id", F.when(F.col("doc_id") != LAST - 1, F.col("doc_id")))
