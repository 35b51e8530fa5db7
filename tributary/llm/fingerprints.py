"""Fingerprints that stay alike when a document is edited.

A document's features are windows of 16 bytes. Each has an entropy, and windows whose
entropy is rare in the corpus say more about a document than those that look like all
others. Of every 16 neighbouring windows the rarest gets a vote; windows with enough
votes are the document's improbable features. They go into Bloom filters of 2048 bits,
160 features each, and the chain of filters is the fingerprint. Two fingerprints are as
alike as their filters share more bits than chance would have them share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import BASE, BASE_INVERSE, Texts, mix, saved, text_slices, texts
from tributary.session import prepare

WINDOW = 16
#: Votes out of WINDOW that make a window a feature.
VOTES = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
#: Levels of entropy, from none to that of a window of different bytes.
LEVELS = 1000
#: Windows below this level are runs of hardly any characters, so they come last.
PLAIN_LEVEL = 100
#: Longer texts are read in parts that overlap, to bound memory.
PART_BYTES = 1 << 20
#: What a byte that occurs n times takes off a window's entropy, in steps fine enough to add up.
TAKEN = np.array([0] + [round(n * np.log2(n) * (1 << 20)) for n in range(1, WINDOW + 1)], np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of each window of ``data``, by the byte at which it starts."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        behind[:-gap] += same
    step = np.diff(TAKEN)
    first = TAKEN[np.bincount(data[:WINDOW], minlength=256)].sum()
    taken = first + np.concatenate([[0], np.cumsum(step[before[WINDOW:]] - step[behind[:n - WINDOW]])])
    most = int(TAKEN[WINDOW])
    return (most - taken) * LEVELS // most


def learn_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each level of entropy by how few windows of all texts have it, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS + 1, np.int64)
        for part in text_slices(batches, "text"):
            t = texts(part.column("text"))
            for start in range(0, len(t.data), PART_BYTES):
                levels = entropy_levels(t.data[start:start + PART_BYTES + WINDOW - 1])
                seen += np.bincount(levels[_inside(t.offsets, start, len(levels))], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(seen)], ["level", "windows"])
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, windows in docs.select("text").mapInArrow(lambda b: run(b), "level long, windows long").groupBy("level").sum("windows").collect():
        counts[level] = windows
    counts[:PLAIN_LEVEL] += counts.max() + 1
    rank = np.empty(LEVELS + 1, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    return rank


def _inside(offsets: np.ndarray, start: int, n: int) -> np.ndarray:
    """Which of the windows that start at ``start`` and the next n - 1 bytes lie within one text."""
    at = np.arange(start, start + n)
    return at + WINDOW <= offsets[np.searchsorted(offsets, at, side="right")]


def features(t: Texts, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the improbable features of all texts, and the text that each belongs to.
    A text shorter than a window is a feature as a whole."""
    found, owner = [], []
    reach = 2 * WINDOW
    for start in range(0, max(len(t.data), 1), PART_BYTES):
        low, high = max(start - reach, 0), min(start + PART_BYTES + reach + WINDOW, len(t.data))
        data = t.data[low:high]
        levels = entropy_levels(data)
        n = len(levels)
        if n == 0:
            break
        # Windows of different texts are never among the same 16, as those across the edge don't count.
        none = np.int64(1) << 62
        order = np.where(_inside(t.offsets, low, n), rank[levels] << 32 | np.arange(n), none)
        order = np.concatenate([np.full(WINDOW - 1, none), order, np.full(WINDOW - 1, none)])
        width = 1
        while width < WINDOW:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        chosen = np.flatnonzero(np.bincount(order[order < none] & 0xFFFFFFFF, minlength=n) >= VOTES)
        chosen = chosen[(chosen + low >= start) & (chosen + low < start + PART_BYTES)]
        found.append(_hashes(data, chosen, chosen + WINDOW))
        owner.append(np.searchsorted(t.offsets, chosen + low, side="right") - 1)
    short = np.flatnonzero((np.diff(t.offsets) > 0) & (np.diff(t.offsets) < WINDOW))
    found.append(_hashes(t.data, t.offsets[short], t.offsets[short + 1]))
    owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of ``data``, the same wherever they stand."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(BASE, len(data)))])
    return mix((total[ends] - total[starts]) * _powers(BASE_INVERSE, len(data))[starts])


def fingerprints(t: Texts, rank: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text as rows of 64-bit words. Empty texts have none."""
    found, owner = features(t, rank)
    order = np.lexsort((found, owner))
    again = (np.diff(found[order]) == 0) & (np.diff(owner[order]) == 0)
    first = np.sort(order[np.append(True, ~again)[:len(order)]])
    found, owner = found[first], owner[first]
    counts = np.bincount(owner, minlength=len(t.offsets) - 1)
    filters = -(-counts // FILTER_FEATURES)
    first_filter = np.cumsum(filters) - filters
    bits = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
    row = first_filter[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) // FILTER_FEATURES
    for i in range(5):
        bits[row, (found >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = 1
    words = np.packbits(bits, axis=1).view(np.uint64)
    return [words[a:a + n] for a, n in zip(first_filter.tolist(), filters.tolist())]


def _set_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1: each filter of the shorter one meets the
    filter that it shares most with. Equal ones are 1, also when both are empty."""
    if a.tobytes() == b.tobytes():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    if len(a) == 0:
        return 0.0
    sizes, others = _set_bits(a), _set_bits(b)
    alike = 0.0
    for one, size in zip(a, sizes.tolist()):
        chance, most = size * others / FILTER_BITS, np.minimum(size, others)
        alike += size * max(((_set_bits(one & b) - chance) / np.maximum(most - chance, 1)).max(), 0)
    return min(float(alike / sizes.sum()), 1.0)


RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")
EDGES = RESULT + ", task int, edge string, text string"


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def _rows(ids: list, values: list[str], prints: list[np.ndarray], rank: np.ndarray) -> list[tuple]:
    """A result for each text but the last, which only follows the others."""
    changed = [edited(a, b) for a, b in zip(values, values[1:])]
    after = fingerprints(texts(pa.array(changed, pa.string())), rank)
    return [(i, len(text), hashlib.sha256(new.encode()).digest(), p.tobytes(), q.tobytes(), likeness(p, q), likeness(p, following))
            for i, text, new, p, q, following in zip(ids, values, changed, prints, after, prints[1:])]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(columns)],
                                      [name for name, _ in columns])


def _in_order(rank: np.ndarray):
    """Results of sorted documents, and the texts of the first and the last of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nothing = TaskContext.get().partitionId(), (None,) * 6
        ids, values, prints = [], [], []
        for part in text_slices(batches, "text"):
            column = part.column("text").fill_null("")
            new = part.column("doc_id").to_pylist(), column.to_pylist(), fingerprints(texts(column), rank)
            rows = [] if values else [(new[0][0], *nothing, task, "first", new[1][0])]
            ids, values, prints = ids + new[0], values + new[1], prints + new[2]
            rows += [(*r, None, None, None) for r in _rows(ids, values, prints, rank)]
            yield _batch(rows, EDGES)
            ids, values, prints = ids[-1:], values[-1:], prints[-1:]
        if values:
            yield _batch([(ids[0], *nothing, task, "last", values[0])], EDGES)
    return run


def _across(rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = [row["text"], row["following"]]
                prints = [fingerprints(texts(pa.array([v], pa.string())), rank)[0] for v in values]
                yield _batch(_rows([row["doc_id"]], values, prints, rank), RESULT)
    return run


def compare_with_edits(docs: DataFrame, rank: np.ndarray | None = None) -> DataFrame:
    """Each document's fingerprint and that of an edited copy, whose last quarter comes from
    the start of the document with the next doc_id (after the last: the first).

    A row for each row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness of both) and near_next (likeness to the next
    document's fingerprint). A null text is an empty one, whose fingerprint is empty. Rows
    with a null doc_id come first; rows that share one are ordered by a hash of their text.

    Fingerprints compare only under the same ``rank`` (see :func:`learn_rarity`), which is
    learned from ``docs`` if none is given."""
    spark = prepare(docs.sparkSession)
    rank = learn_rarity(docs) if rank is None else rank
    place = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*place).sortWithinPartitions(*place)
    found = saved(ordered.mapInArrow(_in_order(rank), EDGES), "fingerprints", compression="zstd")
    # One number for each task of the sort.
    tasks = sorted(r[0] for r in found.where("edge = 'first'").select("task").collect())
    after = spark.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1])), "task int, next_task int")
    last = found.where("edge = 'last'").select("doc_id", "text", "task").join(after, "task")
    first = found.where("edge = 'first'").select(F.col("task").alias("next_task"), F.col("text").alias("following"))
    seams = last.join(first, "next_task").select("doc_id", "text", "following").mapInArrow(_across(rank), RESULT)
    rows = found.where("edge IS NULL").select(*seams.columns).unionByName(seams)
    return rows.withColumns({"edited_sha256": F.lower(F.hex("edited_sha256"))} | {
        c: F.base64(c) for c in ("fingerprint", "edited_fingerprint")})
