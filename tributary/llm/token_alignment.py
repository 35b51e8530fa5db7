"""Which tokens of two tokenizers stand for the same text, and how common each pairing is.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same text at different
places. Wherever both end a token, the text is cut into groups; every A token of a group
is linked with every B token of it. The corpus-wide count of a pair of ids is the number
of documents that link them.

The distinct pairs get a minimal perfect hash, which numbers them without gaps, so that
counts are plain vectors: each task fills one, and the vectors are added up in two levels.
A second pass aligns the documents again and looks their links up; the key stored at a
number tells whether the pair asked for is the one that it belongs to.

Neither tokenizer joins characters over a space that follows other text, so texts are cut
there and every distinct chunk is aligned once for a slice of four megabytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm.arrow_text import BASE, Hasher, Texts, mix, saved, text_slices, texts
from tributary.llm.tokens import WIDE_SPACE, Encoder, spread
from tributary.session import prepare

SLICE_BYTES = 4 << 20
#: Pairs looked up in one pass over the documents: 16 bytes each in every worker.
MOST_PAIRS = 6_000_000
#: Counts in one row of a count vector.
PIECE = 1 << 16
COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizers write for each byte: printable ones stand for
    themselves, the others for letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token of a tokenizer, and its ids as text."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.names = np.array([str(i).encode() for i in range(len(tokens))], object)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.start[ids], self.length[ids])]


class Chunks(NamedTuple):
    """The distinct chunks of some texts. Chunk i has the groups groups[i] to groups[i + 1];
    group g has ``a`` from first_a[g] to first_a[g + 1], and likewise ``b``."""

    occurring: np.ndarray
    offsets: np.ndarray
    good: np.ndarray
    groups: np.ndarray
    a: np.ndarray
    first_a: np.ndarray
    b: np.ndarray
    first_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of linked ids as single numbers, and where each chunk's links start."""
        n_a, n_b = np.diff(self.first_a), np.diff(self.first_b)
        group = np.repeat(np.arange(len(n_a)), n_a)
        pairs = np.repeat(self.a, n_b[group]) << 32 | self.b[spread(self.first_b[:-1][group], n_b[group])]
        return pairs, _offsets(n_a * n_b)[self.groups]


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.first = Encoder(byte_file)
        self.first.tokenizer.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.space = self.second.piece_to_id("▁")
        letters = byte_letters()
        named = self.first.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(named.values()) + 1)
        for token, i in named.items():
            tokens[i] = bytes(letters[c] for c in token)
        self.a = Vocabulary(tokens)
        second = self.second
        self.b = Vocabulary([bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                             else second.id_to_piece(i).replace("▁", " ").encode() for i in range(second.get_piece_size())])
        self.hasher = Hasher(kinds=np.ones(256, np.uint8))

    def align(self, column: pa.Array) -> Chunks:
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        data, offsets = texts(pc.binary_join_element_wise(space, column.cast(pa.large_string()).fill_null(""), nothing))
        blank = data <= 0x20
        for found in WIDE_SPACE.finditer(data) if (data >= 0xC2).any() else ():
            blank[found.end() - 1] = True
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = (data[1:] == 0x20) & ~blank[:-1]
        new[offsets] = True
        starts = np.flatnonzero(new[:-1])
        _, first, occurring = np.unique(self.hasher.runs(data, starts), return_index=True, return_inverse=True)
        lengths = np.diff(np.append(starts, len(data)))[first]
        return self._aligned(Texts(data[spread(starts[first], lengths)], _offsets(lengths)), occurring,
                             np.searchsorted(starts, offsets))

    def _pieces(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the piece tokenizer, which adds the first space by itself."""
        raw, ends = t.data.tobytes(), t.offsets.tolist()
        lists = self.second.encode([raw[a + 1:b].decode() for a, b in zip(ends[:-1], ends[1:])], num_threads=1)
        for i in np.flatnonzero(np.diff(t.offsets) == 1):
            lists[i] = [self.space]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), _offsets(counts)

    def _aligned(self, t: Texts, occurring: np.ndarray, offsets: np.ndarray) -> Chunks:
        a, a_offsets = self.first.encode(t)
        a = a.astype(np.int64)
        b, b_offsets = self._pieces(t)
        good = _spells(self.a, a, a_offsets, t) & _spells(self.b, b, b_offsets, t)
        a, b = a[np.repeat(good, np.diff(a_offsets))], b[np.repeat(good, np.diff(b_offsets))]
        a_end, b_end = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        chunk_end = np.cumsum(np.where(good, np.diff(t.offsets), 0))
        return Chunks(occurring, offsets, good, np.concatenate([[0], np.searchsorted(cuts, chunk_end, side="right")]),
                      a, np.concatenate([[0], np.searchsorted(a_end, cuts, side="right")]),
                      b, np.concatenate([[0], np.searchsorted(b_end, cuts, side="right")]))

    def spelled(self, c: Chunks) -> np.ndarray:
        """The groups of each chunk as ``a1,a2|b1;``."""
        parts = np.empty(len(c.a) + len(c.b), object)
        n_a, n_b = np.diff(c.first_a), np.diff(c.first_b)
        for ids, names, at, last, end in (
                (c.a, self.a.names, np.arange(len(c.a)) + np.repeat(c.first_b[:-1], n_a), c.first_a[1:] - 1, b"|"),
                (c.b, self.b.names, np.arange(len(c.b)) + np.repeat(c.first_a[1:], n_b), c.first_b[1:] - 1, b";")):
            sign = np.full(len(ids), b",", object)
            sign[last] = end
            parts[at] = names[ids] + sign
        ends = (c.first_a + c.first_b)[c.groups].tolist()
        parts = parts.tolist()
        out = np.empty(len(c.good), object)
        out[:] = [b"".join(parts[s:e]) for s, e in zip(ends[:-1], ends[1:])]
        return out


def _spells(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray, t: Texts) -> np.ndarray:
    """Whether the tokens of each text, put together, are its bytes."""
    lengths = np.diff(t.offsets)
    good = np.diff(_offsets(v.length[ids])[offsets]) == lengths
    same = np.ones(len(t.data), bool)
    same[np.repeat(good, lengths)] = v.bytes_of(ids[np.repeat(good, np.diff(offsets))]) == t.data[np.repeat(good, lengths)]
    return good & (np.diff(_offsets(~same)[t.offsets]) == 0)


def _usable(c: Chunks, column: pa.Array) -> np.ndarray:
    """Texts that have characters, all of which both tokenizers keep."""
    return (np.diff(_offsets(~c.good[c.occurring])[c.offsets]) == 0) & (np.diff(texts(column).offsets) > 0)


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Keys are thrown into twice as many places; those alone in theirs stay, the others are
    thrown again on the next level. A key's number is how many places are taken before
    its own. Any other key gets some number too, so the caller compares the key there."""

    def __init__(self, keys: np.ndarray):
        self.levels = []
        taken = 0
        while len(keys):
            size = 2 * len(keys) + 64
            at = self._place(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(np.append(alone, np.zeros(-size % 64, bool)), bitorder="little").view(np.uint64)
            before = taken + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((size, bits, before))
            taken = int(before[-1])
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * BASE % (1 << 64))
        return (mix(keys.view(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._place(keys[left], level, size)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (before[at >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return out


class PairCounts(NamedTuple):
    """Documents that link each pair, by the pair's number, and the most of each A id."""

    number: PairHash
    keys: np.ndarray
    counts: np.ndarray
    most: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest of its A id; 0 and false for
        pairs that aren't here."""
        if len(self.keys) == 0:
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        here = self.keys[at] == pairs
        counts = np.where(here, self.counts[at], 0)
        return counts, here & (counts == self.most[pairs >> 32])


def _pairs_in_documents(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for part in text_slices(batches, "text", SLICE_BYTES):
            c = aligner.align(part.column("text"))
            usable = _usable(c, part.column("text"))
            doc = np.repeat(np.arange(len(usable)), np.diff(c.offsets))
            held = np.unique((doc * len(c.good) + c.occurring)[usable[doc]])
            doc, chunk = np.divmod(held, max(len(c.good), 1))
            links, starts = c.links()
            pairs, numbers = np.unique(links, return_inverse=True)
            n = np.diff(starts)[chunk]
            linked = np.unique(np.repeat(doc, n) * max(len(pairs), 1) + numbers[spread(starts[:-1][chunk], n)])
            counts = np.bincount(linked % max(len(pairs), 1), minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[counts > 0]), pa.array(counts[counts > 0])], ["pair", "docs"])
    return run


def _count_vectors(number: PairHash, size: int):
    """One dense vector of counts for all rows of a task, in rows of PIECE counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, number(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
        if total.any():
            rows = [total[i:i + PIECE].tobytes() for i in range(0, size, PIECE)]
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([task] * len(rows), pa.int32()),
                                              pa.array(rows, pa.binary())], ["piece", "task", "counts"])
    return run


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
    return pa.table({"piece": table.column("piece")[:1], "task": table.column("task")[:1],
                     "counts": pa.array([total.tobytes()], pa.binary())})


def count_pairs(found: DataFrame) -> PairCounts:
    """Total counts of ``pair`` over rows of (pair, docs)."""
    keys = found.select("pair").distinct().toArrow().column("pair").to_numpy()
    number = PairHash(keys)
    ordered = np.zeros(len(keys), np.int64)
    ordered[number(keys)] = keys
    shape = "piece int, task int, counts binary"
    vectors = found.mapInArrow(_count_vectors(number, len(keys)), shape)
    # Added up in two levels, so that no task reads the vectors of all others.
    some = vectors.groupBy("piece", F.col("task") % 32).applyInArrow(lambda t: _added(t), shape)
    counts = np.zeros(len(keys), np.int64)
    for row in some.groupBy("piece").applyInArrow(lambda t: _added(t), shape).collect():
        part = np.frombuffer(row["counts"], np.int64)
        counts[row["piece"] * PIECE:row["piece"] * PIECE + len(part)] = part
    most = np.zeros(int(ordered.max() >> 32) + 1 if len(keys) else 1, np.int64)
    np.maximum.at(most, ordered >> 32, counts)
    return PairCounts(number, ordered, counts, most)


def _described(files: tuple[str, str], known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = Aligner(*files), known.value
        most = len(table.most)
        for part in text_slices(batches, "text", SLICE_BYTES):
            c = aligner.align(part.column("text"))
            usable = _usable(c, part.column("text"))
            links, starts = c.links()
            inside = links >> 32 < most
            counts, best = np.zeros(len(links), np.int64), np.zeros(len(links), bool)
            counts[inside], best[inside] = table.look_up(links[inside])
            first_a, first_b = c.first_a[c.groups], c.first_b[c.groups]
            each = [np.diff(x) for x in (first_a, first_b, c.groups, starts, _offsets(best)[starts], _offsets(counts)[starts])]
            sums = [np.where(usable, np.diff(_offsets(x[c.occurring])[c.offsets]), 0) for x in each]
            spelled, ends = aligner.spelled(c)[c.occurring].tolist(), c.offsets.tolist()
            digests = [hashlib.sha256(b"".join(spelled[s:e])[:-1]).hexdigest() if u else ""
                       for s, e, u in zip(ends[:-1], ends[1:], usable.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, sums), pa.array(digests, pa.string())],
                                             [c.split()[0] for c in COLUMNS.split(", ")])
    return run


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the tokens of ``byte_file`` (A) and ``piece_file`` (B) meet in each document.

    A row for each row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair is in no fewer documents than any other pair of its A id),
    count_sum (of the counts of all links) and groups_sha256, a digest of the groups' ids.
    Texts are read with a space before them. A null or empty text, and one that a
    tokenizer can't give back byte for byte, has no tokens: zeros and an empty digest.
    Rows that repeat are documents of their own and count each. A null doc_id stays null.

    More than ``most_pairs`` distinct pairs are looked up in several passes, split by A id."""
    spark = prepare(docs.sparkSession)
    files = (byte_file, piece_file)
    read = docs.select(F.col("doc_id").cast("long"), "text")
    found = saved(read.mapInArrow(_pairs_in_documents(files), "pair long, docs long"), "token-pairs")
    passes = found.select("pair").distinct().count() // most_pairs + 1
    out = None
    for i in range(passes):
        part = found if passes == 1 else found.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(passes)) == i)
        known = spark.sparkContext.broadcast(count_pairs(part))
        described = read.mapInArrow(_described(files, known), COLUMNS)
        if out is None:
            out = described
            continue
        # Equal digests mean equal tokens, and these have equal sums.
        more = described.groupBy("groups_sha256").agg(F.max("n_best").alias("n_best_"), F.max("count_sum").alias("count_sum_"))
        out = (out.join(more, "groups_sha256").withColumn("n_best", F.col("n_best") + F.col("n_best_"))
               .withColumn("count_sum", F.col("count_sum") + F.col("count_sum_")).select(*described.columns))
    return out
