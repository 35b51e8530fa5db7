"""Ranked word search over all documents for a set of query items.

The index is split by term: each owner holds the terms of one range of document
frequency, rarest first. Bundles travel from owner to owner. A bundle belongs to one item
and one shard of documents and carries an accumulator for every document that can still
get among the item's best; each owner adds what its terms contribute, in whole numbers.
The last one keeps the best documents of the shard, and the best of all shards are the
result.

A document leaves a bundle only when others already score more than it could still reach,
so the ranking is that of all documents with all their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tributary.llm.arrow_text import Hasher, saved, text_slices, texts
from tributary.session import prepare

#: Letters and digits make terms, and so does every character outside ASCII.
TERM_BYTES = np.zeros(256, np.uint8)
TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Documents in a shard, at most.
SHARD = 4096
#: Items whose bundles one task may hold at a time.
ITEM_BLOCK = 500
#: Each owner's terms are in at most this share of the documents; the last one has the rest.
OWNERS = (0.005, 0.05, 0.2)
#: Places of the filter that tells which terms items may have.
FILTER = 1 << 20


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, as (item_id, term)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True, kinds=TERM_BYTES)
        for part in text_slices(batches, "text"):
            words = hasher.words(texts(part.column("text")))
            row = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(row)), pa.array(words.hashes.view(np.int64))],
                                             ["item_id", "term"])
    kind = items.schema["item_id"].dataType.simpleString()
    return items.where("item_id IS NOT NULL").select("item_id", "text").mapInArrow(
        lambda b: run(b), f"item_id {kind}, term long").distinct()


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and how many terms they have together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = TERM_BYTES > 0
        holding = terms = 0
        for part in text_slices(batches, "text"):
            data, offsets = texts(part.column("text"))
            new = inside[data]
            follows = np.append(False, new[:-1])
            follows[offsets[:-1][offsets[:-1] < len(data)]] = False
            before = np.concatenate([[0], np.cumsum(new & ~follows)])
            counts = np.diff(before[offsets])
            holding, terms = holding + int((counts > 0).sum()), terms + int(counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array([holding]), pa.array([terms])], ["holding", "terms"])
    row = docs.select("text").mapInArrow(lambda b: run(b), "holding long, terms long").agg(
        F.coalesce(F.sum("holding"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    return row[0], row[1]


INDEX = "shard long, term long, slots binary, parts binary, held int, top long, docs array<bigint>"


def _index(wanted: np.ndarray, holding: int, terms: int):
    """Inverted lists of each shard: for every term that ``wanted`` lets through, the slots
    of the documents that hold it and the part of its weight that each gets, in millionths.
    One more row without a term lists the shard's documents by slot."""
    def shard_rows(number: int, ids: list, found: list) -> pa.RecordBatch:
        term, slot, part = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((slot, term))
        term, slot, part = term[order], slot[order], part[order]
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(term)) if len(term) else starts
        cut = list(zip(starts.tolist(), ends.tolist()))
        n = len(cut)
        return pa.RecordBatch.from_arrays([
            pa.array([number] * (n + 1), pa.int64()), pa.array([*term[starts].tolist(), None], pa.int64()),
            pa.array([*(slot[a:b].astype(np.uint16).tobytes() for a, b in cut), None], pa.binary()),
            pa.array([*(part[a:b].astype(np.uint32).tobytes() for a, b in cut), None], pa.binary()),
            pa.array([*(ends - starts).tolist(), None], pa.int32()),
            pa.array([*(int(part[a:b].max()) for a, b in cut), None], pa.int64()),
            pa.array([None] * n + [ids], pa.list_(pa.int64()))], [c.split()[0] for c in INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True, kinds=TERM_BYTES)
        number, ids, found = TaskContext.get().partitionId() << 32, [], []
        for part in text_slices(batches, "text"):
            for start in range(0, part.num_rows, SHARD):
                rows = part.slice(start, SHARD)
                if len(ids) + rows.num_rows > SHARD:
                    yield shard_rows(number, ids, found)
                    number, ids, found = number + 1, [], []
                words = hasher.words(texts(rows.column("text")))
                length = np.diff(words.offsets)
                kept = wanted[words.hashes % np.uint64(FILTER)]
                term, which = np.unique(words.hashes[kept], return_inverse=True)
                held, times = np.unique(which * SHARD + np.repeat(np.arange(len(length)), length)[kept], return_counts=True)
                which, doc = np.divmod(held, SHARD)
                m = 100 - 90 + 90 * length * holding // max(terms, 1)
                found.append((term[which].view(np.int64), len(ids) + doc, 1_000_000_000 * times // (1000 * times + 8 * m[doc])))
                ids += rows.column("doc_id").to_pylist()
        if ids:
            yield shard_rows(number, ids, found)
    return run


def _uses(wanted: DataFrame, index: DataFrame, holding: int, blocks: int) -> DataFrame:
    """Each term's owner and the items that use it: (owner, term, block, uses), where a use
    has the item, the term's weight and the most that later owners can add."""
    seen = index.where("term IS NOT NULL").groupBy("term").agg(F.sum("held").alias("df"), F.max("top").alias("top"))
    share = F.col("df") / F.lit(max(holding, 1))
    owner = sum((F.when(share > most, 1).otherwise(0) for most in OWNERS), F.lit(0))
    weight = F.floor(1000 * F.log((2.0 * holding + 2) / (2.0 * F.col("df") + 1))).cast("long")
    terms = wanted.join(seen, "term").select("item_id", "term", owner.alias("owner"), weight.alias("weight"), "top")
    later = terms.groupBy("item_id").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("owner") > o, F.col("weight") * F.col("top"))), F.lit(0)) for o in range(len(OWNERS) + 1)
    ]).alias("later"))
    use = F.struct("item_id", "weight", F.get("later", F.col("owner")).alias("rest"))
    return (terms.join(later, "item_id").groupBy("owner", "term", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(use).alias("uses")))


def _add(k: int, last: bool):
    """An owner's step for the bundles and the lists of one shard and block of items."""
    def run(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        total: dict[object, np.ndarray] = {}
        rest: dict[object, int] = {}
        ids: list = []
        for item, slots, scores in zip(*(bundles.column(c).to_pylist() for c in ("item_id", "slots", "scores"))):
            total[item] = np.zeros(SHARD, np.int64)
            total[item][np.frombuffer(slots, np.uint16)] = np.frombuffer(scores, np.int64)
        for slots, parts, docs, uses in zip(*(lists.column(c).to_pylist() for c in ("slots", "parts", "docs", "uses"))):
            if docs is not None:
                ids = docs
                continue
            at, part = np.frombuffer(slots, np.uint16), np.frombuffer(parts, np.uint32).astype(np.int64)
            for use in uses:
                item = use["item_id"]
                if item not in total:
                    total[item] = np.zeros(SHARD, np.int64)
                total[item][at] += use["weight"] * part
                rest[item] = use["rest"]
        items, at, values = [], [], []
        for item, scores in total.items():
            bar = 1
            if k <= SHARD and (last or item in rest):
                bar = max(int(np.partition(scores, -k)[-k]) - rest.get(item, 0), 1)
            items.append(item)
            at.append(np.flatnonzero(scores >= bar))
            values.append(scores[at[-1]])
        shard, block = (lists if lists.num_rows else bundles).select(["shard", "block"]).slice(0, 1).to_pylist()[0].values()
        kind = bundles.schema.field("item_id").type
        if last:
            best = []
            for item, slots, scores in zip(items, at, values):
                found = sorted(zip((-scores).tolist(), (ids[s] for s in slots.tolist())), key=lambda x: (x[0], x[1] is None, x[1]))[:k]
                best += [(item, doc, -score) for score, doc in found]
            return pa.table([pa.array([b[i] for b in best], t) for i, t in enumerate((kind, pa.int64(), pa.int64()))],
                            ["item_id", "doc_id", "score"])
        return pa.table([pa.array([shard] * len(items), pa.int64()), pa.array([block] * len(items), pa.int64()), pa.array(items, kind),
                         pa.array([s.astype(np.uint16).tobytes() for s in at], pa.binary()),
                         pa.array([v.tobytes() for v in values], pa.binary())], ["shard", "block", "item_id", "slots", "scores"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item by the terms that they share: item_id, rank
    (from 1), doc_id and score.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case.
    A rare term weighs more, repeats in a document add less each time, and long documents
    need more of them. Equal scores rank by ascending doc_id, a null one last. Fewer rows
    come back for an item that fewer documents share a term with, and none for an item
    without terms or without an item_id. Rows of ``docs`` that repeat are documents of
    their own; texts that share an item_id are searched for as one. A null text has no terms."""
    spark = prepare(docs.sparkSession)
    kind = items.schema["item_id"].dataType.simpleString()
    wanted = saved(item_terms(items), "item-terms")
    places = wanted.select(F.pmod("term", F.lit(FILTER)).cast("int").alias("place")).distinct().toArrow()
    let_through = np.zeros(FILTER, bool)
    let_through[places.column("place").to_numpy()] = True
    holding, terms = corpus_size(docs)
    index = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(let_through, holding, terms), INDEX), "term-lists")
    blocks = wanted.select("item_id").distinct().count() // ITEM_BLOCK + 1
    uses = saved(_uses(wanted, index, holding, blocks), "term-uses")
    shape = f"shard long, block long, item_id {kind}, slots binary, scores binary"
    bundles = spark.createDataFrame([], shape)
    columns = ["shard", "block", "slots", "parts", "docs", "uses"]
    for owner in range(len(OWNERS) + 1):
        last = owner == len(OWNERS)
        lists = index.join(uses.where(F.col("owner") == owner), "term").select(columns)
        if last:
            shards = index.where("term IS NULL").withColumn("block", F.explode(F.array([F.lit(b).cast("long") for b in range(blocks)])))
            lists = lists.unionByName(shards.select(*columns[:-1]), allowMissingColumns=True)
        bundles = bundles.groupBy("shard", "block").cogroup(lists.groupBy("shard", "block")).applyInArrow(
            _add(k, last), f"item_id {kind}, doc_id long, score long" if last else shape)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return bundles.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
