"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. One permutation is enough for the
whole signature: the hash range is cut into equal bins and each bin keeps its smallest
shingle hash. An empty bin copies a filled one that its own fixed random order finds
first (optimal densification), so short texts keep unbiased signatures. Rows of bins form
bands; documents that agree in a whole band share a bucket.

Pairs stay linear in the size of a bucket: all members are compared with one member, the
hub. It is the one whose own buckets are the fullest, so the text that the others were
copied from, or one close to it, which most of them match. Each bucket is also cut into
finer ones by the next band and the one after, each with a hub of its own. Every candidate
pair is confirmed on the full shingle sets. Members that are then not in the largest group
of their bucket are compared with a fixed number of further hubs, chosen anew each turn,
until a turn links none of them.

Before texts are compared, a pair is dropped if its sets surely differ in too many shingles.
Each set keeps a row of bits, of which every shingle flips one. Where the bits of two sets
differ, their sets do, so the number of such places is never above the number of shingles
that only one of them has. This loses no link, and most texts without one aren't moved. With
further hubs, the bits are compared inside the bucket, in a folded and so shorter row, and
only pairs that pass become rows: a large bucket of texts that share some passages but are
no near copies makes almost none.

Documents with equal sets are one node from the start, so a group of copies of any size
costs one comparison. No bucket, group or list is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tributary.llm.arrow_text import Hasher, Words, grams, mix, saved, text_slices, texts
from tributary.operators.graph import connected_components
from tributary.session import prepare

SIGNATURES = "id long, size long, set_a long, set_b long, parity array<long>, buckets array<struct<bucket: long, finer: long, finest: long>>"
SEED = 20260302
#: Length of a set's row of bits, in words of 64.
PARITY = 32
#: Length of the folded row of bits that members carry into their buckets. Has to divide PARITY.
FOLDED = 8
#: Further hubs that a bucket gets in each turn for the members that are still apart.
HUBS = 16


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text with fewer words than a shingle
    has its whole word sequence as its only shingle; a text without words has none."""
    runs, _, offsets = grams(words, size)
    for i in range(len(offsets) - 1):
        own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        if 0 < len(own) < size:
            yield grams(Words(own, np.array([0, len(own)]), own, own), len(own))[0]
        else:
            yield np.unique(runs[offsets[i]:offsets[i + 1]])


def densify(minima: np.ndarray, filled: np.ndarray, order: np.ndarray) -> None:
    """Fill every empty bin in place from the first filled bin in its row of ``order``."""
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(order.shape[1]):
        if len(rows) == 0:
            break
        source = order[bins, step]
        found = filled[rows, source]
        minima[rows[found], bins[found]] = minima[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]


def _signatures(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bins = Hasher(lower=True), bands * rows
        rng = np.random.default_rng(SEED)
        order = rng.permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
        salt = rng.integers(0, 1 << 63, bins, dtype=np.uint64)
        floor = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
        for part in text_slices(batches, "text"):
            n = part.num_rows
            minima, filled = np.zeros((n, bins), np.uint64), np.zeros((n, bins), bool)
            parity = np.zeros((n, 64 * PARITY), bool)
            size, set_a, set_b = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for i, own in enumerate(shingle_sets(hasher.words(texts(part.column("text"))), shingle)):
                at = np.searchsorted(own, floor)
                filled[i] = at < np.append(at[1:], len(own))
                minima[i, filled[i]] = own[at[filled[i]]]
                size[i], set_a[i], set_b[i] = len(own), own.sum(), mix(own).sum()
                parity[i] = np.bincount((mix(own) % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
            densify(minima, filled, order)
            bucket = mix(mix(minima + salt).reshape(n, bands, rows).sum(axis=2) + salt[:bands])
            finer = mix(bucket + mix(np.roll(bucket, -1, axis=1)))
            finest = mix(finer + mix(np.roll(bucket, -2, axis=1)))
            pairs = pa.StructArray.from_arrays([pa.array(x.ravel().view(np.int64)) for x in (bucket, finer, finest)],
                                               ["bucket", "finer", "finest"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(size), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * PARITY), pa.array(np.packbits(parity).view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pairs)],
                ["id", "size", "set_a", "set_b", "parity", "buckets"])
    return run


def _confirmed(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        for part in text_slices(text_slices(batches, "left_text"), "right_text"):
            sets = [shingle_sets(hasher.words(texts(part.column(c))), shingle) for c in ("left_text", "right_text")]
            keep = []
            for a, b in zip(*sets):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
    return run


def _shared(nodes: DataFrame) -> DataFrame:
    """Each document's places in buckets that have other members, with its ``crowd``: how
    many members its buckets have together. The text that most others were copied from, or
    one close to it, has the greatest."""
    places = nodes.select("id", F.inline("buckets"))
    sizes = saved(places.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "sizes")
    shared = saved(places.join(sizes, "bucket"), "shared")
    return saved(shared.join(shared.groupBy("id").agg(F.sum("members").alias("crowd")), "id"), "members")


def _stars(members: DataFrame, key: str) -> DataFrame:
    """Pairs of each member with its bucket's hub, for buckets with more than one member.
    The hub is the member with the greatest crowd."""
    hubs = saved(members.groupBy(key)
                 .agg(F.max(F.struct("crowd", F.xxhash64("id").alias("o"), "id"))["id"].alias("hub"),
                      F.count(F.lit(1)).alias("n")).where("n > 1"), "hubs")
    return members.join(hubs, key)


def _pairs(ends: DataFrame) -> DataFrame:
    """Distinct pairs of different ids among the columns id and hub."""
    return saved(ends.where("id != hub").select(F.least("id", "hub").alias("src"), F.greatest("id", "hub").alias("dst"))
                 .distinct(), "pairs")


def _may_link(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether two sets may be near copies by their sizes and ``words`` words of bits."""
    flips = reduce(Column.__add__, [F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(words)])
    differ = F.greatest(flips.cast("long"), F.abs(a["size"] - b["size"]))
    return (100 + percent) * differ <= (100 - percent) * (a["size"] + b["size"])


def _folded(sets: DataFrame) -> DataFrame:
    """Each set's size and its row of bits folded by exclusive or. A shingle still flips
    one bit, so the folded rows of two sets differ in no more places than the sets."""
    words = [reduce(Column.bitwiseXOR, [F.col("parity")[i] for i in range(w, PARITY, FOLDED)]) for w in range(FOLDED)]
    return saved(sets.select("id", F.struct("size", F.array(*words).alias("parity")).alias("set")), "folded")


def _possible(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be near copies by the sizes and bits of their sets."""
    ends = [sets.select(F.col("id").alias(c), F.struct("size", "parity").alias(f"{c}_set")) for c in ("src", "dst")]
    return saved(pairs.join(ends[0], "src").join(ends[1], "dst")
                 .where(_may_link(F.col("src_set"), F.col("dst_set"), PARITY, percent)).select("src", "dst").distinct(), "possible")


def _links(sets: DataFrame, source: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose texts are near copies."""
    pairs = _possible(sets, pairs, percent)
    left = source.select(F.col("id").alias("src"), F.col("text").alias("left_text"))
    right = source.select(F.col("id").alias("dst"), F.col("text").alias("right_text"))
    return saved(pairs.join(left, "src").join(right, "dst")
                 .mapInArrow(_confirmed(shingle, percent), "src long, dst long"), "links")


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return saved(connected_components(ends, links), "components")


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """The members (id, key) of buckets that hold several components, with their component
    and whether it is another than the bucket's largest."""
    named = members.select("id", "key", "crowd").join(linked, "id", "left").select("id", "key", "crowd", F.coalesce("component", "id").alias("component"))
    largest = (named.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
               .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1"))
    return saved(named.join(largest, "key").select("id", "key", "crowd", "component", (F.col("component") != F.col("largest")).alias("apart")), "apart")


def _new_hubs(members: DataFrame, folded: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member that is apart with those new hubs of its bucket that are in other
    components and may be near copies of it."""
    hubs = (members.groupBy("key", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(HUBS)).alias("slot"))
            .agg(F.max(F.struct("crowd", "id", "component")).alias("h"))
            .select("key", F.col("h.id").alias("hub"), F.col("h.component").alias("other"))
            .join(folded.select(F.col("id").alias("hub"), F.col("set").alias("hub_set")), "hub"))
    return (members.where("apart").select("key", "id", "component").join(folded, "id").join(hubs, "key")
            .where((F.col("component") != F.col("other")) & _may_link(F.col("set"), F.col("hub_set"), FOLDED, percent))
            .select("id", "hub"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 20, rows: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased. Returns a row for each
    input row: doc_id, n_shingles (size of its set), component_id (smallest doc_id that
    links lead to) and kept (it is that document itself).

    A null or blank text has an empty set and links with nothing. A null doc_id gets a
    null component and is kept. Rows that share a doc_id count as one document. With
    the defaults, a pair at the threshold shares no bucket with probability 0.0004.
    """
    spark = prepare(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = saved(source.mapInArrow(_signatures(shingle, bands, rows), SIGNATURES), "signatures")
    sets = ["set_a", "set_b", "size"]
    nodes = saved(signed.where("size > 0 AND id IS NOT NULL").groupBy(*sets)
                  .agg(F.min(F.struct("id", "buckets", "parity")).alias("n")).select(*sets, "n.*"), "nodes")
    members = _shared(nodes)
    # Only these can have links. The list of their ids grows with the corpus, so it is never broadcast.
    ids = saved(members.select("id").distinct(), "ids").hint("merge")
    shared_sets = saved(nodes.select("id", "size", "parity").join(ids, "id", "left_semi"), "sets")
    shared_texts = saved(source.join(ids, "id", "left_semi"), "texts")
    stars = [_stars(members, key) for key in ("bucket", "finer", "finest")]
    pairs = _pairs(reduce(DataFrame.unionByName, [x.select("id", "hub") for x in stars]))
    linked = _components(_links(shared_sets, shared_texts, pairs, shingle, percent))
    # In a bucket of two, the hub has met all others.
    apart = _apart(reduce(DataFrame.unionByName, [x.where("n > 2").select("id", "crowd", F.col(key).alias("key"))
                                                  for x, key in zip(stars, ("bucket", "finer", "finest"))]), linked)
    folded = _folded(shared_sets)
    for turn in count(1):
        links = _links(shared_sets, shared_texts, _pairs(_new_hubs(apart, folded, turn, percent)), shingle, percent)
        if links.isEmpty():
            break
        known = linked.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        linked = _components(known.unionByName(links))
        apart = _apart(apart, linked)
    groups = saved(nodes.select(*sets, "id").join(linked, "id", "left")
                   .select(*sets, F.coalesce("component", "id").alias("component_id")), "groups")
    return (signed.select("id", *sets).join(groups, sets, "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
