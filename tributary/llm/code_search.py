"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments, and every segment has an index. Two codes within
distance 4r + 3 agree in some segment up to r bits. So a search looks up the segments of
the query with 0, 1, 2, ... bits changed, computes the true distances of what it finds,
and stops once its k-th best distance is covered by the radius reached: nothing closer
can be left.

Codes and queries are dealt into blocks of a bounded size; each task searches one block
for one block of queries, and the best of all blocks are merged. Equal codes are one
entry with its smallest ids, so a code that many rows share costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tributary.llm.tokens import spread
from tributary.session import prepare

SEGMENTS, WIDTH = 4, 16
BLOCK_ROWS = 1 << 16
SEED = 64


def sign_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """64-bit codes of vectors: on which side of 64 fixed random planes each lies."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        codes = []
        for vector in batch.column("vector").to_pylist():
            x = np.nan_to_num(np.array([0.0 if v is None else v for v in vector], np.float64))
            if len(x) not in planes:
                planes[len(x)] = np.random.default_rng(SEED).normal(size=(64, len(x)))
            codes.append(np.packbits(planes[len(x)] @ x > 0).view(np.int64)[0])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], ["id", "code"])


def codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, code) of all vectors that have an id and a value."""
    prepare(vectors.sparkSession)
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .where("id IS NOT NULL AND vector IS NOT NULL").mapInArrow(sign_codes, "id long, code long"))


class CodeIndex:
    """Distinct codes, looked up by any of their segments."""

    def __init__(self, distinct: np.ndarray):
        self.codes = distinct
        self.order, self.begin = [], []
        for s in range(SEGMENTS):
            segment = self.segment(distinct, s)
            self.order.append(np.argsort(segment, kind="stable"))
            self.begin.append(np.searchsorted(segment[self.order[s]], np.arange((1 << WIDTH) + 1)))
        self.changes = [np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), r)], np.int64)
                        for r in range(WIDTH + 1)]

    @staticmethod
    def segment(code: np.ndarray, s: int) -> np.ndarray:
        return (code >> np.uint64(s * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, enough) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to some distance for which
        ``enough(positions)`` ids are there, or of all codes."""
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, changes in enumerate(self.changes):
            new = [found]
            for s in range(SEGMENTS):
                keys = self.segment(query, s) ^ changes
                begin, end = self.begin[s][keys], self.begin[s][keys + 1]
                new.append(self.order[s][spread(begin, end - begin)])
            found = np.unique(np.concatenate(new))
            distances = np.bitwise_count(self.codes[found] ^ query).astype(np.int64)
            covered = distances <= SEGMENTS * (radius + 1) - 1
            if enough(found[covered]) or len(found) == len(self.codes):
                return found, distances
        return found, distances


def _best(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if index.num_rows and queries.num_rows:
            code, ids = index["code"].to_numpy().view(np.uint64), index["id"].to_numpy()
            order = np.lexsort((ids, code))
            code, ids = code[order], ids[order]
            distinct, begin, count = np.unique(code, return_index=True, return_counts=True)
            count = np.minimum(count, k + 1)
            tree = CodeIndex(distinct)
            asked = queries["code"].to_numpy().view(np.uint64)
            askers = queries["id"].to_numpy()
            for query in np.unique(asked):
                at, distance = tree.nearest(query, lambda found: count[found].sum() > k)
                near = np.repeat(distance, count[at])
                name = ids[spread(begin[at], count[at])]
                best = np.lexsort((name, near))[:k + 1]
                for asker in askers[asked == query]:
                    own = best[name[best] != asker][:k]
                    out.append((np.full(len(own), asker), name[own], near[own]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "distance"), columns)})
    return run


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes of ``index`` with the smallest Hamming distance to each query.

    Both have the columns id and code. Returns query_id, rank (from 1), id and distance.
    Equal distances are ranked by id; a query's own id is left out; a query gets fewer
    rows only if ``index`` has no more. Repeated rows count once."""
    prepare(index.sparkSession)
    index, queries = (df.select("id", "code").distinct() for df in (index, queries))
    blocks, groups = (1 + df.count() // BLOCK_ROWS for df in (index, queries))
    dealt = index.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    asked = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = (dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(_best(k), "query_id long, id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
