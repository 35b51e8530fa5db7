"""Token ids of documents in ORC files.

Each file holds a range of document ids in ascending order. ORC stores the ids of a
stripe as run-length encoded integers; its row indexes and the Bloom filters on doc_id
let a reader skip all stripes and row groups without the documents it asks for, and
different tasks can read the stripes of one file. Besides its ids a row keeps how many
ids stand before it in its file, so a document's place among all ids follows from the
totals of the files, which are few.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tributary.llm.arrow_text import text_slices, texts
from tributary.llm.tokens import ENCODE_BYTES, encoder, spread
from tributary.session import prepare

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts with ``end_id`` after each of them, and the new offsets."""
    n = len(offsets) - 1
    out = np.full(len(ids) + n, end_id, np.uint32)
    after = offsets + np.arange(n + 1)
    out[spread(after[:-1], np.diff(offsets))] = ids
    return out, after


def _encoded(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, before = encoder(tokenizer), 0
        number = TaskContext.get().partitionId()
        for part in text_slices(batches, "text", ENCODE_BYTES):
            ids, offsets = with_end(*tokens.encode(texts(part.column("text"))), end_id)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(part.num_rows, number), pa.int32()),
                 pa.array(before + offsets[:-1], pa.int64()), lists], ["doc_id", "part", "before", "ids"])
            before += len(ids)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of all documents and write them to ``path`` in ascending doc_id order.

    ``tokenizer`` is a file of the tokenizers library that all executors can read.
    ``end_id`` follows each document's ids. A null or empty text has only that id; null
    doc_ids come first; rows that share a doc_id follow each other in any order."""
    spark = prepare(docs.sparkSession)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoded(tokenizer, end_id), "doc_id long, part int, before long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: doc_id, start (ids of all documents before it) and ids."""
    rows = spark.read.schema("doc_id long, part int, before long, ids array<int>").orc(path)
    totals = rows.groupBy("part").agg(F.max(F.struct("before", F.size("ids").alias("n"))).alias("last"))
    # One row for each file, however large the files are.
    files = totals.select("part", F.coalesce(F.sum(F.col("last.before") + F.col("last.n")).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return rows.join(files, "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        sums = [zlib.crc32(ids[a:b].astype("<i4", copy=False)) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(tokens: DataFrame) -> DataFrame:
    """Number and CRC-32 of each document's ids, taken as little-endian 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
