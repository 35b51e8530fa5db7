"""From raw documents to packed training sequences.

The stages run in order; each works on all that the one before it kept. Between stages
the documents are written to the cluster's shared folder and read again, so a lost
executor or a failed stage costs that stage's work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tributary.llm import toxicity
from tributary.llm.arrow_text import saved
from tributary.llm.benchmark_overlap import benchmark_overlap
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import pack
from tributary.llm.queries import read, tokenizer_file
from tributary.llm.repeated_passages import without_repeated_passages


def _without(docs: DataFrame, judged: DataFrame, rejected: str) -> DataFrame:
    """``docs`` without those that ``judged`` rejects by doc_id. A null doc_id stays, as it
    can't be told which document was meant. The list of ids is stored first, so that its
    size is known and a short one goes to the documents instead of moving them."""
    ids = saved(judged.where(rejected).select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is that of clean ones."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Of rows
    that share a doc_id and have the same text, one stays."""
    single = _without(docs, near_duplicates(docs), "NOT kept")
    same = [F.col("doc_id"), F.xxhash64("text")]
    if single.where("doc_id IS NOT NULL").groupBy(*same).count().where("count > 1").isEmpty():
        return single
    place = F.row_number().over(Window.partitionBy(*same).orderBy(*same))
    return single.select(F.struct(*docs.columns).alias("row"), place.alias("place")).where("place = 1 OR row.doc_id IS NULL").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that one with a smaller id has. Those that consist of
    nothing else go; those that have none keep their text as it is."""
    cut = without_repeated_passages(docs, with_row=True).where("n_removed = 0 OR n_removed < n_words")
    changed = {"text": F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text")).alias("text"),
               "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("kept_text")).alias("n_chars")}
    return cut.select([changed.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return _without(docs, benchmark_overlap(docs, read(spark, sf_dir, "benchmark")), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4096."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
