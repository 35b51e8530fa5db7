"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.llm import languages, quality, toxicity
from tributary.llm.benchmark_overlap import benchmark_overlap
from tributary.llm.code_search import codes, nearest_codes
from tributary.llm.fingerprints import compare_with_edits
from tributary.llm.lexical_search import rank_documents
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import pack
from tributary.llm.page_text import main_texts
from tributary.llm.repeated_passages import without_repeated_passages
from tributary.llm.token_alignment import align_tokens
from tributary.llm.token_files import checksums, read_token_files, write_token_files
from tributary.llm.training import held_out, learning_rows
from tributary.session import prepare, scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the group of near copies that it belongs to: three-word
    shingles, 85 per cent overlap."""
    return near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 13 words or more that documents with
    smaller ids have, and a digest of what is left."""
    cut = without_repeated_passages(read(spark, root, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels that models may learn from."""
    return learning_rows(read(spark, root, "labels"))


def _tested(scored: DataFrame) -> DataFrame:
    return scored.withColumn("held_out", F.coalesce(held_out("doc_id"), F.lit(False)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language as a model tells it from the text alone."""
    docs = read(spark, root, "documents")
    return _tested(languages.identify(docs, languages.train(learning_rows(docs))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, and whether that is 0.7 or more."""
    docs = read(spark, root, "documents")
    scored = quality.score(docs, quality.train(docs, _labels(spark, root)))
    return _tested(scored).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How severe the toxic language in each document is."""
    docs = read(spark, root, "documents")
    return _tested(toxicity.severity(docs, toxicity.train(docs, _labels(spark, root))))


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Number, place and checksum of each document's token ids, as read back from the ORC
    files that this job writes to the shared folder."""
    path = scratch_path(prepare(spark), "token-files")
    write_token_files(read(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return checksums(read_token_files(spark, path))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 token ids."""
    packed = pack(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document quotes, word for word or nearly so."""
    return benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its length."""
    return main_texts(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of each embedding whose id is divisible by 20, by
    the Hamming distance of their binary codes."""
    index = codes(read(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest_codes(index, index.where("id % 20 = 0"), k=10)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how alike it stays to those of an edited copy and of
    the next document."""
    return compare_with_edits(read(spark, root, "documents"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), k=10)


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer meet in each document."""
    return align_tokens(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
