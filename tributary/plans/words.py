"""Word counts over the document corpus, as a batch job and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.sources.tables import table


def words(text: F.Column) -> F.Column:
    """Tokens of a text: lines split at line feeds (a carriage return before one is
    dropped), then at every single space; empty tokens are dropped."""
    return F.filter(F.split(F.regexp_replace(text, "\r\n", "\n"), "[\n ]"), lambda w: w != "")


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, count)`` over a ``text`` column; works on batch and streaming frames."""
    return (docs.where(F.col("text").isNotNull()).select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    return count_words(table(spark, root, "documents").select("text"))


# Expected result in DuckDB SQL over the input tables.
WORD_COUNT_SQL = r"""
WITH w AS (
  SELECT unnest(string_split_regex(replace(text, chr(13) || chr(10), chr(10)), '[\n ]')) AS word
  FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""
