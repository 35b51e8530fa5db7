"""Results of streams kept as tables: each batch writes its rows under its own number.

A batch that is repeated after a failure replaces what it wrote, so nothing is lost or
doubled, and later batches see the rows of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.sinks.stored import read_if_there


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def written(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """All batches' rows with their ``batch_id``, or those up to a batch."""
    rows = read_if_there(spark, path, f"{schema}, batch_id long")
    return rows if upto is None else rows.where(F.col("batch_id") <= upto)


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row that each key got last."""
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    top = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("top_"))
    return top.select(*keys, *[F.col(f"top_.{c}").alias(c) for c in others])
