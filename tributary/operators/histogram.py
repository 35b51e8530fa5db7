"""Histograms with empty buckets reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def even(df: DataFrame, value: Column, n: int) -> DataFrame:
    """``n`` equal-width buckets over [min, max]; the last bucket is closed.

    With min = max there is one bucket holding every value; with no values, no rows.
    """
    spark = df.sparkSession
    v = df.select(value.alias("v")).where(F.col("v").isNotNull())
    # Exactly one row: the global range.
    rng = F.broadcast(v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    width = F.col("hi") - F.col("lo")
    bucket = F.when(width == 0, 0).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * n / width), F.lit(n - 1))).cast("int")
    counts = v.crossJoin(rng).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket")).crossJoin(rng).where(
        F.col("lo").isNotNull() & ((F.col("hi") > F.col("lo")) | (F.col("bucket") == 0)))
    single = F.col("hi") == F.col("lo")
    lower = F.when(single, F.col("lo")).otherwise(F.col("lo") + F.col("bucket") * width / n)
    upper = F.when(single, F.col("hi")).otherwise(F.col("lo") + (F.col("bucket") + 1) * width / n)
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count")))


def by_edges(df: DataFrame, value: Column, edges: Sequence[float]) -> DataFrame:
    """Buckets [e_i, e_i+1), the last one closed; values outside are dropped."""
    if len(edges) < 2 or list(edges) != sorted(edges):
        raise ValueError("edges must be at least two ascending values")
    spark: SparkSession = df.sparkSession
    v = df.select(value.alias("v")).where(F.col("v").isNotNull())
    k = len(edges) - 1
    bucket = None
    for i in range(k):
        cond = (F.col("v") >= edges[i]) & ((F.col("v") < edges[i + 1]) if i < k - 1 else (F.col("v") <= edges[i + 1]))
        bucket = F.when(cond, i) if bucket is None else bucket.when(cond, i)
    counts = (v.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("count")))
    rows = [(i, float(edges[i]), float(edges[i + 1])) for i in range(k)]
    buckets = spark.createDataFrame(rows, "bucket int, lower double, upper double")
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count")))
