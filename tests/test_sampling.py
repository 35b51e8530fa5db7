"""Samples and splits are repeatable, disjoint, complete and close to their weights."""

from __future__ import annotations

import math

from tributary.operators import sampling, histogram
from pyspark.sql import functions as F


def test_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(20_000).withColumnRenamed("id", "reading_id")
    a = sampling.split_parts(df, [7, 2, 1], 5, ["reading_id"])
    b = sampling.split_parts(df.repartition(3), [7, 2, 1], 5, ["reading_id"])
    rows_a = dict((r[0], r[1]) for r in a.collect())
    rows_b = dict((r[0], r[1]) for r in b.collect())
    assert rows_a == rows_b and len(rows_a) == 20_000
    n = 20_000
    for part, w in enumerate([0.7, 0.2, 0.1]):
        size = sum(1 for p in rows_a.values() if p == part)
        assert abs(size - w * n) <= 4 * math.sqrt(w * (1 - w) * n)


def test_zero_weight_gives_empty_part(spark):
    df = spark.range(1000).withColumnRenamed("id", "reading_id")
    parts = {r[0] for r in sampling.split_parts(df, [1, 0, 1], 1, ["reading_id"]).select("part").distinct().collect()}
    assert 1 not in parts


def test_sample_exact_and_fraction(spark):
    df = spark.range(5000).withColumnRenamed("id", "reading_id")
    exact = [r[0] for r in sampling.sample_exact(df, 1000, 9, ["reading_id"]).collect()]
    assert len(exact) == len(set(exact)) == 1000
    assert exact == [r[0] for r in sampling.sample_exact(df.repartition(7), 1000, 9, ["reading_id"]).collect()]
    assert len([r for r in sampling.sample_exact(df.limit(10), 1000, 9, ["reading_id"]).collect()]) == 10
    n = sampling.sample_fraction(df, 0.1, 3, ["reading_id"]).count()
    assert abs(n - 500) <= 4 * math.sqrt(0.09 * 5000)


def test_histograms_edge_cases(spark):
    one = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    assert [tuple(r) for r in histogram.even(one, F.col("v"), 10).collect()] == [(0, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert histogram.even(empty, F.col("v"), 10).count() == 0
    vals = spark.createDataFrame([(x,) for x in [-30.0, 0.0, 14.9, 35.0, 80.0, 80.1, -31.0]], "v double")
    got = [tuple(r) for r in histogram.by_edges(vals, F.col("v"), [-30, 0, 15, 25, 35, 80]).orderBy("bucket").collect()]
    assert [c for *_, c in got] == [1, 2, 0, 0, 2]
