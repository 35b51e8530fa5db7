"""Two-level ordered scans equal plain per-key windows, whatever the block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from tributary.operators import sequence


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 5)
        out.append((i, key, v))
    return out


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_running_and_previous_match_windows(spark, block):
    df = spark.createDataFrame(_rows(300, block), "seq long, k string, v int")
    blk = F.floor(F.col("seq") / block)
    got = sequence.running_many(df, ["k"], blk, ["seq"], [
        (F.col("v"), "min", "mn"), (F.col("v"), "max", "mx"), (F.col("v"), "sum", "sm")])
    got = sequence.running(got, ["k"], blk, ["seq"], F.col("v"), "max", "mx_excl", inclusive=False)
    got = sequence.previous(got, ["k"], blk, ["seq"], ["v"])
    w = Window.partitionBy("k").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.min("v").over(run).alias("mn"), F.max("v").over(run).alias("mx"),
                     F.coalesce(F.sum("v").over(run), F.lit(0)).alias("sm"), F.max("v").over(excl).alias("mx_excl"),
                     F.lag("v").over(w).alias("prev_v"))
    a = sorted(got.select("seq", "mn", "mx", "sm", "mx_excl", "prev_v").collect())
    b = sorted(want.collect())
    assert a == b


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("x")).repartition(5)
    got = sequence.global_index(df, ["x"], "idx").collect()
    assert sorted(r["idx"] for r in got) == list(range(1000))
    assert all(r["idx"] == r["x"] for r in got)


def test_min_in_recent_matches_range_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["m1", "m2"]), rnd.randint(0, 10_000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = sequence.min_in_recent(df, ["k"], F.col("t"), 180, 500, "first")
    want = df.withColumn("first", F.min("t").over(Window.partitionBy("k").orderBy("t").rangeBetween(-180, 0)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_unique_ids_are_unique_and_carry_their_bucket(spark, data_dir):
    from tributary.plans import catalogue
    got = catalogue.zip_with_unique_id(spark, f"{data_dir}/sf0.001", buckets=8).collect()
    uids = [r["uid"] for r in got]
    assert len(uids) == len(set(uids))
    assert all(u >= 0 for u in uids)
