"""Results worked out by hand for values at the edges: wide numbers, halves, malformed JSON,
row numbers over many partitions, and where rows physically lie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.functions import camera, text
from tributary.operators import graph, sequence
from tributary.plans import catalogue
from tributary.session import prepare


def test_every_row_number_once(spark):
    prepare(spark)
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), F.col("id").alias("other")).repartition(7)
    changed = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        got = sequence.global_index(rows, ["k"])
        r = got.agg(F.countDistinct("idx"), F.min("idx"), F.max("idx"), F.count("*")).first()
        assert tuple(r) == (n, 0, n - 1, n)
    finally:
        for k in changed:
            spark.conf.unset(k)


def test_wide_speeds_compare_as_numbers(spark):
    parts = F.array(*[F.lit("x")] * 6, F.col("s"))
    rows = spark.createDataFrame([("9999999999",), ("101",), ("-5",), ("1.5",), ("",)], "s string")
    got = rows.select("s", (camera.speed_number(parts) > 100).alias("fast"), camera.speed_int(parts).alias("speed")).collect()
    assert [tuple(r) for r in got] == [("9999999999", True, None), ("101", True, 101), ("-5", False, -5), ("1.5", None, None),
                                       ("", None, None)]


def test_decimals_round_once(spark):
    rows = spark.createDataFrame([("2.49999999995",), ("2.5",), ("-2.5",), (" 7 ",), ("n/a",)], "s string")
    got = [r[0] if r[0] is None else int(r[0]) for r in rows.select(text.as_decimal(F.col("s"), 10, 0)).collect()]
    assert got == [2, 3, -3, 7, None]


def test_rows_lie_in_partition_key_mod_n(spark):
    rows = spark.createDataFrame([(i,) for i in range(-6, 20)] + [(None,)], "k long")
    got = catalogue.placed_by_key(rows, "k", 4).select("k", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == (0 if r.k is None else r.k % 4) for r in got) and len(got) == 27


def test_append_goes_by_name(spark):
    spark.sql("CREATE TABLE append_target (k INT, total DOUBLE) USING parquet")
    try:
        catalogue.sink_table_append(spark.createDataFrame([(2.5, 7)], "total double, k int"), "append_target")
        assert [tuple(r) for r in spark.table("append_target").collect()] == [(7, 2.5)]
        with pytest.raises(ValueError):
            catalogue.sink_table_append(spark.createDataFrame([(2.5, 7, 1)], "total double, k int, extra int"), "append_target")
    finally:
        spark.sql("DROP TABLE append_target")


def test_cycles_have_no_longest_path(spark):
    ids = spark.range(3)
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0)], "src long, dst long")
    with pytest.raises(ValueError):
        graph.longest_paths(ids, edges)
