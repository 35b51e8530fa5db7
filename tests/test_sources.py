"""Text sources read back what was written, with odd lines handled."""

from __future__ import annotations

from tributary.sources import text


def test_delimited_round_trip(spark, data_dir, scratch):
    r = spark.read.parquet(f"{data_dir}/sf0.001/sensor_readings.parquet")
    r.selectExpr("concat_ws(',', reading_id, sensor_id, epoch_s, temperature) AS value").write.text(f"{scratch}/t")
    back = text.delimited(text.lines(spark, f"{scratch}/t"),
                          "reading_id long, sensor_id string, epoch_s long, temperature double")
    assert sorted(back.collect()) == sorted(r.collect())


def test_delimited_bad_fields_become_null(spark):
    # Made-up lines: padded, short and non-numeric.
    df = spark.createDataFrame([(" 1 , a , 2.5 ",), ("x,b",), ("3,c,n/a",)], "value string")
    got = [tuple(r) for r in text.delimited(df, "id long, name string, v double").collect()]
    assert got == [(1, "a", 2.5), (None, "b", None), (3, "c", None)]


def test_edge_list_skips_comments(spark, scratch):
    # Made-up edge list.
    spark.createDataFrame([("# a comment",), ("1 2",), ("",), ("2\t3",), ("bad line",)], "value string") \
        .coalesce(1).write.text(f"{scratch}/edges")
    got = sorted(tuple(r) for r in text.edge_list(spark, f"{scratch}/edges").collect())
    assert got == [(1, 2, 1), (2, 3, 1)]
