"""Writers and streams that deliver the jobs' outputs: reports, branch and bucket
folders, cell upserts, table versions, hashes, bulk senders and table appends."""

from __future__ import annotations

import glob
import json

import pytest

from pyspark.sql import functions as F

from tributary.plans import catalogue, sensors, traffic
from tributary.operators import wide
from tributary.sinks import files, stored
from tributary.streaming import jobs


def test_branch_and_bucket_folders(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    split = traffic.speed_split(spark, root)
    traffic.write_branches(split, f"{scratch}/split")
    assert {p.split("=")[-1] for p in glob.glob(f"{scratch}/split/branch=*")} == {"main", "side"}
    traffic.write_hourly_files(traffic.hourly_lines(spark, root), f"{scratch}/hourly", max_records_per_file=50)
    back = spark.read.schema("value string, bucket string").text(f"{scratch}/hourly")
    assert back.count() == traffic.hourly_lines(spark, root).count()
    traffic.write_monitor_buckets(traffic.monitor_buckets(spark, root), f"{scratch}/buckets")
    traffic.write_monitor_parquet(traffic.monitor_columns(spark, root), f"{scratch}/pq")
    assert spark.read.parquet(f"{scratch}/pq").count() == traffic.monitor_columns(spark, root).count()


def test_large_bucket_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        rows = spark.range(40_000).repartition(8).select(F.when(F.col("id") < 39_000, "hot").otherwise("small").alias("bucket"),
                                          F.sha2(F.col("id").cast("string"), 256).alias("line"))
        files.write_text_by(rows, f"{scratch}/out", "bucket", "line")
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch}/out/bucket=hot/part-*")) > 1
    assert spark.read.text(f"{scratch}/out").count() == 40_000


def test_minute_cells_rerun_overwrites(spark, data_dir, scratch):
    cells = traffic.minute_cells(spark, f"{data_dir}/sf0.001")
    traffic.write_minute_cells(cells, f"{scratch}/cells")
    traffic.write_minute_cells(cells, f"{scratch}/cells")
    assert spark.read.parquet(f"{scratch}/cells").count() == cells.count()


def test_stored_table_changes_in_place(spark):
    cells = spark.createDataFrame([("a", "cf", "x", "1", 5), ("a", "cf", "x", "2", 6), ("b", "cf", "x", "3", 5)], wide.CELLS)
    table = stored.new_table(cells, "cells")
    table.change(lambda c: wide.delete_column(c, "cf", "x", "a"))
    again = stored.StoredTable(spark, table.path, wide.CELLS)
    assert sorted(r.value for r in again.rows().collect()) == ["1", "3"]
    again.change(lambda c: wide.delete_row_range(c, "a", "b"))
    assert [tuple(r) for r in table.rows().collect()] == [("b", "cf", "x", "3", 5)]
    # A change that fails leaves the table as it was.
    with pytest.raises(Exception):
        table.change(lambda c: c.withColumn("value", F.raise_error(F.lit("stop"))))
    assert table.rows().count() == 1


def test_hash_bulk_sender_and_sequence_file(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    h = sensors.latest_hash(sensors.latest_values(spark, root))
    assert h.select("field").distinct().count() == h.count()
    acc = spark.sparkContext.accumulator(0)

    def sender(batch):
        acc.add(len(batch))
    sensors.send_documents(sensors.search_documents(spark, root), sender, batch_size=100)
    assert acc.value == spark.read.parquet(f"{root}/sensor_readings.parquet").count()
    pairs = catalogue.key_by(spark, root)
    catalogue.sink_sequence_file(pairs, f"{scratch}/seq")
    back = catalogue.read_sequence_file(spark, f"{scratch}/seq")
    assert sorted(tuple(r) for r in back.collect()) == sorted((str(k), str(v)) for k, v in pairs.collect())


def test_table_append_by_position(spark, data_dir):
    spark.sql("DROP TABLE IF EXISTS appended_orders")
    spark.sql("CREATE TABLE appended_orders (k BIGINT, total DOUBLE) USING parquet")
    o = spark.read.parquet(f"{data_dir}/sf0.001/orders.parquet").select("o_orderkey", "o_totalprice")
    catalogue.sink_table_append(o, "appended_orders")
    assert spark.table("appended_orders").count() == o.count()
    spark.sql("DROP TABLE appended_orders")


def test_relay_publish(spark, data_dir, scratch):
    traffic.publish_relay(spark, f"{data_dir}/sf0.001", f"{scratch}/topics")
    back = spark.read.parquet(f"{scratch}/topics")
    assert back.count() == traffic.relay(spark, f"{data_dir}/sf0.001").count()
    assert back.select("topic").distinct().first()[0] == "monitor_flow_clean"
