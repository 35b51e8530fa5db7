"""Side outputs of the jobs: exports, outboxes, loads, quarantines and deletes."""

from __future__ import annotations

import glob
import gzip
import os
import uuid

from pyspark.sql import functions as F

from tributary.operators import wide
from tributary.plans import audience, broker_log, coupons, ledger, location, sensors, traffic
from tributary.sinks.stored import new_table


def test_audience_export_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = audience.audience_export(spark, root)
    back = out.select(audience.restore(F.col("encrypted_id"), audience.DEMO_KEY_B64).alias("v"))
    src = spark.read.parquet(f"{root}/audience.parquet").where(F.col("source").isin(list(audience.ID_TYPES)))
    assert sorted(r[0] for r in back.collect()) == sorted(r[0] for r in src.select("value").collect())
    audience.run_audience_export(spark, root, f"{scratch}/export", f"{scratch}/rejected")
    lines = [ln for f in glob.glob(f"{scratch}/export/*.gz") for ln in gzip.open(f, "rt").read().splitlines()]
    assert len(lines) == out.count()
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() + out.count() == spark.read.parquet(f"{root}/audience.parquet").count()


def test_taxonomy_single_compressed_file(spark, data_dir, scratch):
    audience.run_taxonomy_export(spark, f"{data_dir}/sf0.001", f"{scratch}/tax")
    parts = glob.glob(f"{scratch}/tax/*.gz")
    assert len(parts) == 1
    assert gzip.open(parts[0], "rt").readline().startswith('"')


def test_outbox_second_run_sends_nothing(spark, data_dir, scratch):
    table = new_table(spark.read.parquet(f"{data_dir}/sf0.001/coupon_cells.parquet"), "cells")
    before, topic = table.rows().count(), f"{scratch}/topic"
    first = coupons.run_outbox(table, topic, 1_900_000_000_000)
    assert first > 0 and table.rows().count() == before + first
    for version in (1_900_000_000_000, 1_900_000_000_001):
        assert coupons.run_outbox(table, topic, version) == 0
    assert coupons.sent_messages(spark, topic).count() == first and table.rows().count() == before + first


def test_json_batches_sent_once_each(spark, data_dir):
    batches = coupons.json_batches(spark, f"{data_dir}/sf0.001")
    acc = spark.sparkContext.accumulator(0)

    def sender(batch_no, payload):
        acc.add(1)
    coupons.send_batches(batches, sender)
    assert acc.value == batches.count()
    sizes = sorted(r["size"] for r in batches.collect())
    assert all(s == 100 for s in sizes[1:]) or len(sizes) <= 1


def test_incremental_load_rerun_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    name = f"tracks_{uuid.uuid4().hex[:8]}"
    wh, bm = name, f"{name}_marks"
    n1 = location.run_incremental_load(spark, root, wh, bm, 1772668800000)
    rows1 = spark.table(wh).count()
    assert n1 > 0 and location.run_incremental_load(spark, root, wh, bm, 1772668800000) == 0
    assert spark.table(wh).count() == rows1
    n2 = location.run_incremental_load(spark, root, wh, bm, 1773619200000)
    total = spark.read.parquet(f"{root}/location_tracks.parquet").count()
    assert n1 + n2 >= total  # the bookmark itself is read again: both ends are inclusive
    assert sorted(map(tuple, spark.table(bm).collect())) == [(1772668800000, n1), (1773619200000, n2)]
    for table in (wh, bm):
        spark.sql(f"DROP TABLE {table}")


def test_incremental_rows_are_enriched_tracks(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    want = location.enrich(location.tracks(spark, root).where("score <= 1773619200000"), location.cities(spark, root))
    assert sorted(map(repr, location.incremental_rows(spark, root).collect())) == sorted(map(repr, want.collect()))


def test_purge_law_and_newest_delete(spark, data_dir, scratch):
    cells = spark.read.parquet(f"{data_dir}/sf0.001/coupon_cells.parquet")
    kept = wide.delete_row_range(cells, "20260302", "20260305")
    gone = cells.subtract(kept)
    assert kept.count() + cells.where("rowkey >= '20260302' AND rowkey < '20260305'").count() == cells.count()
    assert gone.where("rowkey < '20260302' OR rowkey >= '20260305'").count() == 0
    two = (cells.where("family = 'cf' AND qualifier = 'is_push'").groupBy("rowkey").count()
           .where("count > 1").select("rowkey").first())
    if two is not None:
        after = wide.delete_column(cells, "cf", "is_push", two[0])
        v_before = wide.column_values(cells, "cf", "is_push").where(F.col("rowkey") == two[0]).first()[1]
        v_after = wide.column_values(after, "cf", "is_push").where(F.col("rowkey") == two[0]).first()[1]
        assert (v_before, v_after) == ("1", "0")


def test_outliers_kept_plus_rejected_is_everything(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    traffic.run_speed_outliers(spark, root, f"{scratch}/kept", f"{scratch}/bad")
    kept, bad = spark.read.parquet(f"{scratch}/kept"), spark.read.parquet(f"{scratch}/bad")
    allrec = spark.read.parquet(f"{root}/broker_log.parquet").where("topic = 'monitor_flow'").count()
    assert kept.count() + bad.count() == allrec
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"empty", "short", "bad speed", "over 1000"}


def test_progress_written_after_records(spark, data_dir, scratch):
    broker_log.run_copy_with_progress(spark, f"{data_dir}/sf0.001", f"{scratch}/copy", f"{scratch}/progress")
    prog = {(r["topic"], r["partition"]): r["next_offset"] for r in spark.read.parquet(f"{scratch}/progress").collect()}
    copied = spark.read.parquet(f"{scratch}/copy").groupBy("topic", "partition").agg(F.max("offset")).collect()
    assert all(prog[(t, p)] == m + 1 for t, p, m in copied)


def test_refund_writer_and_late_side_sink(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ledger.run_refund_matching(spark, root, f"{scratch}/pairs", f"{scratch}/cancelled")
    assert spark.read.parquet(f"{scratch}/cancelled").count() == 2 * spark.read.parquet(f"{scratch}/pairs").count()
    sensors.run_late_data(spark, root, f"{scratch}/win", f"{scratch}/late")
    assert os.path.isdir(f"{scratch}/late")
