"""Streams that keep tables current end in the same rows however the input is cut into
files, in which order it comes, and whether they are stopped and started again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tributary.plans.oracle import CHECKS
from tributary.streaming import profiles
from tests.compare import assert_same, duck
from tests.test_streaming import land
from tests.test_tables_and_loops import LOG, record


def compare(root: str, name: str, got) -> None:
    assert_same(got.collect(), duck(root).execute(CHECKS[name][0]).fetchall(), got.columns)


def run(start) -> None:
    query = start()
    query.processAllAvailable()
    query.stop()


#: Files of the log in the order in which they arrive, in two runs of the stream.
ORDERS = [([0, 1], [2, 3]), ([3, 0], [2, 1])]


def arrive(src: str, dest: str, order: str, parts: list[int]) -> None:
    for i in parts:
        land(src, dest, order, 4, i, i + 1)


@pytest.mark.parametrize("first,second", ORDERS)
def test_profiles_and_timelines(spark, data_dir, scratch, first, second):
    root, log, registry = f"{data_dir}/sf0.001", f"{scratch}/log", f"{scratch}/registry"
    os.makedirs(registry)
    for i, parts in enumerate((first, second)):
        arrive(f"{root}/broker_log.parquet", log, "timestamp", parts)
        run(lambda: profiles.start_car_profiles(spark, log, f"{scratch}/ck-p", f"{scratch}/profiles"))
        run(lambda: profiles.start_car_timelines(spark, log, registry, f"{scratch}/ck-t", f"{scratch}/timelines"))
        arrive(f"{root}/car_registry.parquet", registry, "updated_at", [2 * i, 2 * i + 1])
    run(lambda: profiles.start_car_timelines(spark, log, registry, f"{scratch}/ck-t", f"{scratch}/timelines"))
    compare(root, "traffic_car_profile_stream", profiles.car_profiles(spark, f"{scratch}/profiles"))
    compare(root, "car_timeline_stream", profiles.car_timelines(spark, f"{scratch}/timelines"))


def test_archive_is_read_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{root}/broker_log.parquet").where("topic = 'monitor_flow'")
    for part in log.randomSplit([1.0, 1.0, 1.0], seed=4):
        profiles.archive_lines(part, f"{scratch}/lines")
        run(lambda: profiles.start_archive_replay(spark, f"{scratch}/lines", f"{scratch}/ck", f"{scratch}/out"))
    compare(root, "traffic_archive_replay", profiles.hourly_volumes(spark, f"{scratch}/out"))


def test_lines_inside_archived_values(spark, scratch):
    line = "'m','x','c','r','2026-03-02 10:%s','k','%s'"
    values = [line % ("59:59", 50) + "\r\n" + line % ("00:00", "") + "\r" + line % ("01:00", 71), None, line % ("00:61", 5)]
    profiles.archive_lines(spark.createDataFrame([record("monitor_flow", i, v) for i, v in enumerate(values)], LOG), f"{scratch}/lines")
    run(lambda: profiles.start_archive_replay(spark, f"{scratch}/lines", f"{scratch}/ck", f"{scratch}/out"))
    assert [tuple(r) for r in profiles.hourly_volumes(spark, f"{scratch}/out").collect()] == [("m", dt.datetime(2026, 3, 2, 10), 3, 60.5)]


def test_buffers_survive_a_restart(spark, data_dir, scratch):
    root, log = f"{data_dir}/sf0.001", f"{scratch}/log"
    for parts in ORDERS[0]:
        arrive(f"{root}/broker_log.parquet", log, "timestamp", parts)
        run(lambda: profiles.start_buffered_passes(spark, log, f"{scratch}/ck", f"{scratch}/out"))
    published = profiles.flushed_passes(spark, f"{scratch}/out").count()
    profiles.finish_buffers(spark, f"{scratch}/out")
    profiles.finish_buffers(spark, f"{scratch}/out")
    got = profiles.flushed_passes(spark, f"{scratch}/out")
    assert 0 < published < got.count()
    compare(root, "traffic_buffer_flush_stream", got)


def test_timers_flush_whole_buffers(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    rows = [("monitor_flow", 0, i, start + dt.timedelta(seconds=s), None, b"'m','x','c','r','t','k','5'") for i, s in enumerate([0, 100, 200, 380, 381])]
    spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/broker_log.parquet")
    got = {r.offset: (r.flush_time - start).seconds for r in profiles.buffer_flush_stream(spark, scratch).collect()}
    # The pass at 100 s still has its timer at 280 s, and the one at 380 s has its own at 560 s.
    assert got == {0: 180, 1: 180, 2: 280, 3: 380, 4: 560}
