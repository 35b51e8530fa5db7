"""Streams over files landing in batches end in the same state as the batch jobs,
including after a stop and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tributary.plans import broker_log, sensors, traffic, words
from tributary.streaming import jobs


def land(src: str, dest: str, order: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Copy a table into ``parts`` files by ``order`` ranges, oldest file first."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, parts if stop is None else stop):
        path = f"{dest}/chunk-{i:03d}.parquet"
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_word_count_survives_restart(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/documents.parquet"
    landing, ck = f"{scratch}/docs", f"{scratch}/ck"
    land(src, landing, "doc_id", 3, 0, 2)
    q = jobs.start_word_count(spark, landing, ck, f"{scratch}/out")
    q.processAllAvailable()
    q.stop()
    land(src, landing, "doc_id", 3, 2, 3)
    q = jobs.start_word_count(spark, landing, ck, f"{scratch}/out")
    q.processAllAvailable()
    got = sorted(tuple(r) for r in jobs.word_counts(spark, f"{scratch}/out").collect())
    q.stop()
    want = sorted(tuple(r) for r in words.count_words(spark.read.parquet(src).select("text")).collect())
    assert got == want


def test_running_count_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck = f"{scratch}/log", f"{scratch}/ck"
    land(src, landing, "timestamp", 4)
    q = jobs.start_running_count(spark, landing, ck, f"{scratch}/out")
    q.processAllAvailable()
    got = sorted(tuple(r) for r in jobs.running_counts(spark, f"{scratch}/out").collect())
    q.stop()
    want = sorted(tuple(r) for r in traffic.running_count(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_value_jump_alert_keeps_state(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 4, 0, 2)
    q = jobs.start_value_jump_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 4, 2, 4)
    q = jobs.start_value_jump_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in sensors.value_jump_alert(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_latest_upsert_into_database(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck = f"{scratch}/r", f"{scratch}/ck"
    url = f"jdbc:derby:{scratch}/db;create=true"
    land(src, landing, "reading_id", 3)
    q = jobs.start_latest_upsert(spark, landing, ck, url)
    q.processAllAvailable()
    q.stop()
    got = spark.read.jdbc(url, "SENSOR_LATEST").select("sensor_id", "temperature", "epoch_s")
    want = sensors.latest_values(spark, f"{data_dir}/sf0.001")
    assert sorted(got.collect()) == sorted(want.collect())


def test_extract_stream_resumes_without_loss(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 3, 0, 1)
    q = jobs.start_extract(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 3, 1, 3)
    q = jobs.start_extract(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(r[0] for r in spark.read.text(out).collect())
    want = sorted(r[0] for r in traffic.extract(spark, f"{data_dir}/sf0.001").select("line").collect())
    assert got == want


def test_speed_change_alert_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 4, 0, 2)
    q = jobs.start_speed_change_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 4, 2, 4)
    q = jobs.start_speed_change_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    cols = ["topic", "partition", "offset", "car_id", "monitor_id", "speed", "previous_speed"]
    want = traffic.speed_change_alert(spark, f"{data_dir}/sf0.001")
    alerts, cars = spark.read.parquet(f"{out}/alerts"), spark.read.parquet(f"{out}/cars")
    assert sorted(map(tuple, alerts.select(*cols).collect())) == sorted(map(tuple, want.where("alert").select(*cols).collect()))
    assert cars.columns == ["car_id", "batch_id"]
    assert sorted(r.car_id for r in cars.collect()) == sorted(r.car_id for r in want.where("NOT alert").collect())


def test_max_with_latest_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 3, 0, 1)
    q = jobs.start_max_with_latest(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 3, 1, 3)
    q = jobs.start_max_with_latest(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in sensors.max_with_latest(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_delayed_alert_fires_once_per_car_and_time(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 3)
    q = jobs.start_delayed_alert(spark, landing, ck, out)
    q.processAllAvailable()
    # A made-up fast pass weeks later moves the event-time watermark past every earlier timer;
    # its own timer stays pending.
    late = spark.createDataFrame(
        [("monitor_flow", 0, 10 ** 9, None, None, b"'9999','01','Z0000001','01','2026-04-20 00:00:00','1','150'", None)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>")
    late.toPandas().to_parquet(f"{landing}/zz-sentinel.parquet")
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in traffic.delayed_alert(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_archive_streams_match_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing = f"{scratch}/log"
    land(src, landing, "timestamp", 2)
    q1 = jobs.start_hourly_files(spark, landing, f"{scratch}/ck1", f"{scratch}/hourly", trigger_seconds=1)
    q2 = jobs.start_monitor_buckets(spark, landing, f"{scratch}/ck2", f"{scratch}/buckets")
    q3 = jobs.start_monitor_parquet(spark, landing, f"{scratch}/ck3", f"{scratch}/pq")
    for q in (q1, q2, q3):
        q.processAllAvailable()
        q.stop()
    root = f"{data_dir}/sf0.001"
    hourly = sorted(tuple(r) for r in spark.read.schema("value string, bucket string").text(f"{scratch}/hourly").select("bucket", "value").collect())
    assert hourly == sorted(tuple(r) for r in traffic.hourly_lines(spark, root).collect())
    buckets = sorted(tuple(r) for r in spark.read.schema("value string, bucket string").text(f"{scratch}/buckets").select("bucket", "value").collect())
    assert buckets == sorted(tuple(r) for r in traffic.monitor_buckets(spark, root).collect())
    pq_rows = sorted(tuple(r) for r in spark.read.schema("value string, id string").parquet(f"{scratch}/pq").select("id", "value").collect())
    assert pq_rows == sorted(tuple(r) for r in traffic.monitor_columns(spark, root).collect())


def test_tumbling_window_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing = f"{scratch}/r"
    land(src, landing, "reading_id", 3)
    # A made-up reading a day after the data closes every earlier window.
    spark.createDataFrame([(10 ** 12, "sensor_x", 1773705600, 1.0)],
                          "reading_id long, sensor_id string, epoch_s long, temperature double") \
        .toPandas().to_parquet(f"{landing}/zz-sentinel.parquet")
    q = jobs.start_tumbling_window(spark, landing, f"{scratch}/ck", f"{scratch}/out", lateness="2 hours")
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in sensors.tumbling_window(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_buffer_flush_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 4, 0, 2)
    q = jobs.start_buffer_flush(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 4, 2, 4)
    # A made-up record weeks later advances the watermark so every pending timer fires.
    spark.createDataFrame(
        [("monitor_flow", 0, 10 ** 9, dt.datetime(2026, 5, 1), b"x",
          b"'9999','01','Z0000001','01','2026-05-01 00:00:00','1','10'", None)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>").toPandas().to_parquet(
            f"{landing}/zz-sentinel.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    q = jobs.start_buffer_flush(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("monitor_id <> '9999'").collect())
    want = sorted(tuple(r) for r in traffic.buffer_flush(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_late_data_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 3, 0, 1)
    q = jobs.start_late_data(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 3, 1, 3)
    q = jobs.start_late_data(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    batch = sensors.late_data(spark, f"{data_dir}/sf0.001")
    win = sorted(tuple(r) for r in jobs.late_data_windows(spark, out).collect())
    want_win = sorted(tuple(r) for r in batch.where("kind = 'window'")
                      .select("sensor_id", "window_start", "readings", "min_temperature").collect())
    assert win == want_win
    late = sorted(tuple(r) for r in spark.read.parquet(f"{out}/late").select("reading_id", "sensor_id",
                                                                            "window_start").collect())
    want_late = sorted(tuple(r) for r in batch.where("kind = 'late'")
                       .select("reading_id", "sensor_id", "window_start").collect())
    assert late == want_late


def test_trajectory_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 3, 0, 1)
    q = jobs.start_trajectory(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 3, 1, 3)
    q = jobs.start_trajectory(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in jobs.current_trajectories(spark, out).collect())
    want = sorted(tuple(r) for r in traffic.trajectory(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def _land_split(src: str, dest: str, column: str, cut, first: bool, name: str) -> None:
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(src)
    mask = pc.less_equal(t[column], cut) if first else pc.greater(t[column], cut)
    pq.write_table(t.filter(mask), f"{dest}/{name}.parquet")


def test_dynamic_names_stream_matches_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing, reg, ck, out = f"{scratch}/log", f"{scratch}/reg", f"{scratch}/ck", f"{scratch}/out"
    log_src, reg_src = f"{root}/broker_log.parquet", f"{root}/car_registry.parquet"
    times = pq.read_table(log_src)["timestamp"]
    cut = pc.quantile(pc.cast(times, "int64"), q=0.5)[0].as_py()
    cut = pc.cast(pa.scalar(int(cut), "int64"), times.type)
    # Updates and passes up to the cut land first, the rest after a restart.
    _land_split(reg_src, reg, "updated_at", cut, True, "a")
    _land_split(log_src, landing, "timestamp", cut, True, "a")
    q = jobs.start_dynamic_names(spark, landing, reg, ck, out)
    q.processAllAvailable()
    q.stop()
    _land_split(reg_src, reg, "updated_at", cut, False, "b")
    _land_split(log_src, landing, "timestamp", cut, False, "b")
    q = jobs.start_dynamic_names(spark, landing, reg, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in traffic.dynamic_names(spark, root).collect())
    assert got == want


def test_sustained_rise_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 3, 0, 2)
    q = jobs.start_sustained_rise_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 3, 2, 3)
    # A made-up reading a day after the data moves the watermark past every reading.
    spark.createDataFrame([(10 ** 12, "sensor_x", 1773705600, 1.0)],
                          "reading_id long, sensor_id string, epoch_s long, temperature double") \
        .toPandas().to_parquet(f"{landing}/zz-sentinel.parquet")
    q = jobs.start_sustained_rise_alert(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("sensor_id <> 'sensor_x'").collect())
    want = sorted(tuple(r) for r in sensors.sustained_rise_alert(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_count_window_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 3, 0, 1)
    q = jobs.start_count_window(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 3, 1, 3)
    q = jobs.start_count_window(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted((a, b, c, round(d, 9)) for a, b, c, d in spark.read.parquet(out).collect())
    want = sorted((a, b, c, round(d, 9)) for a, b, c, d in sensors.count_window(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_session_window_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 3, 0, 2)
    q = jobs.start_session_window(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "reading_id", 3, 2, 3)
    # A made-up reading a day after the data closes every open session.
    spark.createDataFrame([(10 ** 12, "sensor_x", 1773705600, 1.0)],
                          "reading_id long, sensor_id string, epoch_s long, temperature double") \
        .toPandas().to_parquet(f"{landing}/zz-sentinel.parquet")
    q = jobs.start_session_window(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    def rnd(rows):
        return sorted((a, b, c, d, None if e is None else round(e, 9)) for a, b, c, d, e in rows)
    got = rnd(spark.read.parquet(out).where("sensor_id <> 'sensor_x'").collect())
    want = rnd(sensors.session_window(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_periodic_flush_stream_covers_every_value(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing, ck, out = f"{scratch}/r", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "reading_id", 2)
    q = jobs.start_periodic_flush(spark, landing, ck, out, period_s=1)
    q.processAllAvailable()
    q.stop()
    lines = [r[0] for r in spark.read.parquet(out).select("line").collect()]
    values = sum(len(ln.split(":", 1)[1].split(",")) for ln in lines)
    assert values == spark.read.parquet(src).where("temperature IS NOT NULL").count()


def test_relay_stream_publishes_each_record_once(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/topics"
    land(src, landing, "timestamp", 2, 0, 1)
    q = jobs.start_relay(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 2, 1, 2)
    q = jobs.start_relay(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(out).select("partition", "source_offset", F.col("value").cast("string").alias("v"))
    want = traffic.relay(spark, f"{data_dir}/sf0.001").select("partition", "source_offset", F.col("value").alias("v"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sliding_window_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/sensor_readings.parquet"
    landing = f"{scratch}/r"
    land(src, landing, "reading_id", 3)
    # A made-up reading a day after the data closes every earlier window.
    spark.createDataFrame([(10 ** 12, "sensor_x", 1773705600, 1.0)],
                          "reading_id long, sensor_id string, epoch_s long, temperature double") \
        .toPandas().to_parquet(f"{landing}/zz-sentinel.parquet")
    q = jobs.start_sliding_window(spark, landing, f"{scratch}/ck", f"{scratch}/out", lateness="2 hours")
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in sensors.sliding_window(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_minute_cells_stream_matches_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    landing, ck, out = f"{scratch}/log", f"{scratch}/ck", f"{scratch}/out"
    land(src, landing, "timestamp", 3, 0, 2)
    q = jobs.start_minute_cells(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    land(src, landing, "timestamp", 3, 2, 3)
    # A made-up record weeks later advances the watermark past every minute.
    spark.createDataFrame(
        [("monitor_flow", 0, 10 ** 9, dt.datetime(2026, 5, 1), b"x",
          b"'9999','01','Z0000001','01','2026-05-01 00:00:00','1','10'", None)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>").toPandas().to_parquet(
            f"{landing}/zz-sentinel.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    q = jobs.start_minute_cells(spark, landing, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("rowkey <> '9999'")
                 .select("rowkey", "family", "qualifier", "value").collect())
    want = sorted(tuple(r) for r in traffic.minute_cells(spark, f"{data_dir}/sf0.001").collect())
    assert got == want


def test_decoded_topics_as_a_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/broker_log.parquet"
    land(src, f"{scratch}/log", "timestamp", 2)
    q = (jobs.decoded_stream(spark, f"{scratch}/log", ["ad_event", "user_profile"]).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").start())
    q.processAllAvailable()
    q.stop()
    want = broker_log.decode(spark, f"{data_dir}/sf0.001", ["ad_event", "user_profile"])
    assert sorted(map(repr, spark.read.parquet(f"{scratch}/out").collect())) == sorted(map(repr, want.collect()))
