"""Streams that keep a table current: car profiles, car timelines, hourly volumes from
archived lines, and buffered passes. Each ``start_*`` function starts or resumes a stream;
the function named after its result reads what it has written so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import camera
from tributary.functions.text import utf8
from tributary.operators import sequence
from tributary.session import scratch_path
from tributary.sinks.stored import read_if_there
from tributary.sources.broker import CAMERA_TOPIC, topic_records
from tributary.streaming import jobs
from tributary.streaming.batches import latest, write_batch, written
from tributary.streaming.sources import REGISTRY_SCHEMA, broker_stream, parquet_stream, table_path, text_stream

DAY_US = 86_400_000_000


def _passes(spark: SparkSession, log_path: str) -> DataFrame:
    """Usable camera records as they arrive, with their fields in ``parts``."""
    log = broker_stream(spark, log_path, [CAMERA_TOPIC]).where(F.col("value").isNotNull())
    return camera.parse_rows(log, ["topic", "partition", "offset", "timestamp"], utf8(F.col("value")), camera.read_plate)


def _to_end(query: StreamingQuery) -> None:
    """Take in everything that is there, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# Car profiles.
_AT_MONITOR = ("car_id string, monitor_id string, passes long, total decimal(38,0), least long, "
               "fastest struct<speed:long,t:long,p:int,o:long,event_time:string>")
_PROFILE = ("car_id string, passes long, total_speed decimal(38,0), min_speed long, max_speed long, "
            "fastest_monitor string, fastest_time string, monitors map<string,long>")


def start_car_profiles(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Profile of each car: passes, summed, least and greatest speed, the place and time of
    the fastest pass, and passes per monitor.

    The running values of a car at each monitor are the stream's state. Every batch writes
    new profiles for the cars that it saw."""
    parts = F.col("parts")
    speed = camera.speed_number(parts).try_cast("long")
    # Of equally fast passes the first to arrive is the greatest.
    fastest = F.struct(speed.alias("speed"), (-F.unix_micros("timestamp")).alias("t"), (-F.col("partition")).alias("p"),
                       (-F.col("offset")).alias("o"), F.get(parts, camera.EVENT_TIME).alias("event_time"))
    state = (_passes(spark, log_path).groupBy(F.get(parts, camera.CAR).alias("car_id"), F.get(parts, camera.MONITOR).alias("monitor_id"))
             .agg(F.count(F.lit(1)).alias("passes"), F.sum(speed.cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"),
                  F.min(speed).alias("least"), F.max(F.when(speed.isNotNull(), fastest)).alias("fastest")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_path}/monitors", batch_id)
        known = written(batch.sparkSession, f"{out_path}/monitors", _AT_MONITOR, batch_id)
        seen = known.where(F.col("batch_id") == batch_id).select("car_id").distinct()
        write_batch(_profiles(latest(known.join(seen, "car_id", "left_semi"), ["car_id", "monitor_id"])), f"{out_path}/profiles", batch_id)

    return state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).start()


def _profiles(at_monitors: DataFrame) -> DataFrame:
    first = F.struct("fastest.speed", "fastest.t", "fastest.p", "fastest.o", "monitor_id", "fastest.event_time")
    top = at_monitors.groupBy("car_id").agg(
        F.sum("passes").alias("passes"), F.sum("total").cast("decimal(38,0)").alias("total_speed"), F.min("least").alias("min_speed"),
        F.max(F.when(F.col("fastest").isNotNull(), first)).alias("top"),
        F.map_from_entries(F.collect_list(F.struct("monitor_id", "passes"))).alias("monitors"))
    return top.select("car_id", "passes", "total_speed", "min_speed", F.col("top.speed").alias("max_speed"),
                      F.col("top.monitor_id").alias("fastest_monitor"), F.col("top.event_time").alias("fastest_time"), "monitors")


def car_profiles(spark: SparkSession, out_path: str) -> DataFrame:
    return latest(written(spark, f"{out_path}/profiles", _PROFILE), ["car_id"])


def car_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of all cars, after the camera topic has gone through the stream."""
    path = scratch_path(spark, "car-profiles")
    _to_end(start_car_profiles(spark, table_path(root, "broker_log"), f"{path}/checkpoint", path))
    return car_profiles(spark, path)


# Car timelines.
_EVENT = "car_id string, at timestamp, kind string, detail string, partition int, offset long"
_TIMELINE = "car_id string, seq long, at timestamp, kind string, detail string"


def start_car_timelines(spark: SparkSession, log_path: str, registry_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Passes and name changes of each car in one numbered order of time.

    Both streams feed one list of events. A late event moves those after it, so every batch
    numbers the cars that it saw anew."""
    passes = _passes(spark, log_path).select(
        F.get("parts", camera.CAR).alias("car_id"), F.col("timestamp").alias("at"), F.lit("pass").alias("kind"),
        F.get("parts", camera.MONITOR).alias("detail"), "partition", "offset")
    names = parquet_stream(spark, registry_path, REGISTRY_SCHEMA).select(
        "car_id", F.col("updated_at").alias("at"), F.lit("name").alias("kind"), F.col("name").alias("detail"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_path}/events", batch_id)
        known = written(batch.sparkSession, f"{out_path}/events", _EVENT, batch_id)
        seen = known.where(F.col("batch_id") == batch_id).select("car_id").distinct()
        events = known.join(seen, "car_id", "left_semi").drop("batch_id")
        # Repeated name changes count once; passes have a place in the log of their own.
        events = events.where("kind = 'pass'").unionByName(events.where("kind = 'name'").distinct())
        order = ["at", "kind", F.when(F.col("kind") == "name", F.col("detail")), "partition", "offset"]
        numbered = sequence.position(events, ["car_id"], F.floor(F.unix_micros("at") / DAY_US), order, "seq")
        write_batch(numbered.select("car_id", F.col("seq").cast("long").alias("seq"), "at", "kind", "detail"), f"{out_path}/timelines", batch_id)

    return passes.unionByName(names).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def car_timelines(spark: SparkSession, out_path: str) -> DataFrame:
    rows = written(spark, f"{out_path}/timelines", _TIMELINE)
    last = rows.groupBy("car_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["car_id", "batch_id"]).select("car_id", "seq", "at", "kind", "detail")


def car_timeline_stream(spark: SparkSession, root: str) -> DataFrame:
    """Timelines of all cars, after both inputs have gone through the stream."""
    path = scratch_path(spark, "car-timelines")
    _to_end(start_car_timelines(spark, table_path(root, "broker_log"), table_path(root, "car_registry"), f"{path}/checkpoint", path))
    return car_timelines(spark, path)


# Hourly volumes from archived lines.
_VOLUME = "monitor_id string, hour_start timestamp, passes long, total double, valued long"


def archive_lines(records: DataFrame, path: str) -> None:
    """Append the records' values as lines of text files."""
    records.where(F.col("value").isNotNull()).select(utf8(F.col("value")).alias("value")).write.mode("append").text(path)


def start_archive_replay(spark: SparkSession, folder: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Passes and mean speed per monitor and hour of event time, from text files of camera
    lines that appear in ``folder``. The checkpoint lists the files taken in, so a restart
    reads none twice; lines count however late their file comes."""
    lines = camera.parse_rows(text_stream(spark, folder), [], F.col("value"), camera.read_plate)

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = F.col("parts")
        speed = F.get(parts, camera.SPEED)
        timed = batch.select(F.get(parts, camera.MONITOR).alias("monitor_id"), F.date_trunc("hour", camera.event_time(parts)).alias("hour_start"),
                             F.when(speed.rlike(camera.INTEGER_PATTERN), speed.cast("double")).alias("speed"))
        write_batch(timed.where("hour_start IS NOT NULL").groupBy("monitor_id", "hour_start").agg(
            F.count(F.lit(1)).alias("passes"), F.sum("speed").alias("total"), F.count("speed").alias("valued")), out_path, batch_id)

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def hourly_volumes(spark: SparkSession, out_path: str) -> DataFrame:
    return written(spark, out_path, _VOLUME).groupBy("monitor_id", "hour_start").agg(
        F.sum("passes").alias("passes"), F.try_divide(F.sum("total"), F.sum("valued")).alias("mean_speed"))


def archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Archive the camera topic as text files, then count its volumes from them."""
    path = scratch_path(spark, "camera-archive")
    archive_lines(topic_records(spark, root, CAMERA_TOPIC), f"{path}/lines")
    _to_end(start_archive_replay(spark, f"{path}/lines", f"{path}/checkpoint", f"{path}/volumes"))
    return hourly_volumes(spark, f"{path}/volumes")


# Buffered passes.
FLUSHED_TOPIC = "monitor_flow_flushed"
_HELD = "topic string, partition int, offset long, timestamp timestamp, monitor_id string, sent boolean"
_FLUSHED = "topic string, partition int, offset long, monitor_id string, flush_time timestamp"
_TOPIC_RECORD = "key binary, value binary, timestamp timestamp, topic string"
LAST_BATCH = 1 << 62


def start_buffered_passes(spark: SparkSession, log_path: str, checkpoint: str, out_path: str, delay_s: int = 180,
                          lateness_s: int = 600) -> StreamingQuery:
    """Buffer passes per monitor, and publish a monitor's whole buffer when any of its
    timers fires, ``delay_s`` after a pass. The clock is the latest record time so far, less
    ``lateness_s`` for records that arrive out of order.

    Each batch stores the passes still in the buffers, and those that later ones may share a
    timer with, under its number. Call :func:`finish_buffers` when the log has ended."""
    rows = _passes(spark, log_path).select("topic", "partition", "offset", "timestamp", F.get("parts", camera.MONITOR).alias("monitor_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        held = written(batch.sparkSession, f"{out_path}/held", _HELD, batch_id - 1)
        before = held.agg(F.max("batch_id")).first()[0]
        both = batch.withColumn("sent", F.lit(False))
        if before is not None:
            both = both.unionByName(held.where(F.col("batch_id") == before).drop("batch_id"))
        timed = _flush_times(both, delay_s).persist()
        try:
            top = timed.agg(F.max("timestamp")).first()[0]
            if top is None:
                return
            clock = F.lit(top) - F.make_dt_interval(secs=F.lit(lateness_s))
            due = F.col("flush_time") <= clock
            _publish(timed.where(~F.col("sent") & due), out_path, batch_id)
            near = timed.where(F.col("timestamp") >= clock - F.make_dt_interval(secs=F.lit(delay_s)))
            write_batch(near.withColumn("sent", F.col("sent") | due).drop("flush_time"), f"{out_path}/held", batch_id)
        finally:
            timed.unpersist()

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def _flush_times(rows: DataFrame, delay_s: int) -> DataFrame:
    """The first timer at or after each pass: that of the earliest pass of its monitor in
    the ``delay_s`` before it."""
    span = delay_s * 1_000_000
    found = sequence.min_in_recent(rows, ["monitor_id"], F.unix_micros("timestamp"), span, max(span, 3_600_000_000), "first_")
    return found.withColumn("flush_time", F.timestamp_micros(F.col("first_") + span)).select(*rows.columns, "flush_time")


def _publish(rows: DataFrame, out_path: str, batch_id: int) -> None:
    value = F.to_json(F.struct("topic", "partition", "offset"))
    write_batch(rows.select(F.lit(FLUSHED_TOPIC).alias("topic"), F.col("monitor_id").cast("binary").alias("key"), value.cast("binary").alias("value"),
                            F.col("flush_time").alias("timestamp")), f"{out_path}/topic", batch_id)


def finish_buffers(spark: SparkSession, out_path: str, delay_s: int = 180) -> None:
    """Let all timers that are left fire, once the stream has ended for good."""
    held = written(spark, f"{out_path}/held", _HELD)
    last = held.agg(F.max("batch_id")).first()[0]
    if last is not None:
        rows = _flush_times(held.where(F.col("batch_id") == last).drop("batch_id"), delay_s)
        _publish(rows.where("NOT sent"), out_path, LAST_BATCH)


def flushed_passes(spark: SparkSession, out_path: str) -> DataFrame:
    """The published passes with the time at which their buffer was flushed."""
    records = read_if_there(spark, f"{out_path}/topic", _TOPIC_RECORD)
    place = F.from_json(F.col("value").cast("string"), "topic string, partition int, offset long")
    return records.select(place.alias("place"), F.col("key").cast("string").alias("monitor_id"), F.col("timestamp").alias("flush_time")).select(
        "place.*", "monitor_id", "flush_time")


def buffer_flush_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flush times of all camera passes, read back from the topic that they were published to."""
    path = scratch_path(spark, "buffered-passes")
    _to_end(start_buffered_passes(spark, table_path(root, "broker_log"), f"{path}/checkpoint", path))
    finish_buffers(spark, path)
    return flushed_passes(spark, path)


def late_data_stream(spark: SparkSession, root: str) -> DataFrame:
    """Windows and late readings of all sensors, as the late-data stream leaves them."""
    path = scratch_path(spark, "late-data")
    _to_end(jobs.start_late_data(spark, table_path(root, "sensor_readings"), f"{path}/checkpoint", path))
    return jobs.late_data_result(spark, path)


# Expected results in DuckDB SQL over the input tables, after CAMERA_LINES_SQL.
CAR_PROFILE_SQL = """
, s AS (
  SELECT *, CASE WHEN regexp_full_match(speed_text, '[+-]?[0-9]+') THEN TRY_CAST(speed_text AS BIGINT) END AS v FROM passes
), m AS (SELECT car_id, monitor_id, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT car_id, map_from_entries(list((monitor_id, n))) AS monitors FROM m GROUP BY car_id),
f AS (
  SELECT car_id, monitor_id, event_text, v FROM s WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY v DESC, "timestamp", "partition", "offset") = 1
), a AS (SELECT car_id, count(*) AS passes, CAST(sum(v) AS DECIMAL(38,0)) AS total_speed, min(v) AS min_speed FROM s GROUP BY car_id)
SELECT a.car_id, passes, total_speed, min_speed, f.v AS max_speed, f.monitor_id AS fastest_monitor, f.event_text AS fastest_time, monitors
FROM a JOIN k ON a.car_id = k.car_id LEFT JOIN f ON a.car_id = f.car_id
"""

CAR_TIMELINE_SQL = """
, e AS (
  SELECT car_id, "timestamp" AS "at", 'pass' AS kind, monitor_id AS detail, "partition", "offset" FROM passes
  UNION ALL
  SELECT DISTINCT car_id, updated_at, 'name', name, NULL, NULL FROM car_registry
)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY "at", kind, CASE WHEN kind = 'name' THEN detail END NULLS FIRST,
                                  "partition", "offset") AS seq, "at", kind, detail
FROM e
"""

HOURLY_VOLUME_SQL = """
SELECT monitor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS passes,
       avg(CASE WHEN regexp_full_match(speed_text, '[+-]?[0-9]+') THEN CAST(speed_text AS DOUBLE) END) AS mean_speed
FROM passes WHERE event_time IS NOT NULL GROUP BY ALL
"""
