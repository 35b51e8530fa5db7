"""Streaming jobs. Each ``start_*`` function starts a query and returns it; call
``processAllAvailable()`` or ``awaitTermination()`` on it, and ``stop()`` to end it.
Restarting with the same checkpoint location resumes the stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.functions import camera
from tributary.functions.text import utf8
from tributary.plans import broker_log, words
from tributary.sinks import tables
from tributary.sinks.stored import read_if_there
from tributary.streaming.batches import latest, write_batch, written
from tributary.streaming.sources import DOCUMENTS_SCHEMA, READINGS_SCHEMA, broker_stream, parquet_stream


def _keep_counts(counts: DataFrame, checkpoint: str, out_path: str) -> StreamingQuery:
    """Write the counts that a batch changed under its number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)
    return counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).start()


def start_word_count(spark: SparkSession, docs_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Running word counts over documents landing under ``docs_path``; read them with
    :func:`word_counts`."""
    docs = parquet_stream(spark, docs_path, DOCUMENTS_SCHEMA)
    return _keep_counts(words.count_words(docs.select("text")), checkpoint, out_path)


def word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest(written(spark, out_path, "word string, count long"), ["word"])


def start_running_count(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Passes per monitor, updated as camera records arrive; read them with
    :func:`running_counts`."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    passes = camera.parse_rows(log, [], utf8(F.col("value")), camera.read_plate)
    counts = passes.groupBy(F.get("parts", camera.MONITOR).alias("monitor_id")).agg(F.count(F.lit(1)).alias("passes"))
    return _keep_counts(counts, checkpoint, out_path)


def running_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest(written(spark, out_path, "monitor_id string, passes long"), ["monitor_id"])


def decoded_stream(spark: SparkSession, log_path: str, topics: list[str] | None = None) -> DataFrame:
    """Records of some topics (or all) as they arrive, with text keys and values."""
    return broker_log.decoded(broker_stream(spark, log_path, topics))


def start_extract(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Tab-separated pass lines of camera records, appended to text files. The file
    sink commits each batch once, so a restart neither loses nor repeats lines."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, [], utf8(F.col("value")), camera.read_plate)
    parts = F.col("parts")
    line = F.concat_ws("\t", F.get(parts, camera.MONITOR), F.get(parts, camera.CAR), F.get(parts, camera.EVENT_TIME),
                       F.get(parts, camera.SPEED))
    return (p.select(line.alias("value")).writeStream.format("text").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_dedup(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """user_profile records with retried copies (same key and value bytes) dropped
    across all batches, written as Parquet."""
    log = broker_stream(spark, log_path, ["user_profile"])
    first = log.dropDuplicates(["key", "value"])
    out = first.select("partition", "offset", utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"))
    return (out.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_JUMP_OUT = "reading_id long, sensor_id string, previous double, current double"
_JUMP_STATE = "last double"


def _jumps(jump: float):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        pdf = pd.concat(list(batches)).sort_values("reading_id")
        out = []
        for rid, t in zip(pdf["reading_id"], pdf["temperature"]):
            if last is not None and abs(t - last) >= jump:
                out.append((int(rid), key[0], float(last), float(t)))
            last = float(t)
        state.update((last,))
        yield pd.DataFrame(out, columns=["reading_id", "sensor_id", "previous", "current"])
    return step


def start_value_jump_alert(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                           jump: float = 10.0) -> StreamingQuery:
    """Alerts when a sensor's temperature moves by ``jump`` or more from its previous
    reading. The last temperature per sensor is kept in state, so alerts continue
    correctly across batches and restarts. Batches must come in reading order; files of one
    batch may come in any."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(
        F.col("temperature").isNotNull())
    alerts = r.groupBy("sensor_id").applyInPandasWithState(
        _jumps(jump), _JUMP_OUT, _JUMP_STATE, "append", GroupStateTimeout.NoTimeout)
    return (alerts.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_latest_upsert(spark: SparkSession, readings_path: str, checkpoint: str, url: str,
                        table: str = "SENSOR_LATEST") -> StreamingQuery:
    """Merge each batch's latest reading per sensor into a database table keyed by
    sensor id; a row is only replaced by a later-arrived reading, so replaying a
    batch leaves the table unchanged."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(F.col("temperature").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("sensor_id").agg(
            F.max_by(F.struct("reading_id", "temperature", "epoch_s"), "reading_id").alias("t"))
        rows = latest.select("sensor_id", F.col("t.reading_id").alias("reading_id"),
                             F.col("t.temperature").alias("temperature"), F.col("t.epoch_s").alias("epoch_s"))
        tables.jdbc_merge_latest(rows, url, table, "sensor_id", "reading_id")

    return r.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def start_split_high_low(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                         limit: float = 30.0) -> StreamingQuery:
    """Readings routed to ``branch=high`` and ``branch=low`` folders of one file sink;
    each branch folder is a sink of its own and the parent folder their union."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(F.col("temperature").isNotNull())
    out = r.withColumn("branch", F.when(F.col("temperature") > limit, "high").otherwise("low"))
    return (out.writeStream.format("parquet").partitionBy("branch").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_SPEED_OUT = ("topic string, partition int, offset long, car_id string, monitor_id string, speed int, "
              "previous_speed int, alert boolean")


def _speed_changes(threshold: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        pdf = pd.concat(list(batches)).sort_values(["timestamp", "partition", "offset"])
        out = []
        for row in pdf.itertuples(index=False):
            prev = last
            alert = prev is not None and prev != 0 and abs(int(row.speed) - prev) > threshold
            out.append((row.topic, int(row.partition), int(row.offset), key[0], row.monitor_id, int(row.speed),
                        prev, bool(alert)))
            last = int(row.speed)
        state.update((last,))
        yield pd.DataFrame(out, columns=["topic", "partition", "offset", "car_id", "monitor_id", "speed",
                                         "previous_speed", "alert"])
    return step


def start_speed_change_alert(spark: SparkSession, log_path: str, checkpoint: str, out_path: str,
                             threshold: int = 30) -> StreamingQuery:
    """Per-car speed-change flags in arrival order; the last speed of each car is
    kept in state across batches and restarts. Alerts land under ``alerts`` with both
    speeds, and of every other pass the car id lands under ``cars``. Batches must come in
    arrival order; files of one batch may come in any."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["topic", "partition", "offset", "timestamp"], utf8(F.col("value")), camera.read_plate)
    passes = p.select("topic", "partition", "offset", "timestamp",
                      F.get("parts", camera.CAR).alias("car_id"), F.get("parts", camera.MONITOR).alias("monitor_id"),
                      camera.speed_int(F.col("parts")).alias("speed")).where(F.col("speed").isNotNull())
    flagged = passes.groupBy("car_id").applyInPandasWithState(
        _speed_changes(threshold), _SPEED_OUT, "last int", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both sinks take the same rows, so the state is read once for them.
        batch.persist()
        try:
            write_batch(batch.where("alert").drop("alert"), f"{out_path}/alerts", batch_id)
            write_batch(batch.where("NOT alert").select("car_id"), f"{out_path}/cars", batch_id)
        finally:
            batch.unpersist()

    return flagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def _running_max():
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        top = state.get[0] if state.exists else None
        pdf = pd.concat(list(batches)).sort_values("reading_id")
        out = []
        for rid, t, e in zip(pdf["reading_id"], pdf["temperature"], pdf["epoch_s"]):
            top = float(t) if top is None else max(top, float(t))
            out.append((int(rid), key[0], top, int(e)))
        state.update((top,))
        yield pd.DataFrame(out, columns=["reading_id", "sensor_id", "max_temperature", "epoch_s"])
    return step


def start_max_with_latest(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Per reading, the sensor's highest temperature so far with the reading's own
    time; the running maximum is kept in state across restarts."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(
        F.col("temperature").isNotNull())
    out = r.groupBy("sensor_id").applyInPandasWithState(
        _running_max(), "reading_id long, sensor_id string, max_temperature double, epoch_s long", "top double",
        "append", GroupStateTimeout.NoTimeout)
    return (out.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_delayed_alert(spark: SparkSession, log_path: str, checkpoint: str, out_path: str, limit: int = 100,
                        delay_s: int = 2, lateness: str = "6 hours") -> StreamingQuery:
    """Timed alerts ``delay_s`` after each pass above ``limit`` km/h. Each (car, fire
    time) is emitted once, when the event-time watermark passes the fire time; the
    pending timers live in the aggregation state and survive restarts."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, [], utf8(F.col("value")), camera.read_plate)
    fire = (camera.event_time(F.col("parts")) + F.make_dt_interval(secs=F.lit(delay_s))).alias("fire_time")
    timers = (p.where(camera.speed_number(F.col("parts")) > limit)
              .select(F.get("parts", camera.CAR).alias("car_id"), fire).where(F.col("fire_time").isNotNull()))
    fired = (timers.withWatermark("fire_time", lateness).groupBy("car_id", "fire_time")
             .agg(F.count(F.lit(1)).alias("passes")).select("car_id", "fire_time"))
    return (fired.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_profile_ingest(spark: SparkSession, log_path: str, checkpoint: str, table_path: str,
                         quarantine_path: str) -> StreamingQuery:
    """Typed user rows appended to a table and unusable records to a quarantine
    table, batch by batch; a replayed batch is written under the same batch id and
    skipped when already present."""
    from tributary.functions import json_docs as J
    from tributary.plans.documents import _profile_fields

    log = broker_stream(spark, log_path, ["user_profile"])

    def write(batch: DataFrame, batch_id: int) -> None:
        m = J.variant_map(utf8(F.col("value")))
        parsed = batch.select("partition", "offset", "value", m.alias("m")).select(
            "partition", "offset", "value", *_profile_fields(F.col("m")), F.col("m").isNull().alias("rejected"))
        parsed = parsed.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        try:
            (parsed.where(~F.col("rejected")).select("batch_id", "partition", "offset", "id", "name", "birthday",
                                                     "updated_at")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(table_path))
            (parsed.where(F.col("rejected")).select("batch_id", "partition", "offset", "value")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(quarantine_path))
        finally:
            parsed.unpersist()

    return log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def _camera_text(spark: SparkSession, log_path: str) -> DataFrame:
    return broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull()).withColumn(
        "text", utf8(F.col("value")))


def start_hourly_files(spark: SparkSession, log_path: str, checkpoint: str, out_path: str,
                       max_records_per_file: int = 1_000_000, trigger_seconds: int = 2) -> StreamingQuery:
    """Raw camera lines as text files in one folder per UTC hour of record time.
    Files roll every trigger and at ``max_records_per_file`` lines; the file sink
    commits each batch once, so a restart leaves no duplicate or partial files."""
    lines = _camera_text(spark, log_path).select(
        F.date_format("timestamp", "yyyy-MM-dd--HH").alias("bucket"), F.col("text").alias("value"))
    return (lines.writeStream.format("text").partitionBy("bucket").option("path", out_path)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .option("checkpointLocation", checkpoint).start())


def start_monitor_buckets(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Trimmed, non-blank camera lines in one folder per monitor."""
    from tributary.functions.text import strip
    t = _camera_text(spark, log_path).select(strip(F.col("text")).alias("value")).where(F.col("value") != "")
    out = t.select(F.replace(strip(F.split("value", ",")[0]), F.lit("'"), F.lit("")).alias("bucket"), "value")
    return (out.writeStream.format("text").partitionBy("bucket").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_monitor_parquet(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Snappy Parquet ``(id, value)`` partitioned by monitor id."""
    from tributary.functions.text import strip
    t = _camera_text(spark, log_path).where(strip(F.col("text")) != "")
    p = camera.parse_rows(t, [], F.col("text"))
    out = p.select(F.get("parts", 0).alias("id"),
                   F.array_join(F.slice("parts", 2, F.size("parts") - 1), ", ").alias("value"))
    return (out.writeStream.format("parquet").option("compression", "snappy").partitionBy("id")
            .option("path", out_path).option("checkpointLocation", checkpoint).start())


def start_tumbling_window(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                          size: str = "10 seconds", lateness: str = "30 minutes") -> StreamingQuery:
    """Count and sum per sensor and event-time window; each window is written once,
    when the watermark (greatest event time minus ``lateness``) passes its end."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).withColumn("ts", F.timestamp_seconds("epoch_s"))
    agg = (r.withWatermark("ts", lateness).groupBy("sensor_id", F.window("ts", size))
           .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum"))
           .select("sensor_id", F.col("window.start").alias("window_start"), "readings", "temperature_sum"))
    return (agg.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_sliding_window(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                         size: str = "10 seconds", slide: str = "3 seconds",
                         lateness: str = "30 minutes") -> StreamingQuery:
    """Count and lowest temperature per sensor over sliding event-time windows."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).withColumn("ts", F.timestamp_seconds("epoch_s"))
    agg = (r.withWatermark("ts", lateness).groupBy("sensor_id", F.window("ts", size, slide))
           .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"))
           .select("sensor_id", F.col("window.start").alias("window_start"), "readings", "min_temperature"))
    return (agg.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_FLUSH_OUT = "topic string, partition int, offset long, monitor_id string, flush_time timestamp"
_FLUSH_STATE = ("rows array<struct<topic:string,partition:int,offset:long,t:long>>, timers array<long>")


def _buffer_flush(delay_us: int):
    def fire(buf, timers, upto, monitor, out, inclusive=True):
        """Fire timers up to ``upto``; each flushes every buffered row at or before it."""
        while timers and (timers[0] <= upto if inclusive else timers[0] < upto):
            f = timers.pop(0)
            keep = []
            for r in buf:
                if r[3] <= f:
                    out.append((r[0], r[1], r[2], monitor, pd.Timestamp(f, unit="us")))
                else:
                    keep.append(r)
            buf[:] = keep

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        monitor = key[0]
        if state.exists:
            rows, timers = state.get
            buf = [(r["topic"], r["partition"], r["offset"], r["t"]) for r in rows] if rows is not None else []
            timers = sorted(timers or [])
        else:
            buf, timers = [], []
        out: list[tuple] = []
        watermark_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches))
            t_us = (pdf["timestamp"].astype("int64") // 1000).tolist() if pdf["timestamp"].dtype.kind == "M" else [
                int(pd.Timestamp(x).value // 1000) for x in pdf["timestamp"]]
            pdf = pdf.assign(_t=t_us).sort_values(["_t", "partition", "offset"])
            for topic, part, off, t in zip(pdf["topic"], pdf["partition"], pdf["offset"], pdf["_t"]):
                # A row stamped exactly at a timer's time is buffered before the timer fires.
                fire(buf, timers, int(t), monitor, out, inclusive=False)
                buf.append((topic, int(part), int(off), int(t)))
                timers.append(int(t) + delay_us)
                timers.sort()
        fire(buf, timers, watermark_us, monitor, out)
        if timers:
            state.update(([{"topic": r[0], "partition": r[1], "offset": r[2], "t": r[3]} for r in buf], timers))
            state.setTimeoutTimestamp(max(timers[0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=["topic", "partition", "offset", "monitor_id", "flush_time"])
    return step


def start_buffer_flush(spark: SparkSession, log_path: str, checkpoint: str, out_path: str, delay_s: int = 180,
                       lateness: str = "10 minutes") -> StreamingQuery:
    """Per monitor, every pass is buffered and sets its own timer ``delay_s`` after its
    record time; when any timer fires, every buffered pass stamped at or before it
    is flushed. Buffers and pending timers are state, so they survive restarts; the
    watermark (record time minus ``lateness``) decides when a timer has fired."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["topic", "partition", "offset", "timestamp"], utf8(F.col("value")), camera.read_plate)
    passes = p.select("topic", "partition", "offset", "timestamp", F.get("parts", camera.MONITOR).alias("monitor_id"))
    flushed = (passes.withWatermark("timestamp", lateness).groupBy("monitor_id")
               .applyInPandasWithState(_buffer_flush(delay_s * 1_000_000), _FLUSH_OUT, _FLUSH_STATE, "append",
                                       GroupStateTimeout.EventTimeTimeout))
    return (flushed.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_late_data(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str, size: int = 15,
                    lateness: int = 5, delay: int = 2) -> StreamingQuery:
    """Fifteen-second minimum-temperature windows that take late readings until
    window end plus ``lateness`` has passed the watermark; later readings go to a
    side sink.

    The watermark on arrival is the greatest event time of all earlier arrivals
    minus ``delay``. Each batch stores the greatest event time seen so far under its
    batch id, so a replayed batch routes its rows exactly as the first attempt did.
    Window partials land under ``windows/``, late readings under ``late/``; read the
    current windows with :func:`late_data_windows`."""
    from tributary.operators import sequence

    r = parquet_stream(spark, readings_path, READINGS_SCHEMA)
    progress, windows, late = f"{out_path}/progress", f"{out_path}/windows", f"{out_path}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        try:
            before = (s.read.parquet(progress).where(F.col("batch_id") < batch_id)
                      .agg(F.max("seen")).first()[0])
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            before = None
        seen = sequence.running(batch, [], F.floor(F.col("reading_id") / (1 << 20)), ["reading_id"],
                                F.col("epoch_s"), "max", "seen", inclusive=False)
        prior = F.greatest(F.col("seen"), F.lit(before).cast("long")) if before is not None else F.col("seen")
        start = F.floor(F.col("epoch_s") / size) * size
        marked = seen.select("reading_id", "sensor_id", "epoch_s", "temperature", start.alias("start"),
                             F.coalesce((start + size + lateness) <= (prior - delay), F.lit(False)).alias("late"))
        marked = marked.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        try:
            overwrite = {"partitionOverwriteMode": "dynamic"}
            (marked.where(~F.col("late")).groupBy("batch_id", "sensor_id", "start")
             .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"))
             .write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(windows))
            (marked.where(F.col("late")).select("batch_id", "reading_id", "sensor_id",
                                                F.timestamp_seconds("start").alias("window_start"))
             .write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(late))
            top = marked.agg(F.max("epoch_s")).first()[0]
            total = max(x for x in (before, top) if x is not None) if (before, top) != (None, None) else None
            (s.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(total).cast("long").alias("seen"))
             .write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(progress))
        finally:
            marked.unpersist()

    return r.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def late_data_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Current window results of :func:`start_late_data`: partials merged per window."""
    w = read_if_there(spark, f"{out_path}/windows", "sensor_id string, start long, readings long, min_temperature double, batch_id long")
    return (w.groupBy("sensor_id", "start")
            .agg(F.sum("readings").alias("readings"), F.min("min_temperature").alias("min_temperature"))
            .select("sensor_id", F.timestamp_seconds("start").alias("window_start"), "readings", "min_temperature"))


def late_data_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The current windows and the late readings in one table, told apart by ``kind``."""
    late = read_if_there(spark, f"{out_path}/late", "reading_id long, sensor_id string, window_start timestamp, batch_id long")
    windows = late_data_windows(spark, out_path).select(
        F.lit("window").alias("kind"), "sensor_id", "window_start", F.lit(None).cast("long").alias("reading_id"), "readings", "min_temperature")
    return windows.unionByName(late.select(
        F.lit("late").alias("kind"), "sensor_id", "window_start", "reading_id", F.lit(None).cast("long").alias("readings"),
        F.lit(None).cast("double").alias("min_temperature")))


_TRAJ_OUT = ("car_id string, version long, path string, passes long, first_seen timestamp, last_seen timestamp")
_TRAJ_STATE = ("steps array<struct<e:long,t:long,p:int,o:long,m:string>>, version long")


def _trajectory():
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        steps, version = state.get if state.exists else ([], 0)
        steps = [(s["e"], s["t"], s["p"], s["o"], s["m"]) for s in (steps or [])]
        for pdf in batches:
            for e, t, p, o, m in zip(pdf["e"], pdf["t"], pdf["partition"], pdf["offset"], pdf["monitor_id"]):
                steps.append((int(e), int(t), int(p), int(o), m))
        steps.sort()
        version += 1
        state.update(([{"e": s[0], "t": s[1], "p": s[2], "o": s[3], "m": s[4]} for s in steps], version))
        path = "".join(s[4] + "\t" for s in steps)
        yield pd.DataFrame([(key[0], version, path, len(steps), pd.Timestamp(steps[0][0], unit="us"),
                             pd.Timestamp(steps[-1][0], unit="us"))],
                           columns=["car_id", "version", "path", "passes", "first_seen", "last_seen"])
    return step


def start_trajectory(spark: SparkSession, log_path: str, checkpoint: str, out_path: str) -> StreamingQuery:
    """Each car's monitors in event-time order, kept as per-car state across batches
    and restarts; every batch appends a new version of the cars it touched (read
    the current paths with :func:`current_trajectories`). The state grows with a
    car's history, as the path itself does."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["partition", "offset", "timestamp"], utf8(F.col("value")), camera.read_plate)
    passes = (p.select("partition", "offset", F.unix_micros("timestamp").alias("t"),
                       F.get("parts", camera.CAR).alias("car_id"), F.get("parts", camera.MONITOR).alias("monitor_id"),
                       F.unix_micros(camera.event_time(F.col("parts"))).alias("e"))
              .where(F.col("e").isNotNull()))
    paths = passes.groupBy("car_id").applyInPandasWithState(
        _trajectory(), _TRAJ_OUT, _TRAJ_STATE, "append", GroupStateTimeout.NoTimeout)
    return (paths.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def current_trajectories(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest version of each car's path written by :func:`start_trajectory`."""
    v = spark.read.parquet(out_path)
    top = v.groupBy("car_id").agg(F.max_by(F.struct("path", "passes", "first_seen", "last_seen"), "version").alias("t"))
    return top.select("car_id", "t.path", "t.passes", "t.first_seen", "t.last_seen")


_NAMES_OUT = "topic string, partition int, offset long, car_id string, name string"
_NAMES_STATE = "updated_at long, named boolean, name string"


def _dynamic_names(default: str):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = tuple(state.get) if state.exists else None
        pdf = pd.concat(list(batches)).sort_values(["t", "kind", "partition", "offset"], na_position="first")
        out = []
        for kind, t, name, topic, part, off in zip(pdf["kind"], pdf["t"], pdf["name"], pdf["topic"],
                                                   pdf["partition"], pdf["offset"]):
            if kind == 0:
                name = None if pd.isna(name) else name
                cand = (int(t), name is not None, name or "")
                if best is None or cand > (best[0], best[1], best[2] or ""):
                    best = (int(t), name is not None, name)
            else:
                out.append((topic, int(part), int(off), key[0],
                            best[2] if best is not None and best[2] is not None else default))
        if best is not None:
            state.update(best)
        yield pd.DataFrame(out, columns=["topic", "partition", "offset", "car_id", "name"])
    return step


def start_dynamic_names(spark: SparkSession, log_path: str, registry_path: str, checkpoint: str, out_path: str,
                        default: str = "not found name") -> StreamingQuery:
    """Each pass labelled with the owner name known when it arrived, from a stream of
    registry updates landing beside the camera log. Per car, the latest update
    (greatest time, then greatest name) is state; answers are never revised. Both
    inputs must land in time order, updates no later than the passes they name."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["topic", "partition", "offset", "timestamp"], utf8(F.col("value")), camera.read_plate)
    passes = p.select("topic", "partition", "offset", F.get("parts", camera.CAR).alias("car_id"),
                      F.unix_micros("timestamp").alias("t"), F.lit(1).alias("kind"),
                      F.lit(None).cast("string").alias("name"))
    reg = parquet_stream(spark, registry_path, "car_id string, name string, updated_at timestamp").select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), "car_id", F.unix_micros("updated_at").alias("t"),
        F.lit(0).alias("kind"), "name")
    named = passes.unionByName(reg).groupBy("car_id").applyInPandasWithState(
        _dynamic_names(default), _NAMES_OUT, _NAMES_STATE, "append", GroupStateTimeout.NoTimeout)
    return (named.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_RISE_OUT = "sensor_id string, armed_reading_id long, armed_at timestamp, fire_time timestamp"
_RISE_STATE = ("pending array<struct<id:long,t:long,v:double>>, last double, armed_id long, armed_t long")


def _sustained_rise(hold: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            pend, last, armed_id, armed_t = state.get
            pending = [(p["id"], p["t"], p["v"]) for p in (pend or [])]
        else:
            pending, last, armed_id, armed_t = [], 0.0, None, None
        if not state.hasTimedOut:
            for pdf in batches:
                pending += [(int(i), int(t), float(v)) for i, t, v in
                            zip(pdf["reading_id"], pdf["epoch_s"], pdf["temperature"])]
        wm = state.getCurrentWatermarkMs() // 1000
        pending.sort(key=lambda p: (p[1], p[0]))
        out = []
        ready = [p for p in pending if p[1] <= wm]
        pending = [p for p in pending if p[1] > wm]
        for rid, t, v in ready:
            if armed_t is not None and armed_t + hold < t:
                out.append((key[0], armed_id, armed_t, armed_t + hold))
                armed_id = armed_t = None
            if v > last and armed_t is None:
                armed_id, armed_t = rid, t
            elif v < last:
                armed_id = armed_t = None
            last = v
        if armed_t is not None and armed_t + hold < wm:
            # Every reading up to the watermark is in, and none fell by the fire time.
            out.append((key[0], armed_id, armed_t, armed_t + hold))
            armed_id = armed_t = None
        state.update(([{"id": p[0], "t": p[1], "v": p[2]} for p in pending], last, armed_id, armed_t))
        wake = [p[1] for p in pending] + ([armed_t + hold + 1] if armed_t is not None else [])
        if wake:
            state.setTimeoutTimestamp(max(min(wake) * 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame([(s, i, pd.Timestamp(a, unit="s"), pd.Timestamp(f, unit="s")) for s, i, a, f in out],
                           columns=["sensor_id", "armed_reading_id", "armed_at", "fire_time"])
    return step


def start_sustained_rise_alert(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                               hold: int = 10, lateness: str = "30 minutes") -> StreamingQuery:
    """Alerts when a sensor keeps rising for ``hold`` seconds of event time.

    Readings wait in state until the watermark (greatest event time minus
    ``lateness``) passes them, then run in event-time order: a rise arms a timer if
    none is armed, a fall cancels it, and the timer fires ``hold`` seconds after it
    was armed unless a fall comes at or before then. The same answer as the batch
    job, across batches and restarts."""
    r = (parquet_stream(spark, readings_path, READINGS_SCHEMA).where(F.col("temperature").isNotNull())
         .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", lateness))
    alerts = r.groupBy("sensor_id").applyInPandasWithState(
        _sustained_rise(hold), _RISE_OUT, _RISE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return (alerts.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_COUNT_OUT = "sensor_id string, reading_id long, window_rows int, mean_temperature double"


def _count_window(size: int, slide: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, recent = state.get if state.exists else (0, [])
        recent = list(recent or [])
        pdf = pd.concat(list(batches)).sort_values("reading_id")
        out = []
        for rid, t in zip(pdf["reading_id"], pdf["temperature"]):
            n += 1
            recent = (recent + [float(t)])[-size:]
            if n % slide == 0:
                out.append((key[0], int(rid), len(recent), sum(recent) / len(recent)))
        state.update((n, recent))
        yield pd.DataFrame(out, columns=["sensor_id", "reading_id", "window_rows", "mean_temperature"])
    return step


def start_count_window(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str, size: int = 10,
                       slide: int = 2) -> StreamingQuery:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size``
    readings; the position and the last readings per sensor are state. Files must
    land in reading order."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(
        F.col("temperature").isNotNull())
    out = r.groupBy("sensor_id").applyInPandasWithState(
        _count_window(size, slide), _COUNT_OUT, "n long, recent array<double>", "append", GroupStateTimeout.NoTimeout)
    return (out.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


_SESSION_OUT = ("sensor_id string, session_start timestamp, session_end timestamp, readings long, "
                "mean_temperature double")
_SESSION_STATE = ("pending array<struct<id:long,t:long,v:double>>, start long, last long, readings long, "
                  "total double, valued long")


def _sessions(gap: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            pend, start, last, n, total, valued = state.get
            pending = [(p["id"], p["t"], p["v"]) for p in (pend or [])]
        else:
            pending, start, last, n, total, valued = [], None, None, 0, 0.0, 0
        if not state.hasTimedOut:
            for pdf in batches:
                pending += [(int(i), int(t), None if pd.isna(v) else float(v))
                            for i, t, v in zip(pdf["reading_id"], pdf["epoch_s"], pdf["temperature"])]
        wm = state.getCurrentWatermarkMs() // 1000
        pending.sort(key=lambda p: (p[1], p[0]))
        ready, pending = [p for p in pending if p[1] <= wm], [p for p in pending if p[1] > wm]
        out = []

        def close():
            out.append((key[0], pd.Timestamp(start, unit="s"), pd.Timestamp(last + gap, unit="s"), n,
                        total / valued if valued else None))
        for _, t, v in ready:
            if start is not None and t - last >= gap:
                close()
                start = None
            if start is None:
                start, last, n, total, valued = t, t, 0, 0.0, 0
            last, n = t, n + 1
            if v is not None:
                total, valued = total + v, valued + 1
        if start is not None and (not pending or pending[0][1] - last >= gap) and last + gap <= wm:
            # No reading can still join: the watermark is past the session's end.
            close()
            start = None
        state.update(([{"id": p[0], "t": p[1], "v": p[2]} for p in pending], start, last, n, total, valued))
        wake = [p[1] for p in pending] + ([last + gap] if start is not None else [])
        if wake:
            state.setTimeoutTimestamp(max(min(wake) * 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["sensor_id", "session_start", "session_end", "readings", "mean_temperature"])
    return step


def start_session_window(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str, gap: int = 10,
                         lateness: str = "30 minutes") -> StreamingQuery:
    """Sessions per sensor separated by ``gap`` seconds of silence in event time.
    Readings wait in state until the watermark passes them; a session is written
    once the watermark passes its end, so it never changes afterwards."""
    r = (parquet_stream(spark, readings_path, READINGS_SCHEMA)
         .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", lateness))
    out = r.groupBy("sensor_id").applyInPandasWithState(
        _sessions(gap), _SESSION_OUT, _SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return (out.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).start())


def start_periodic_flush(spark: SparkSession, readings_path: str, checkpoint: str, out_path: str,
                         period_s: int = 5) -> StreamingQuery:
    """Every ``period_s`` seconds of processing time, each sensor's values buffered
    since the last flush, in arrival order, as ``sensor:v1,v2`` lines; one cadence
    for all sensors. Each flush lands under its batch id, so a replay rewrites it."""
    r = parquet_stream(spark, readings_path, READINGS_SCHEMA).where(F.col("temperature").isNotNull())

    def flush(batch: DataFrame, batch_id: int) -> None:
        vals = F.array_sort(F.collect_list(F.struct("reading_id", "temperature")))
        lines = (batch.groupBy("sensor_id").agg(vals.alias("v"))
                 .select(F.lit(batch_id).cast("long").alias("batch_id"), "sensor_id",
                         F.concat("sensor_id", F.lit(":"), F.array_join(
                             F.transform("v", lambda x: x["temperature"].cast("string")), ",")).alias("line")))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(out_path))

    return (r.writeStream.foreachBatch(flush).trigger(processingTime=f"{period_s} seconds")
            .option("checkpointLocation", checkpoint).start())


def start_profile_upsert(spark: SparkSession, log_path: str, checkpoint: str, url: str,
                         table: str = "USER_PROFILE") -> StreamingQuery:
    """Merge each batch's latest profile per user id into a database table keyed by
    id. A stored row is replaced only by a newer one (greater updatedAt, records
    without it oldest, then greater partition and offset), so late or replayed
    batches never roll a user back."""
    from tributary.functions import json_docs as J
    from tributary.operators.once import compute_once
    from tributary.plans.documents import _profile_fields

    log = broker_stream(spark, log_path, ["user_profile"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        docs = compute_once(batch, ["partition", "offset", J.variant_map(utf8(F.col("value"))).alias("m")],
                            lambda r: r["m"].isNotNull())
        d = docs.select("partition", "offset", *_profile_fields(F.col("m"))).where(F.col("id").isNotNull())
        d = d.withColumn("has_updated", F.col("updated_at").isNotNull().cast("int")).withColumn(
            "updated_ms", F.coalesce(F.unix_millis("updated_at"), F.lit(-1)))
        order = ["has_updated", "updated_ms", "partition", "offset"]
        top = d.groupBy("id").agg(F.max(F.struct(*order, "name", "birthday", "updated_at")).alias("t"))
        rows = top.select("id", *[F.col(f"t.{c}").alias(c) for c in [*order, "name", "birthday", "updated_at"]])
        tables.jdbc_merge_latest(rows, url, table, "id", order)

    return log.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def start_relay(spark: SparkSession, log_path: str, checkpoint: str, topic_path: str,
                topic: str = "monitor_flow_clean") -> StreamingQuery:
    """Relay camera records to a clean topic in tab form, keeping key, partition,
    time and headers; the topic is an archived-log folder written by an exactly-once
    file sink, so after a restart each input record appears once."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["partition", "offset", "timestamp", "key", "headers"], utf8(F.col("value")),
                          camera.read_plate)
    parts = F.col("parts")
    value = F.concat_ws("\t", F.get(parts, camera.MONITOR), F.get(parts, camera.CAR), F.get(parts, camera.EVENT_TIME),
                        F.get(parts, camera.SPEED))
    out = p.select(F.lit(topic).alias("topic"), "partition", F.col("offset").alias("source_offset"), "timestamp",
                   "key", value.cast("binary").alias("value"), "headers")
    return (out.writeStream.format("parquet").partitionBy("topic").option("path", topic_path)
            .option("checkpointLocation", checkpoint).start())


_CELLS_OUT = "rowkey string, family string, qualifier string, value string"
_CELLS_STATE = "total long, pending map<long,long>"


def _minute_cells():
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, pending = state.get if state.exists else (0, {})
        pending = dict(pending or {})
        if not state.hasTimedOut:
            for pdf in batches:
                for m, n in pdf.groupby("minute").size().items():
                    pending[int(m)] = pending.get(int(m), 0) + int(n)
        wm_s = state.getCurrentWatermarkMs() // 1000
        out = []
        for m in sorted(pending):
            if (m + 1) * 60 > wm_s:
                break
            total += pending.pop(m)
            out.append((key[0], "count", pd.Timestamp(m * 60, unit="s").strftime("%Y%m%d%H%M"), str(total)))
        state.update((total, pending))
        if pending:
            state.setTimeoutTimestamp(max((min(pending) + 1) * 60 * 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["rowkey", "family", "qualifier", "value"])
    return step


def start_minute_cells(spark: SparkSession, log_path: str, checkpoint: str, out_path: str,
                       lateness: str = "10 minutes") -> StreamingQuery:
    """Each monitor's cumulative pass count at the end of every minute with passes,
    as cells ``(monitor, count, yyyyMMddHHmm, value)``. A minute is written once the
    record-time watermark passes its end; the running total per monitor is state.
    Each batch's cells land under its batch id, so a replay rewrites the same cells."""
    log = broker_stream(spark, log_path, ["monitor_flow"]).where(F.col("value").isNotNull())
    p = camera.parse_rows(log, ["timestamp"], utf8(F.col("value")), camera.read_plate)
    passes = p.select("timestamp", F.get("parts", camera.MONITOR).alias("monitor_id"),
                      F.floor(F.unix_seconds("timestamp") / 60).alias("minute"))
    cells = (passes.withWatermark("timestamp", lateness).groupBy("monitor_id")
             .applyInPandasWithState(_minute_cells(), _CELLS_OUT, _CELLS_STATE, "append",
                                     GroupStateTimeout.EventTimeTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    return cells.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
