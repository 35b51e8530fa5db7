"""Road-traffic jobs over camera passes from the monitor_flow topic.

Each pass line names a monitor, a car, an event time and a speed. The jobs route
and archive raw lines, count passes, follow cars from monitor to monitor and
raise speed alerts. Arrival order is (record timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tributary.functions import camera
from tributary.functions.text import strip
from tributary.operators import sequence
from tributary.sinks import files
from tributary.sources.broker import camera_lines, camera_passes
from tributary.sources.tables import table

DAY_S = 86_400
ARRIVAL = ["timestamp", "partition", "offset"]
# Name given to a car without a known owner.
UNKNOWN_NAME = "not found name"


def _day(ts_col: str) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts_col)) / DAY_S)


def extract(spark: SparkSession, root: str) -> DataFrame:
    """Tab-separated pass events (monitor, car, event time, speed) from raw lines;
    unread plates are dropped and retried records kept."""
    p = camera_passes(spark, root)
    return p.select(
        "topic", "partition", "offset", "monitor_id", "car_id",
        F.col("event_text").alias("event_time"), F.col("speed_text").alias("speed"),
        F.concat_ws("\t", "monitor_id", "car_id", "event_text", "speed_text").alias("line"))


def speed_split(spark: SparkSession, root: str) -> DataFrame:
    """Branch ``main`` for passes faster than 100 km/h, ``side`` for every other record."""
    lines = camera_lines(spark, root).withColumn("line", F.coalesce(F.col("text"), F.lit("")))
    df = camera.parse_rows(lines, ["topic", "partition", "offset"], F.col("line"))
    speed = camera.speed_number(F.col("parts"))
    fast = (F.size("parts") >= camera.MIN_FIELDS) & F.coalesce(speed > 100, F.lit(False))
    return df.select("topic", "partition", "offset",
                     F.when(fast, "main").otherwise("side").alias("branch"),
                     F.when(F.size("parts") >= camera.MIN_FIELDS, speed.try_cast("int")).alias("speed"))


def speed_checked(spark: SparkSession, root: str) -> DataFrame:
    """Every monitor_flow record with ``reason`` null when kept, else why it is rejected."""
    lines = camera_lines(spark, root).withColumn("line", F.coalesce(F.col("text"), F.lit("")))
    df = camera.parse_rows(lines, ["topic", "partition", "offset", "line"], F.col("line"))
    speed = camera.speed_number(F.col("parts"))
    reason = (F.when(strip(F.col("line")) == "", "empty")
              .when(F.size("parts") < camera.MIN_FIELDS, "short")
              .when(speed.isNull(), "bad speed")
              .when(speed > 1000, "over 1000"))
    return df.select("topic", "partition", "offset", "line", speed.try_cast("int").alias("speed"), reason.alias("reason"))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Records with a plausible speed (an integer not above 1000), original line kept."""
    return speed_checked(spark, root).where(F.col("reason").isNull()).drop("reason")


def speed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return speed_checked(spark, root).where(F.col("reason").isNotNull())


def relay(spark: SparkSession, root: str) -> DataFrame:
    """Records to relay to a clean topic: tab form of the pass, metadata kept."""
    lines = camera_lines(spark, root).where(F.col("text").isNotNull())
    df = camera.parse_rows(lines, ["partition", "offset", "timestamp", "key", "headers"], F.col("text"),
                           camera.read_plate)
    p = F.col("parts")
    value = F.concat_ws("\t", F.get(p, camera.MONITOR), F.get(p, camera.CAR),
                        F.get(p, camera.EVENT_TIME), F.get(p, camera.SPEED))
    return df.select("partition", F.col("offset").alias("source_offset"), "timestamp", "key",
                     value.alias("value"), "headers")


def hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with the UTC hour of their record time as ``yyyy-MM-dd--HH``."""
    return (camera_lines(spark, root).where(F.col("text").isNotNull())
            .select(F.date_format("timestamp", "yyyy-MM-dd--HH").alias("bucket"), F.col("text").alias("line")))


def write_hourly_files(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    files.write_text_by(df, path, "bucket", "line", max_records_per_file=max_records_per_file)


def monitor_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, non-blank lines with their monitor (first field) as bucket."""
    line = strip(F.col("text"))
    df = camera_lines(spark, root).where(F.col("text").isNotNull()).select(line.alias("line")).where(F.col("line") != "")
    first = F.regexp_replace(strip(F.split(F.col("line"), ",")[0]), "'", "")
    return df.select(first.alias("bucket"), "line")


def write_monitor_buckets(df: DataFrame, path: str) -> None:
    files.write_text_by(df, path, "bucket", "line")


def monitor_columns(spark: SparkSession, root: str) -> DataFrame:
    """``id`` = monitor, ``value`` = the remaining fields joined by a comma and a space."""
    df = (camera_lines(spark, root).where(F.col("text").isNotNull())
          .where(strip(F.col("text")) != "")
          .select(camera.fields(F.col("text")).alias("parts")))
    return df.select(F.get("parts", 0).alias("id"),
                     F.array_join(F.slice("parts", 2, F.size("parts") - 1), ", ").alias("value"))


def write_monitor_parquet(df: DataFrame, path: str) -> None:
    files.write_parquet(df.hint("rebalance", F.col("id")), path, partition_by=["id"], compression="snappy")


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Passes counted per monitor (the final state of the running count)."""
    return camera_passes(spark, root).groupBy("monitor_id").agg(F.count(F.lit(1)).alias("passes"))


def minute_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative passes per monitor at the end of each minute with passes, as cells
    ``(monitor, count, yyyyMMddHHmm, value)``."""
    per_minute = (camera_passes(spark, root)
                  .groupBy("monitor_id", F.date_trunc("minute", "timestamp").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("monitor_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        F.col("monitor_id").alias("rowkey"), F.lit("count").alias("family"),
        F.date_format("minute", "yyyyMMddHHmm").alias("qualifier"),
        F.sum("n").over(w).cast("string").alias("value"))


def _timed_passes(spark: SparkSession, root: str) -> DataFrame:
    return camera_passes(spark, root, with_time=True).where(F.col("event_time").isNotNull())


def monitor_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often cars go from one monitor to the next, over consecutive passes."""
    p = _timed_passes(spark, root).select("car_id", "monitor_id", "event_time", *ARRIVAL)
    order = ["event_time", *ARRIVAL]
    withprev = sequence.previous(p, ["car_id"], _day("event_time"), order, ["monitor_id"])
    return (withprev.where(F.col("prev_monitor_id").isNotNull())
            .groupBy(F.col("prev_monitor_id").alias("from_monitor"), F.col("monitor_id").alias("to_monitor"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("car_id").alias("cars")))


def speed_percentiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile speed per monitor and event hour.

    ``accuracy`` 1000 bounds the rank error by 0.1% of a group's passes, well inside
    1%, with a sketch of about a thousand entries per group."""
    lines = camera_lines(spark, root).where(F.col("text").isNotNull())
    df = (camera.parse_rows(lines, [], F.col("text"), camera.long_enough).withColumnRenamed("parts", "p")
          .select(F.get("p", camera.MONITOR).alias("monitor_id"),
                  camera.event_time(F.col("p")).alias("t"), camera.speed_int(F.col("p")).alias("speed"))
          .where(F.col("t").isNotNull() & F.col("speed").between(0, 1000)))
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (df.groupBy("monitor_id", F.date_trunc("hour", "t").alias("hour"))
            .agg(F.count(F.lit(1)).alias("passes"), q.alias("q"))
            .select("monitor_id", "hour", "passes", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95")))


def top_speeds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k fastest passes; ties go to the earlier record."""
    order = [F.col("speed").desc(), F.col("timestamp"), F.col("partition"), F.col("offset")]
    top = (camera_passes(spark, root).where(F.col("speed").isNotNull())
           .select("timestamp", "partition", "offset", "monitor_id", "car_id", "speed")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "partition", "offset", "monitor_id", "car_id", "speed")


def trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the monitors it passed in event-time order, each followed by a tab."""
    p = _timed_passes(spark, root)
    steps = F.array_sort(F.collect_list(F.struct("event_time", *ARRIVAL, "monitor_id")))
    return (p.groupBy("car_id")
            .agg(steps.alias("steps"), F.count(F.lit(1)).alias("passes"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
            .select("car_id",
                    F.concat(F.array_join(F.transform("steps", lambda s: s["monitor_id"]), "\t"),
                             F.lit("\t")).alias("path"),
                    "passes", "first_seen", "last_seen"))


def speed_change_alert(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """Flags a pass whose speed differs by more than ``threshold`` from the car's
    previous pass in arrival order (a previous speed of 0 never alerts)."""
    p = (camera_passes(spark, root).where(F.col("speed").isNotNull())
         .select("topic", "partition", "offset", "timestamp", "car_id", "monitor_id", "speed"))
    withprev = sequence.previous(p, ["car_id"], _day("timestamp"), ARRIVAL, ["speed"])
    prev = F.col("prev_speed")
    alert = prev.isNotNull() & (prev != 0) & (F.abs(F.col("speed") - prev) > threshold)
    return withprev.select("topic", "partition", "offset", "car_id", "monitor_id", "speed",
                           prev.alias("previous_speed"), alert.alias("alert"))


def delayed_alert(spark: SparkSession, root: str, limit: int = 100, delay_s: int = 2) -> DataFrame:
    """Timer firings ``delay_s`` after each pass above ``limit`` km/h; equal car and
    time fire once."""
    p = _timed_passes(spark, root).where(camera.whole_number(F.col("speed_text")) > limit)
    return (p.select("car_id", (F.col("event_time") + F.make_dt_interval(secs=F.lit(delay_s))).alias("fire_time"))
            .distinct())


def buffer_flush(spark: SparkSession, root: str, delay_s: int = 180, block_s: int = 3600) -> DataFrame:
    """Each pass is buffered per monitor and sets a timer ``delay_s`` after its
    record time; any firing timer flushes the whole buffer. A pass at t is flushed
    at delay + the earliest record time of its monitor in [t - delay, t]."""
    p = camera_passes(spark, root).select("topic", "partition", "offset", "monitor_id", "timestamp")
    micros = F.unix_micros("timestamp")
    span = delay_s * 1_000_000
    flushed = sequence.min_in_recent(p, ["monitor_id"], micros, span, max(block_s, delay_s) * 1_000_000, "_first")
    return flushed.select("topic", "partition", "offset", "monitor_id",
                          F.timestamp_micros(F.col("_first") + span).alias("flush_time"))


def cloned_plates(spark: SparkSession, root: str, within_s: int = 60) -> DataFrame:
    """Pairs of sightings of one car at different monitors at most ``within_s`` seconds
    apart, the earlier first. Repeated records give one sighting.

    Time is cut into blocks as long as the span: a later sighting lies in the block of the
    earlier one or in the next, so a car's sightings meet only their neighbours in time."""
    seen = camera_passes(spark, root, with_time=True).where("event_time IS NOT NULL").select(
        "car_id", "monitor_id", F.unix_seconds("event_time").alias("at")).distinct()
    block = F.floor(F.col("at") / within_s)
    first = seen.select("car_id", F.col("monitor_id").alias("first_monitor"), F.col("at").alias("first_at"),
                        F.explode(F.array(block, block + 1)).alias("block"))
    second = seen.select("car_id", F.col("monitor_id").alias("second_monitor"), F.col("at").alias("second_at"), block.alias("block"))
    gap = F.col("second_at") - F.col("first_at")
    pairs = first.join(second, ["car_id", "block"]).where(
        gap.between(0, within_s) & (F.col("first_monitor") != F.col("second_monitor"))
        & ((gap > 0) | (F.col("first_monitor") < F.col("second_monitor"))))
    return pairs.select("car_id", "first_monitor", F.timestamp_seconds("first_at").alias("first_time"),
                        "second_monitor", F.timestamp_seconds("second_at").alias("second_time"))


def current_names(spark: SparkSession, root: str) -> DataFrame:
    """Name on each car's latest registry row (greatest time, then greatest name)."""
    reg = table(spark, root, "car_registry").select("car_id", "updated_at", "name")
    # A present name ranks above a missing one at the same time.
    top = F.struct("updated_at", F.col("name").isNotNull().alias("named"), "name")
    return reg.groupBy("car_id").agg(F.max(top)["name"].alias("name"))


def car_names(spark: SparkSession, root: str) -> DataFrame:
    """Each pass with its car owner's current name, or a default when unknown."""
    p = camera_passes(spark, root).select("topic", "partition", "offset", "car_id")
    return (p.join(current_names(spark, root), "car_id", "left")
            .select("topic", "partition", "offset", "car_id",
                    F.coalesce("name", F.lit(UNKNOWN_NAME)).alias("name")))


def dynamic_names(spark: SparkSession, root: str) -> DataFrame:
    """Each pass with the owner name known when it arrived: the latest registry
    update at or before the record time. Later updates never revise it."""
    p = camera_passes(spark, root).select(
        "topic", "partition", "offset", "car_id", F.col("timestamp").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<updated_at:timestamp,named:boolean,name:string>").alias("upd"))
    reg = table(spark, root, "car_registry").select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), "car_id", F.col("updated_at").alias("t"),
        F.lit(0).alias("kind"),
        F.struct("updated_at", F.col("name").isNotNull().alias("named"), "name").alias("upd"))
    both = p.unionByName(reg)
    order = ["t", "kind", "partition", "offset"]
    known = sequence.running(both, ["car_id"], _day("t"), order, F.col("upd"), "max", "known")
    return (known.where(F.col("kind") == 1)
            .select("topic", "partition", "offset", "car_id",
                    F.coalesce(F.col("known")["name"], F.lit(UNKNOWN_NAME)).alias("name")))


# Expected results in DuckDB SQL over the input tables.
CAMERA_LINES_SQL = r"""
WITH lines AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS text
  FROM broker_log WHERE topic = 'monitor_flow' AND value IS NOT NULL
), parsed AS (
  SELECT *, list_transform(string_split(regexp_replace(text, '^\s+|\s+$', '', 'g'), ','),
                           lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '''', '')) AS p
  FROM lines
), passes AS (
  SELECT topic, "partition", "offset", "timestamp", p[1] AS monitor_id, p[3] AS car_id, p[5] AS event_text,
         p[7] AS speed_text,
         CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS speed,
         TRY_STRPTIME(p[5], '%Y-%m-%d %H:%M:%S') AS event_time
  FROM parsed WHERE len(p) >= 7 AND p[3] <> '00000000'
)
"""

EXTRACT_SQL = CAMERA_LINES_SQL + r"""
SELECT topic, "partition", "offset", monitor_id, car_id, event_text AS event_time, speed_text AS speed,
       monitor_id || chr(9) || car_id || chr(9) || event_text || chr(9) || speed_text AS line
FROM passes
"""

CLONED_PLATES_SQL = CAMERA_LINES_SQL + """
, s AS (
  SELECT DISTINCT car_id, monitor_id, try_strptime(event_text, '%Y-%m-%d %H:%M:%S') AS at FROM passes
)
SELECT a.car_id, a.monitor_id AS first_monitor, a.at AS first_time, b.monitor_id AS second_monitor, b.at AS second_time
FROM s a JOIN s b ON a.car_id = b.car_id AND a.monitor_id <> b.monitor_id
 AND b.at BETWEEN a.at AND a.at + INTERVAL 60 SECOND AND (b.at > a.at OR a.monitor_id < b.monitor_id)
"""

RUNNING_COUNT_SQL = CAMERA_LINES_SQL + """
SELECT monitor_id, count(*) AS passes FROM passes GROUP BY monitor_id
"""

TOP_SPEEDS_SQL = CAMERA_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY speed DESC, "timestamp", "partition", "offset") AS INTEGER) AS rank,
       "partition", "offset", monitor_id, car_id, speed
FROM passes WHERE speed IS NOT NULL
ORDER BY speed DESC, "timestamp", "partition", "offset" LIMIT 10
"""

TRAJECTORY_SQL = CAMERA_LINES_SQL + """
SELECT car_id,
       string_agg(monitor_id || chr(9), '' ORDER BY event_time, "timestamp", "partition", "offset") AS path,
       count(*) AS passes, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM passes WHERE event_time IS NOT NULL GROUP BY car_id
"""

TRANSITIONS_SQL = CAMERA_LINES_SQL + """
, pairs AS (
  SELECT car_id, lag(monitor_id) OVER (PARTITION BY car_id ORDER BY event_time, "timestamp", "partition", "offset")
         AS from_monitor, monitor_id AS to_monitor
  FROM passes WHERE event_time IS NOT NULL
)
SELECT from_monitor, to_monitor, count(*) AS transitions, count(DISTINCT car_id) AS cars
FROM pairs WHERE from_monitor IS NOT NULL GROUP BY from_monitor, to_monitor
"""

SPEED_CHANGE_SQL = CAMERA_LINES_SQL + """
, prev AS (
  SELECT topic, "partition", "offset", car_id, monitor_id, speed,
         lag(speed) OVER (PARTITION BY car_id ORDER BY "timestamp", "partition", "offset") AS previous_speed
  FROM passes WHERE speed IS NOT NULL
)
SELECT *, coalesce(previous_speed IS NOT NULL AND previous_speed <> 0 AND abs(speed - previous_speed) > 30, false)
       AS alert
FROM prev
"""

DELAYED_ALERT_SQL = CAMERA_LINES_SQL + """
SELECT DISTINCT car_id, event_time + INTERVAL 2 SECOND AS fire_time
FROM passes WHERE event_time IS NOT NULL AND speed > 100
"""

BUFFER_FLUSH_SQL = CAMERA_LINES_SQL + """
SELECT topic, "partition", "offset", monitor_id,
       min("timestamp") OVER (PARTITION BY monitor_id ORDER BY "timestamp"
                              RANGE BETWEEN INTERVAL 180 SECOND PRECEDING AND CURRENT ROW) + INTERVAL 180 SECOND
       AS flush_time
FROM passes
"""

MINUTE_CELLS_SQL = CAMERA_LINES_SQL + """
, m AS (SELECT monitor_id, date_trunc('minute', "timestamp") AS minute, count(*) AS n FROM passes GROUP BY 1, 2)
SELECT monitor_id AS rowkey, 'count' AS family, strftime(minute, '%Y%m%d%H%M') AS qualifier,
       CAST(sum(n) OVER (PARTITION BY monitor_id ORDER BY minute) AS VARCHAR) AS value
FROM m
"""

CAR_NAMES_SQL = CAMERA_LINES_SQL + """
, cur AS (SELECT car_id, arg_max({'n': name}, (updated_at, name IS NOT NULL, name)).n AS name
             FROM car_registry GROUP BY car_id)
SELECT topic, "partition", "offset", p.car_id, coalesce(cur.name, 'not found name') AS name
FROM passes p LEFT JOIN cur USING (car_id)
"""

DYNAMIC_NAMES_SQL = CAMERA_LINES_SQL + """
, reg AS (SELECT car_id, updated_at, max(name) AS name FROM car_registry GROUP BY car_id, updated_at)
SELECT p.topic, p."partition", p."offset", p.car_id, coalesce(r.name, 'not found name') AS name
FROM passes p ASOF LEFT JOIN reg r ON p.car_id = r.car_id AND p."timestamp" >= r.updated_at
"""

SPEED_SPLIT_SQL = r"""
WITH parsed AS (
  SELECT topic, "partition", "offset",
         list_transform(string_split(regexp_replace(coalesce(decode(value), ''), '^\s+|\s+$', '', 'g'), ','),
                        lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '''', '')) AS p
  FROM broker_log WHERE topic = 'monitor_flow'
), s AS (
  SELECT topic, "partition", "offset", len(p) >= 7 AS long_enough,
         CASE WHEN len(p) >= 7 AND regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS speed
  FROM parsed
)
SELECT topic, "partition", "offset", CASE WHEN coalesce(speed > 100, false) THEN 'main' ELSE 'side' END AS branch,
       speed
FROM s
"""

SPEED_OUTLIERS_SQL = r"""
WITH parsed AS (
  SELECT topic, "partition", "offset", coalesce(decode(value), '') AS line,
         list_transform(string_split(regexp_replace(coalesce(decode(value), ''), '^\s+|\s+$', '', 'g'), ','),
                        lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '''', '')) AS p
  FROM broker_log WHERE topic = 'monitor_flow'
), s AS (
  SELECT *, CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS speed FROM parsed
)
SELECT topic, "partition", "offset", line, speed FROM s
WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' AND len(p) >= 7 AND speed IS NOT NULL AND speed <= 1000
"""

MONITOR_BUCKETS_SQL = r"""
WITH l AS (
  SELECT regexp_replace(decode(value), '^\s+|\s+$', '', 'g') AS line
  FROM broker_log WHERE topic = 'monitor_flow' AND value IS NOT NULL
)
SELECT replace(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g'), '''', '') AS bucket, line
FROM l WHERE line <> ''
"""

HOURLY_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d--%H') AS bucket, decode(value) AS line
FROM broker_log WHERE topic = 'monitor_flow' AND value IS NOT NULL
"""


def write_branches(split: DataFrame, path: str) -> None:
    """Deliver each branch to its own sink folder (``branch=main``, ``branch=side``)."""
    files.write_parquet(split, path, partition_by=["branch"])


def run_speed_outliers(spark: SparkSession, root: str, kept_path: str, quarantine_path: str) -> None:
    """Write plausible records and, separately, rejected records with their reason."""
    checked = speed_checked(spark, root).cache()
    try:
        files.write_parquet(checked.where(F.col("reason").isNull()).drop("reason"), kept_path)
        files.write_parquet(checked.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        checked.unpersist()


def publish_relay(spark: SparkSession, root: str, topic_path: str, topic: str = "monitor_flow_clean") -> None:
    """Relay records to a clean topic with their key, partition, time and headers."""
    from tributary.sinks.broker import publish_archive
    r = relay(spark, root)
    rec = r.select(F.lit(topic).alias("topic"), "partition", "timestamp", "key",
                   F.col("value").cast("binary").alias("value"), "headers", "source_offset")
    publish_archive(rec, topic_path)


def write_minute_cells(cells: DataFrame, path: str) -> None:
    """Upsert cells into a cell table partitioned by row key: a rerun replaces the
    rows it covers and leaves other row keys alone."""
    (cells.withColumn("version", F.lit(0).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("rowkey").parquet(path))


def running_speed_sum(spark: SparkSession, root: str) -> DataFrame:
    """For each pass with a speed, the sum of speeds of its monitor's passes so far in
    arrival order (a running sum per key)."""
    p = camera_passes(spark, root).where(F.col("speed").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "monitor_id", "speed")
    r = sequence.running(p, ["monitor_id"], _day("timestamp"), ARRIVAL, F.col("speed").cast("long"), "sum",
                         "speed_sum")
    return r.select("topic", "partition", "offset", "monitor_id", "speed", "speed_sum")


RUNNING_SPEED_SUM_SQL = CAMERA_LINES_SQL + """
SELECT topic, "partition", "offset", monitor_id, speed,
       sum(speed) OVER (PARTITION BY monitor_id ORDER BY "timestamp", "partition", "offset"
                        ROWS UNBOUNDED PRECEDING) AS speed_sum
FROM passes WHERE speed IS NOT NULL
"""
