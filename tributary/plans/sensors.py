"""Sensor reading jobs: statistics, samples, histograms, running aggregates,
alerts and event-time windows.

Readings are ``(reading_id, sensor_id, epoch_s, temperature)``. ``reading_id`` is
the arrival order; ``epoch_s`` is event time, and some readings arrive late. A
few sensors carry most readings, so per-sensor ordered work goes through the
two-level scans of :mod:`tributary.operators.sequence`, blocked by reading id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import estimate, histogram, sampling, sequence
from tributary.sources.tables import table

ID = ["reading_id"]
# Readings per block of the two-level scans (by reading id).
BLOCK = 1 << 20
SEED = 42
HIGH_LIMIT = 30.0


def readings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "sensor_readings").select("reading_id", "sensor_id", "epoch_s", "temperature")


def valued(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a temperature."""
    return readings(spark, root).where(F.col("temperature").isNotNull())


def _block(block: int) -> F.Column:
    return F.floor(F.col("reading_id") / block)


def stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population deviation, sample variance, min and max per sensor."""
    t = F.col("temperature")
    return readings(spark, root).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(t).alias("n"), F.avg(t).alias("mean"),
        F.stddev_pop(t).alias("pop_stddev"), F.var_samp(t).alias("sample_variance"),
        F.min(t).alias("min"), F.max(t).alias("max"))


def histogram_even(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return histogram.even(readings(spark, root), F.col("temperature"), n)


# Bucket edges of the fixed temperature histogram.
EDGES = [-30.0, 0.0, 15.0, 25.0, 35.0, 80.0]


def histogram_edges(spark: SparkSession, root: str, edges: list[float] = EDGES) -> DataFrame:
    return histogram.by_edges(readings(spark, root), F.col("temperature"), edges)


def approx_distinct(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct sensors per UTC hour of event time."""
    hour = F.timestamp_seconds(F.floor(F.col("epoch_s") / 3600) * 3600)
    return (readings(spark, root).groupBy(hour.alias("hour_start"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors")))


def approx_mean(spark: SparkSession, root: str, fraction: float = 0.1, confidence: float = 0.95,
                seed: int = SEED) -> DataFrame:
    return estimate.sample_mean(readings(spark, root), "sensor_id", "temperature", fraction, confidence, seed, ID)


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    return sampling.sample_fraction(readings(spark, root), fraction, seed, ID)


# Fractions of the stratified sample: the ten busiest sensors are thinned hardest.
HOT_SENSOR_FRACTIONS = {f"sensor_{i}": 0.02 for i in range(1, 11)}


def sample_by_key(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return sampling.sample_by_key(readings(spark, root), "sensor_id", HOT_SENSOR_FRACTIONS, 0.5, seed, ID)


def sample_exact(spark: SparkSession, root: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    return sampling.sample_exact(readings(spark, root), n, seed, ID)


def random_split(spark: SparkSession, root: str, weights: tuple[float, ...] = (7, 2, 1),
                 seed: int = SEED) -> DataFrame:
    return sampling.split_parts(readings(spark, root), list(weights), seed, ID).select("reading_id", "part")


def running_min(spark: SparkSession, root: str, block: int = BLOCK) -> DataFrame:
    """Running lowest temperature, with the epoch of the sensor's first reading."""
    d = valued(spark, root)
    r = sequence.running_many(d, ["sensor_id"], _block(block), ID, [
        (F.col("temperature"), "min", "min_temperature"),
        (F.struct("reading_id", "epoch_s"), "min", "first")])
    return r.select("reading_id", "sensor_id", F.col("first.epoch_s").alias("first_epoch_s"), "min_temperature")


def running_max_by(spark: SparkSession, root: str, block: int = BLOCK) -> DataFrame:
    """The reading holding the highest temperature so far; the earliest wins ties."""
    d = valued(spark, root)
    top = F.struct("temperature", (-F.col("reading_id")).alias("neg_id"), "reading_id", "epoch_s")
    r = sequence.running(d, ["sensor_id"], _block(block), ID, top, "max", "top")
    return r.select("reading_id", "sensor_id", F.col("top.reading_id").alias("max_reading_id"),
                    F.col("top.epoch_s").alias("max_epoch_s"), F.col("top.temperature").alias("max_temperature"))


def max_with_latest(spark: SparkSession, root: str, block: int = BLOCK) -> DataFrame:
    """Highest temperature so far paired with the latest arrival's own time."""
    d = valued(spark, root)
    r = sequence.running(d, ["sensor_id"], _block(block), ID, F.col("temperature"), "max", "max_temperature")
    return r.select("reading_id", "sensor_id", "max_temperature", "epoch_s")


def value_jump_alert(spark: SparkSession, root: str, jump: float = 10.0, block: int = BLOCK) -> DataFrame:
    """Readings that differ by ``jump`` or more from the sensor's previous reading."""
    d = valued(spark, root)
    p = sequence.previous(d, ["sensor_id"], _block(block), ID, ["temperature"])
    return (p.where(F.abs(F.col("temperature") - F.col("prev_temperature")) >= jump)
            .select("reading_id", "sensor_id", F.col("prev_temperature").alias("previous"),
                    F.col("temperature").alias("current")))


def count_window(spark: SparkSession, root: str, size: int = 10, slide: int = 2, block: int = BLOCK) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings.

    Each reading at position q feeds the outputs at positions q .. q + size - 1 that
    fall on the slide, so every output is an aggregate of at most ``size`` rows and
    no sensor needs one task of its own."""
    d = sequence.position(valued(spark, root), ["sensor_id"], _block(block), ID, "pos")
    targets = F.filter(F.sequence(F.col("pos"), F.col("pos") + (size - 1)), lambda n: n % slide == 0)
    fed = d.select("sensor_id", "reading_id", "pos", "temperature", F.explode(targets).alias("n"))
    out = fed.groupBy("sensor_id", "n").agg(
        F.max(F.when(F.col("pos") == F.col("n"), F.col("reading_id"))).alias("reading_id"),
        F.count(F.lit(1)).alias("window_rows"), F.avg("temperature").alias("mean_temperature"))
    return (out.where(F.col("reading_id").isNotNull())
            .select("sensor_id", "reading_id", F.col("window_rows").cast("int").alias("window_rows"),
                    "mean_temperature"))


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's most recently arrived temperature and its event time."""
    d = valued(spark, root)
    top = d.groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "epoch_s"), "reading_id").alias("t"))
    return top.select("sensor_id", F.col("t.temperature").alias("temperature"), F.col("t.epoch_s").alias("epoch_s"))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as a JSON document ``{id, temp, ts}`` of strings."""
    doc = F.to_json(F.struct(F.col("sensor_id").alias("id"), F.col("temperature").cast("string").alias("temp"),
                             F.col("epoch_s").cast("string").alias("ts")), {"ignoreNullFields": "false"})
    return readings(spark, root).select("reading_id", doc.alias("document"))


def split_high_low(spark: SparkSession, root: str, limit: float = HIGH_LIMIT) -> DataFrame:
    """Readings labelled ``high`` above ``limit`` and ``low`` otherwise; null temperatures drop."""
    return valued(spark, root).select(
        "reading_id", "sensor_id", "temperature",
        F.when(F.col("temperature") > limit, "high").otherwise("low").alias("branch"))


def _window(size: int) -> F.Column:
    return F.floor(F.col("epoch_s") / size) * size


def tumbling_window(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Count and sum per sensor and ``size``-second event-time window."""
    return (readings(spark, root).groupBy("sensor_id", _window(size).alias("start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum"))
            .select("sensor_id", F.timestamp_seconds("start").alias("window_start"), "readings", "temperature_sum"))


def window_process(spark: SparkSession, root: str, size: int = 15) -> DataFrame:
    """Per sensor and window: end in epoch ms, rows and distinct event times."""
    return (readings(spark, root).groupBy("sensor_id", _window(size).alias("start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("epoch_s").alias("distinct_times"))
            .select("sensor_id", ((F.col("start") + size) * 1000).alias("window_end_ms"), "readings",
                    "distinct_times"))


def sliding_window(spark: SparkSession, root: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Count and lowest temperature per sensor over windows [slide*k, slide*k + size)."""
    t = F.col("epoch_s")
    first = F.ceil((t - (size - 1)) / slide)
    last = F.floor(t / slide)
    d = readings(spark, root).select("sensor_id", "temperature", F.explode(F.sequence(first, last)).alias("k"))
    return (d.groupBy("sensor_id", (F.col("k") * slide).alias("start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"))
            .select("sensor_id", F.timestamp_seconds("start").alias("window_start"), "readings", "min_temperature"))


def session_window(spark: SparkSession, root: str, gap: int = 10, block_s: int = 86_400) -> DataFrame:
    """Sessions per sensor: a reading ``gap`` or more seconds after the previous one
    starts a new session."""
    d = readings(spark, root)
    blk = F.floor(F.col("epoch_s") / block_s)
    order = ["epoch_s", "reading_id"]
    p = sequence.previous(d, ["sensor_id"], blk, order, ["epoch_s"])
    starts = p.withColumn("_start", F.when(F.col("prev_epoch_s").isNull()
                                           | (F.col("epoch_s") - F.col("prev_epoch_s") >= gap), F.col("epoch_s")))
    s = sequence.running(starts, ["sensor_id"], blk, order, F.col("_start"), "max", "session")
    return (s.groupBy("sensor_id", "session")
            .agg(F.max("epoch_s").alias("last"), F.count(F.lit(1)).alias("readings"),
                 F.avg("temperature").alias("mean_temperature"))
            .select("sensor_id", F.timestamp_seconds("session").alias("session_start"),
                    F.timestamp_seconds(F.col("last") + gap).alias("session_end"), "readings", "mean_temperature"))


def late_data(spark: SparkSession, root: str, size: int = 15, lateness: int = 5, delay: int = 2,
              block: int = BLOCK) -> DataFrame:
    """Minimum-temperature windows that take late readings until window end plus
    ``lateness`` has passed the watermark, and a ``late`` row for each reading after.

    The watermark on arrival is the greatest event time of all earlier arrivals
    minus ``delay`` seconds."""
    d = readings(spark, root)
    seen = sequence.running(d, [], _block(block), ID, F.col("epoch_s"), "max", "seen", inclusive=False)
    start = _window(size)
    too_late = F.coalesce((start + size + lateness) <= (F.col("seen") - delay), F.lit(False))
    marked = seen.select("reading_id", "sensor_id", "temperature", start.alias("start"), too_late.alias("late"))
    windows = (marked.where(~F.col("late")).groupBy("sensor_id", "start")
               .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"))
               .select(F.lit("window").alias("kind"), "sensor_id", F.timestamp_seconds("start").alias("window_start"),
                       F.lit(None).cast("long").alias("reading_id"), "readings", "min_temperature"))
    late = marked.where(F.col("late")).select(
        F.lit("late").alias("kind"), "sensor_id", F.timestamp_seconds("start").alias("window_start"), "reading_id",
        F.lit(None).cast("long").alias("readings"), F.lit(None).cast("double").alias("min_temperature"))
    return windows.unionByName(late)


def periodic_flush(spark: SparkSession, root: str, period: int = 5) -> DataFrame:
    """Buffered values per sensor emitted every ``period`` seconds on one cadence
    shared by all sensors, starting at the first reading's time. Line form:
    ``sensor:v1,v2,...`` in arrival order."""
    d = valued(spark, root)
    # Exactly one row: the start of the cadence.
    t0 = F.broadcast(d.agg(F.min("epoch_s").alias("t0")))
    k = F.floor((F.col("epoch_s") - F.col("t0")) / period) + 1
    g = (d.crossJoin(t0).groupBy("sensor_id", (F.col("t0") + k * period).alias("flush"))
         .agg(F.array_sort(F.collect_list(F.struct("reading_id", "temperature"))).alias("vals")))
    values = F.transform("vals", lambda v: v["temperature"].cast("string"))
    return g.select(F.timestamp_seconds("flush").alias("flush_time"), "sensor_id", values.alias("values"),
                    F.concat("sensor_id", F.lit(":"), F.array_join(values, ",")).alias("line"))


_RISE_SCHEMA = "sensor_id string, armed_reading_id long, armed_at long, fire_at long"


def _rise_alerts(batches, hold: int):
    """Walk rows sorted by (sensor, run, time). Within a run of non-falling readings
    a rise arms a timer when none is armed; the timer fires ``hold`` seconds later
    unless the fall that ends the run (an ``end`` row) comes at or before then.
    State carries across batches."""
    cur = None
    armed = None
    out: list[tuple] = []
    for pdf in batches:
        for sensor, run, rid, t, rise, end in zip(pdf["sensor_id"], pdf["run_key"], pdf["reading_id"],
                                                  pdf["epoch_s"], pdf["rise"], pdf["end"]):
            if cur != (sensor, run):
                if cur is not None and armed is not None:
                    out.append((cur[0], armed[0], armed[1], armed[1] + hold))
                cur, armed = (sensor, run), None
            if armed is not None and armed[1] + hold < t:
                out.append((sensor, armed[0], armed[1], armed[1] + hold))
                armed = None
            if end:
                armed = None
            elif rise and armed is None:
                armed = (int(rid), int(t))
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "armed_reading_id", "armed_at", "fire_at"])
            out = []
    if cur is not None and armed is not None:
        out.append((cur[0], armed[0], armed[1], armed[1] + hold))
    if out:
        yield pd.DataFrame(out, columns=["sensor_id", "armed_reading_id", "armed_at", "fire_at"])


def sustained_rise_alert(spark: SparkSession, root: str, hold: int = 10, block_s: int = 86_400) -> DataFrame:
    """Alerts when a sensor's temperature keeps rising for ``hold`` seconds.

    In event-time order a rise (higher than the previous reading; the first reading
    rises from 0) arms a timer if none is armed, an equal value does nothing, and a
    fall cancels the timer. A timer fires ``hold`` seconds after it was armed unless
    a fall comes at or before that time; firing clears it. Falls cut each sensor
    into independent runs; each fall also closes the run before it, as an ``end``
    row, and only the timer chain inside a run is sequential."""
    d = valued(spark, root)
    blk = F.floor(F.col("epoch_s") / block_s)
    order = ["epoch_s", "reading_id"]
    p = sequence.previous(d, ["sensor_id"], blk, order, ["temperature"])
    prev = F.coalesce(F.col("prev_temperature"), F.lit(0.0))
    p = p.withColumn("rise", F.col("temperature") > prev).withColumn("fall", F.col("temperature") < prev)
    mark = F.when(F.col("fall"), F.struct("epoch_s", "reading_id"))
    runs = sequence.running(p, ["sensor_id"], blk, order, mark, "max", "run")
    runs = sequence.running(runs, ["sensor_id"], blk, order, mark, "max", "run_before", inclusive=False)
    cols = ["sensor_id", "reading_id", "epoch_s", "rise"]
    rows = runs.select(*cols, F.coalesce(F.col("run.reading_id"), F.lit(-1)).alias("run_key"),
                       F.lit(False).alias("end"))
    ends = runs.where("fall").select(*cols, F.coalesce(F.col("run_before.reading_id"), F.lit(-1)).alias("run_key"),
                                     F.lit(True).alias("end"))
    fired = (rows.unionByName(ends)
             .repartition("sensor_id", "run_key")
             .sortWithinPartitions("sensor_id", "run_key", "epoch_s", "reading_id", "end")
             .mapInPandas(lambda it: _rise_alerts(it, hold), _RISE_SCHEMA))
    return fired.select("sensor_id", "armed_reading_id", F.timestamp_seconds("armed_at").alias("armed_at"),
                        F.timestamp_seconds("fire_at").alias("fire_time"))


# Expected results in DuckDB SQL over the input tables.
STATS_SQL = """
SELECT sensor_id, count(*) AS "rows", count(temperature) AS n, avg(temperature) AS mean,
       stddev_pop(temperature) AS pop_stddev, var_samp(temperature) AS sample_variance,
       min(temperature) AS "min", max(temperature) AS "max"
FROM sensor_readings GROUP BY sensor_id
"""

HISTOGRAM_EVEN_SQL = """
WITH v AS (SELECT temperature AS t FROM sensor_readings WHERE temperature IS NOT NULL),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((t - lo) * 10 / (hi - lo)) AS BIGINT), 9) END AS bucket
      FROM v CROSS JOIN r),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
k AS (SELECT i AS bucket FROM r CROSS JOIN range(0, 10) AS g(i) WHERE lo IS NOT NULL AND (hi > lo OR i = 0))
SELECT CAST(k.bucket AS INTEGER) AS bucket,
       CASE WHEN hi = lo THEN lo ELSE lo + k.bucket * (hi - lo) / 10 END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + (k.bucket + 1) * (hi - lo) / 10 END AS upper,
       coalesce(c.n, 0) AS count
FROM k CROSS JOIN r LEFT JOIN c ON c.bucket = k.bucket
"""

HISTOGRAM_EDGES_SQL = """
WITH e AS (SELECT * FROM (VALUES (0, -30.0, 0.0), (1, 0.0, 15.0), (2, 15.0, 25.0), (3, 25.0, 35.0), (4, 35.0, 80.0))
           AS e(bucket, lower, upper)),
c AS (SELECT e.bucket, count(*) AS n FROM sensor_readings s JOIN e
        ON s.temperature >= e.lower AND (s.temperature < e.upper OR (e.bucket = 4 AND s.temperature <= e.upper))
      GROUP BY e.bucket)
SELECT CAST(e.bucket AS INTEGER) AS bucket, CAST(e.lower AS DOUBLE) AS lower, CAST(e.upper AS DOUBLE) AS upper,
       coalesce(c.n, 0) AS count
FROM e LEFT JOIN c USING (bucket)
"""

RUNNING_MIN_SQL = """
SELECT reading_id, sensor_id,
       first_value(epoch_s) OVER (PARTITION BY sensor_id ORDER BY reading_id) AS first_epoch_s,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
"""

RUNNING_MAX_BY_SQL = """
WITH r AS (
  SELECT reading_id, sensor_id,
         max({'t': temperature, 'neg': -reading_id, 'id': reading_id, 'e': epoch_s})
           OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS m
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT reading_id, sensor_id, m.id AS max_reading_id, m.e AS max_epoch_s, m.t AS max_temperature FROM r
"""

MAX_WITH_LATEST_SQL = """
SELECT reading_id, sensor_id,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS max_temperature,
       epoch_s
FROM sensor_readings WHERE temperature IS NOT NULL
"""

VALUE_JUMP_SQL = """
WITH p AS (
  SELECT reading_id, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id) AS previous,
         temperature AS current
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT * FROM p WHERE abs(current - previous) >= 10.0
"""

COUNT_WINDOW_SQL = """
WITH w AS (
  SELECT sensor_id, reading_id, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS n,
         count(*) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS 9 PRECEDING) AS window_rows,
         avg(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS 9 PRECEDING) AS mean_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT sensor_id, reading_id, CAST(window_rows AS INTEGER) AS window_rows, mean_temperature FROM w WHERE n % 2 = 0
"""

LATEST_SQL = """
SELECT sensor_id, arg_max(temperature, reading_id) AS temperature, arg_max(epoch_s, reading_id) AS epoch_s
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

SPLIT_SQL = """
SELECT reading_id, sensor_id, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS branch
FROM sensor_readings WHERE temperature IS NOT NULL
"""

TUMBLING_SQL = """
SELECT sensor_id, to_timestamp(floor(epoch_s / 10) * 10) AS window_start, count(*) AS readings,
       sum(temperature) AS temperature_sum
FROM sensor_readings GROUP BY 1, 2
"""

WINDOW_PROCESS_SQL = """
SELECT sensor_id, CAST((floor(epoch_s / 15) * 15 + 15) * 1000 AS BIGINT) AS window_end_ms, count(*) AS readings,
       count(DISTINCT epoch_s) AS distinct_times
FROM sensor_readings GROUP BY 1, 2
"""

SLIDING_SQL = """
WITH x AS (
  SELECT sensor_id, temperature, unnest(range(CAST(ceil((epoch_s - 9) / 3) AS BIGINT),
                                              CAST(floor(epoch_s / 3) AS BIGINT) + 1)) AS k
  FROM sensor_readings
)
SELECT sensor_id, to_timestamp(k * 3) AS window_start, count(*) AS readings, min(temperature) AS min_temperature
FROM x GROUP BY sensor_id, k
"""

SESSION_SQL = """
WITH p AS (
  SELECT *, lag(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s, reading_id) AS prev FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_s - prev >= 10 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY epoch_s, reading_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT sensor_id, to_timestamp(min(epoch_s)) AS session_start, to_timestamp(max(epoch_s) + 10) AS session_end,
       count(*) AS readings, avg(temperature) AS mean_temperature
FROM s GROUP BY sensor_id, sid
"""

LATE_DATA_SQL = """
WITH w AS (
  SELECT *, max(epoch_s) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         CAST(floor(epoch_s / 15) * 15 AS BIGINT) AS st
  FROM sensor_readings
), m AS (SELECT *, coalesce(st + 15 + 5 <= wm, false) AS late FROM w)
SELECT 'window' AS kind, sensor_id, to_timestamp(st) AS window_start, CAST(NULL AS BIGINT) AS reading_id,
       count(*) AS readings, min(temperature) AS min_temperature
FROM m WHERE NOT late GROUP BY sensor_id, st
UNION ALL
SELECT 'late', sensor_id, to_timestamp(st), reading_id, NULL, NULL FROM m WHERE late
"""

SEARCH_DOCUMENTS_SQL = """
SELECT reading_id,
       '{"id":' || to_json(sensor_id) || ',"temp":' || coalesce(to_json(CAST(temperature AS VARCHAR)), 'null')
       || ',"ts":' || to_json(CAST(epoch_s AS VARCHAR)) || '}' AS document
FROM sensor_readings
"""


def run_late_data(spark: SparkSession, root: str, windows_path: str, late_path: str) -> None:
    """Window results to one sink and the diverted late readings to a side sink."""
    out = late_data(spark, root).cache()
    try:
        out.where(F.col("kind") == "window").drop("reading_id").write.mode("overwrite").parquet(windows_path)
        out.where(F.col("kind") == "late").select("reading_id", "sensor_id", "window_start").write.mode(
            "overwrite").parquet(late_path)
    finally:
        out.unpersist()


def send_documents(docs: DataFrame, sender, batch_size: int = 500) -> None:
    """Send documents in bulk: each task hands lists of up to ``batch_size``
    documents to ``sender``. No document id is set, so re-sent readings are new documents."""
    def deliver(rows):
        batch = []
        for r in rows:
            batch.append(r["document"])
            if len(batch) == batch_size:
                sender(batch)
                batch = []
        if batch:
            sender(batch)
    docs.foreachPartition(deliver)


def latest_hash(latest: DataFrame, name: str = "sensor_temp") -> DataFrame:
    """Latest values as key-value hash entries ``(name, field, value)``."""
    return latest.select(F.lit(name).alias("name"), F.col("sensor_id").alias("field"),
                         F.col("temperature").cast("string").alias("value"))
