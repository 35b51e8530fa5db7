"""Jobs over the raw broker log: decoding, seeking, resume offsets, snapshots and
daily reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.text import utf8
from tributary.session import scratch_path
from tributary.sources.broker import broker_log

EARLIEST, LATEST = "earliest", "latest"


def decode(spark: SparkSession, root: str, topics: list[str] | None = None,
           start: str = EARLIEST) -> DataFrame:
    """Every record with UTF-8 key and value text and its header count.

    ``start`` is ``earliest`` (every record) or ``latest`` (only records written
    after the read starts, so none of a finished log)."""
    log = broker_log(spark, root)
    if topics is not None:
        log = log.where(F.col("topic").isin(topics))
    if start == LATEST:
        log = log.where(F.lit(False))
    elif start != EARLIEST:
        raise ValueError(f"unknown start position {start!r}")
    return decoded(log)


def decoded(log: DataFrame) -> DataFrame:
    """Broker records, stored or streamed, with text keys and values."""
    return log.select(
        "topic", "partition", "offset", "timestamp",
        utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"),
        F.when(F.col("headers").isNull(), 0).otherwise(F.size("headers")).cast("int").alias("header_count"))


def seek(spark: SparkSession, root: str, topic: str = "monitor_flow", partition: int = 5,
         start: int | str = 100) -> DataFrame:
    """Records of one topic partition from an offset on (or ``earliest``/``latest``)."""
    log = broker_log(spark, root).where((F.col("topic") == topic) & (F.col("partition") == partition))
    if start == LATEST:
        log = log.where(F.lit(False))
    elif start != EARLIEST:
        log = log.where(F.col("offset") >= int(start))
    return log.select("offset", "timestamp", utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"))


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Next offset to read (greatest + 1) and record count per topic and partition."""
    return (broker_log(spark, root).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("records")))


def write_snapshot(log: DataFrame, path: str) -> None:
    """Typed columnar copy of the log, plus gzip text of the decoded values."""
    log.write.mode("overwrite").parquet(f"{path}/records")
    (log.select(F.coalesce(utf8(F.col("value")), F.lit("")).alias("value"))
     .write.mode("overwrite").option("compression", "gzip").text(f"{path}/values"))


def snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write a snapshot of the whole log and return the rows read back from it."""
    path = path or scratch_path(spark, "broker-snapshot")
    log = broker_log(spark, root)
    write_snapshot(log, path)
    return spark.read.schema(log.schema).parquet(f"{path}/records")


def daily_counts(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Records per topic whose time falls on ``day`` (UTC, default yesterday); 0 when none."""
    if day is None:
        day = (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()
    d = F.to_date(F.lit(day))
    log = broker_log(spark, root).select("topic", "timestamp")
    return (log.groupBy("topic")
            .agg(F.count(F.when(F.to_date("timestamp") == d, 1)).alias("records"))
            .select("topic", d.alias("day"), "records"))


def daily_counts_report(counts: DataFrame, serial_id: str) -> DataFrame:
    """One JSON report row: serial id, update time and two names per count.

    Counts are keyed ``<topic>`` and ``<topic>_count``."""
    entries = counts.select(F.explode(F.array(
        F.struct(F.col("topic").alias("k"), F.col("records").alias("v")),
        F.struct(F.concat("topic", F.lit("_count")).alias("k"), F.col("records").alias("v")))).alias("e"))
    return (entries.agg(F.map_from_entries(F.collect_list(F.struct(F.col("e.k"), F.col("e.v")))).alias("counts"))
            .select(F.to_json(F.struct(F.lit(serial_id).alias("id"),
                                       F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("updateTime"),
                                       "counts")).alias("report")))


def write_report(report: DataFrame, path: str) -> None:
    report.coalesce(1).write.mode("overwrite").text(path)


# Expected results in DuckDB SQL over the input tables.
RESUME_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS records FROM broker_log GROUP BY 1, 2
"""

SEEK_SQL = """
SELECT "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM broker_log
WHERE topic = 'monitor_flow' AND "partition" = 5 AND "offset" >= 100
"""

DECODE_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value,
       CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count
FROM broker_log
"""

DAILY_COUNTS_SQL = """
SELECT topic, CAST(current_date - 1 AS DATE) AS day,
       count(*) FILTER (WHERE CAST("timestamp" AS DATE) = current_date - 1) AS records
FROM broker_log GROUP BY topic
"""


def run_copy_with_progress(spark: SparkSession, root: str, out_path: str, progress_path: str) -> None:
    """Copy the log's records, then record the next offset per topic and partition.
    The progress table is written only after the records it covers."""
    log = broker_log(spark, root)
    log.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    (written.groupBy("topic", "partition")
     .agg((F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("records"))
     .write.mode("overwrite").parquet(progress_path))


def run_daily_counts_report(spark: SparkSession, root: str, path: str, serial_id: str, day: str | None = None) -> None:
    write_report(daily_counts_report(daily_counts(spark, root, day), serial_id), path)
