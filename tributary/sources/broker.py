"""The archived message-broker log: one row per record with its metadata.

Columns: topic, partition, offset, timestamp, key (bytes), value (bytes) and
headers. (topic, partition, offset) identifies a record. Readers filter the topic
first so that Parquet skips other topics' row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions import camera
from tributary.functions.text import utf8
from tributary.sources.tables import table

CAMERA_TOPIC = "monitor_flow"
USER_TOPIC = "user_profile"
AD_TOPIC = "ad_event"


def broker_log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "broker_log")


def topic_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return broker_log(spark, root).where(F.col("topic") == topic)


def camera_lines(spark: SparkSession, root: str) -> DataFrame:
    """monitor_flow records with the value decoded as text (null stays null)."""
    return (topic_records(spark, root, CAMERA_TOPIC)
            .withColumn("text", utf8(F.col("value"))))


def camera_passes(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    """Usable passes: seven or more fields and a read plate.

    Columns: topic, partition, offset, timestamp, monitor_id, car_id, event_text,
    speed_text, speed (int or null), and event_time when ``with_time``.
    """
    lines = topic_records(spark, root, CAMERA_TOPIC).where(F.col("value").isNotNull())
    df = camera.parse_rows(lines, ["topic", "partition", "offset", "timestamp"], utf8(F.col("value")),
                           camera.read_plate)
    p = F.col("parts")
    cols = [
        "topic", "partition", "offset", "timestamp",
        F.get(p, camera.MONITOR).alias("monitor_id"),
        F.get(p, camera.CAR).alias("car_id"),
        F.get(p, camera.EVENT_TIME).alias("event_text"),
        F.get(p, camera.SPEED).alias("speed_text"),
        camera.speed_int(p).alias("speed"),
    ]
    if with_time:
        cols.append(camera.event_time(p).alias("event_time"))
    return df.select(*cols)


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """user_profile records whose value is a JSON object, with the text as ``doc``."""
    return json_objects(topic_records(spark, root, USER_TOPIC))


def ad_documents(spark: SparkSession, root: str) -> DataFrame:
    """ad_event records whose value is a JSON object, with the text as ``doc``."""
    return json_objects(topic_records(spark, root, AD_TOPIC))


def json_objects(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object, the decoded text as ``doc``."""
    from tributary.functions.json_docs import is_object
    from tributary.operators.once import compute_once
    doc = utf8(F.col("value"))
    return compute_once(records, ["topic", "partition", "offset", "timestamp", "key", doc.alias("doc")],
                        lambda r: is_object(r["doc"]))
