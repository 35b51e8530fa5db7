"""Publishing records to a topic: a live broker when the connector is present, or
the archived log form (a Parquet folder of broker records) otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_archive(records: DataFrame, path: str) -> None:
    """Append records to an archived topic folder (one commit per write)."""
    records.write.mode("append").partitionBy("topic").parquet(path)


def publish_kafka(records: DataFrame, servers: str) -> None:
    """Send records to a live broker; needs the Spark Kafka connector."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", servers).save())
