"""Streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.session import prepare

BROKER_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
                 "headers array<struct<key:string,value:binary>>")
REGISTRY_SCHEMA = "car_id string, name string, updated_at timestamp"
READINGS_SCHEMA = "reading_id bigint, sensor_id string, epoch_s bigint, temperature double"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table_path(root: str, name: str) -> str:
    """The path of an input table for the stream readers. They take a table that is a
    single file only by a pattern, and this one matches nothing else."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Lines (column ``value``) of text files as they appear under ``path``."""
    prepare(spark)
    return spark.readStream.option("latestFirst", "false").text(path)


def parquet_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first."""
    prepare(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def broker_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Records of an archived broker log landing under ``path``, for some topics."""
    df = parquet_stream(spark, path, BROKER_SCHEMA, files_per_trigger)
    return df.where(F.col("topic").isin(topics)) if topics else df


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Committed records of live topics, in the same columns as the archived log; those of
    aborted or open transactions are left out.

    Needs the Spark Kafka connector on the classpath."""
    prepare(spark)
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("kafka.isolation.level", "read_committed")
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
            .option("includeHeaders", "true").load()
            .select("topic", "partition", "offset", "timestamp", "key", "value", "headers"))
