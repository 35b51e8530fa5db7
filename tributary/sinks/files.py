"""File sinks used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_text_by(df: DataFrame, path: str, bucket: str, line: str, compression: str | None = None,
                  max_records_per_file: int = 1_000_000) -> None:
    """Text files holding ``line``, one folder ``bucket=<value>`` per bucket.

    Files roll at ``max_records_per_file`` lines. Rows of one bucket go to one task, or to
    several if they are many. The write commits as a whole, so a
    failed or repeated run leaves no partial files behind in ``path``.
    """
    writer = (df.select(F.col(bucket), F.col(line).alias("value"))
              .hint("rebalance", F.col(bucket))
              .write.mode("overwrite").partitionBy(bucket)
              .option("maxRecordsPerFile", max_records_per_file))
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_text(df: DataFrame, path: str, line: str, compression: str | None = "gzip",
               single_file: bool = False) -> None:
    """Lines as text files, gzip-compressed by default."""
    out = df.select(F.col(line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "snappy") -> None:
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
