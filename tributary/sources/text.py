"""Line-oriented text sources: plain lines, delimited records and edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tributary.functions.text import strip
from tributary.session import prepare


def lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    prepare(spark)
    return spark.read.text(path)


def delimited(df: DataFrame, schema: str, sep: str = ",", column: str = "value") -> DataFrame:
    """Typed rows by position from delimited lines: fields are trimmed, and a field
    that does not convert to its column's type is null. ``sep`` is a regular
    expression (``","``, ``"\\t"``, ``"\\s+"``); quoting is not interpreted."""
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not isinstance(st, StructType):
        raise ValueError("schema must name columns")
    parts = F.split(strip(F.col(column)), sep)
    return df.select(*[strip(F.get(parts, i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(st.fields)])


def edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Edges from ``src dst`` lines; ``#`` lines are comments and every edge weighs 1."""
    t = lines(spark, path).select(strip(F.col("value")).alias("line"))
    t = t.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), r"\s+")
    return t.select(F.get(parts, 0).try_cast("long").alias("src"), F.get(parts, 1).try_cast("long").alias("dst"),
                    F.lit(1).alias("weight")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def jdbc_query(spark: SparkSession, url: str, query: str) -> DataFrame:
    """Rows of a SQL query run by a database, such as the last load bookmark."""
    prepare(spark)
    return spark.read.format("jdbc").option("url", url).option("query", query).load()
