"""Python hooks over table rows, for logic that built-in expressions cannot hold:
scalar functions with set-up and tear-down, table functions, accumulators with a
partial and a final step, whole-partition functions and external commands."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tributary.sources.tables import table


@pandas_udf(DoubleType())
def _fahrenheit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    # Set-up runs once per task before the first batch, tear-down after the last.
    factor = 9.0 / 5.0
    try:
        for s in batches:
            yield s * factor + 32.0
    finally:
        factor = None


def udf_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures in Fahrenheit through an iterator pandas function."""
    r = table(spark, root, "sensor_readings").select("reading_id", "temperature")
    return r.select("reading_id", _fahrenheit("temperature").alias("fahrenheit"))


@udtf(returnType=StructType([StructField("word", StringType()), StructField("n", IntegerType())]))
class _Words:
    def eval(self, text: str | None):
        for w in (text or "").split(" "):
            if w:
                yield w, 1


def udf_table(spark: SparkSession, root: str) -> DataFrame:
    """Words of each conversation turn through a table function in a lateral join."""
    c = table(spark, root, "conversations").select("conv_id", "turn", "text")
    return c.lateralJoin(_Words(F.col("text").outer())).select("conv_id", "turn", "word", "n")


def _joined(a: tuple[int, float, float], b: tuple[int, float, float]) -> tuple[int, float, float]:
    """Count, mean and summed squared deviations of two groups together."""
    n, gap = a[0] + b[0], b[1] - a[1]
    return n, a[1] + gap * b[0] / n, a[2] + b[2] + gap * gap * a[0] * b[0] / n


def udf_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor (count, mean, squared deviations) accumulated within each partition, then
    merged per sensor into the mean and population variance. Deviations are taken from the
    means, so a small spread around a large mean isn't lost."""
    r = table(spark, root, "sensor_readings").select("sensor_id", "temperature").where(
        F.col("temperature").isNotNull())

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, tuple[int, float, float]] = {}
        for pdf in batches:
            for k, t in pdf.groupby("sensor_id")["temperature"]:
                one = (len(t), t.mean(), ((t - t.mean()) ** 2).sum())
                acc[k] = _joined(acc[k], one) if k in acc else one
        yield pd.DataFrame([(k, *v) for k, v in acc.items()], columns=["sensor_id", "n", "mean", "deviations"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, deviations = reduce(_joined, zip(pdf["n"], pdf["mean"], pdf["deviations"]))
        return pd.DataFrame([(pdf["sensor_id"].iloc[0], int(n), mean, deviations / n)],
                            columns=["sensor_id", "n", "mean", "variance"])
    parts = r.mapInPandas(partial, "sensor_id string, n long, mean double, deviations double")
    return parts.groupBy("sensor_id").applyInPandas(merge, "sensor_id string, n long, mean double, variance double")


def udf_partition(spark: SparkSession, root: str) -> DataFrame:
    """Order totals with a per-partition running position, through a whole-partition function."""
    o = table(spark, root, "orders").select("o_orderkey", "o_totalprice")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for pdf in batches:
            pdf = pdf.assign(position=range(seen, seen + len(pdf)))
            seen += len(pdf)
            yield pdf
    return o.mapInPandas(run, "o_orderkey long, o_totalprice double, position long")


def udf_pipe(spark: SparkSession, root: str, command: str = "tr a-z A-Z") -> DataFrame:
    """Part names streamed through an external command, one partition at a time."""
    p = table(spark, root, "part").select(F.coalesce("p_name", F.lit("")).alias("name"))
    piped = p.rdd.map(lambda r: r[0].replace("\n", " ")).pipe(command)
    return piped.map(lambda line: (line,)).toDF("line string")


UDF_SCALAR_SQL = "SELECT reading_id, temperature * 9.0 / 5.0 + 32.0 AS fahrenheit FROM sensor_readings"

UDF_AGGREGATE_SQL = """
SELECT sensor_id, count(temperature) AS n, avg(temperature) AS mean, var_pop(temperature) AS variance
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

UDF_PIPE_SQL = "SELECT upper(coalesce(replace(p_name, chr(10), ' '), '')) AS line FROM part"
