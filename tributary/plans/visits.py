"""Visits per city, reported from a warehouse table that is partitioned by day.

Loading and reporting are apart: tracks are parsed once when they are stored, and a report
opens only the partitions of the days that it covers.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.json_docs import is_object
from tributary.operators.once import compute_once
from tributary.plans.location import TRACK_SCHEMA, cities, tracks
from tributary.session import scratch_path


def store_visits(spark: SparkSession, root: str, name: str) -> None:
    """Store each location track as a visit in the catalog table ``name``, partitioned by
    its UTC day. The table is created, or replaced as a whole."""
    parsed = compute_once(tracks(spark, root), ["member", F.from_json("member", TRACK_SCHEMA).alias("j"), "score"],
                          lambda r: is_object(r["member"]))
    visits = parsed.select(F.col("j.cityName").alias("city"), F.col("j.customerId").alias("customer_id"),
                           F.to_date(F.timestamp_millis("score")).alias("day"))
    (visits.write.mode("overwrite").partitionBy("day").option("path", scratch_path(spark, name))
     .format("parquet").saveAsTable(name))


def visits_in(stored: DataFrame, dim: DataFrame, first: str, last: str) -> DataFrame:
    """Visits and distinct visitors per day, province and city from ``first`` to ``last``.
    A city that two provinces claim counts under both."""
    days = stored.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    counts = days.groupBy("day", "city").agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("customer_id").alias("visitors"))
    return counts.join(dim, "city", "left").select("day", "province", "city", "visits", "visitors")


def visits_by_day(spark: SparkSession, root: str, first: str = "2026-03-02", last: str = "2026-03-08") -> DataFrame:
    """Store the visits of a data folder in a table of its own, then report on it."""
    name = f"location_visits_{zlib.crc32(root.encode()):08x}"
    store_visits(spark, root, name)
    return visits_in(spark.table(name), cities(spark, root), first, last)


# Expected result in DuckDB SQL over the input tables.
VISITS_SQL = """
WITH v AS (
  SELECT CAST(make_timestamp(score * 1000) AS DATE) AS day, json_extract_string(member, '$.cityName') AS city,
         json_extract_string(member, '$.customerId') AS customer
  FROM location_tracks WHERE json_valid(member) AND json_type(member) = 'OBJECT'
), c AS (
  SELECT day, city, count(*) AS visits, count(DISTINCT customer) AS visitors FROM v
  WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-08' GROUP BY day, city
), d AS (SELECT DISTINCT province, city FROM city_dim WHERE province IS NOT NULL AND city IS NOT NULL)
SELECT day, province, c.city, visits, visitors FROM c LEFT JOIN d ON c.city = d.city
"""
