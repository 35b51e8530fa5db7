"""Car registry jobs: the current name of each car and reconciliation with cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions import camera
from tributary.sources.broker import camera_lines
from tributary.sources.tables import table


def latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per car: its latest registry row and how many distinct rows it has."""
    reg = table(spark, root, "car_registry").select("car_id", "name", "updated_at")
    # A present name ranks above a missing one at the same time.
    top = F.struct("updated_at", F.col("name").isNotNull().alias("named"), "name")
    return (reg.groupBy("car_id")
            .agg(F.max(top).alias("top"), F.count_distinct(F.struct("updated_at", "name")).alias("versions"))
            .select("car_id", F.col("top")["name"].alias("name"), F.col("top")["updated_at"].alias("updated_at"),
                    "versions"))


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Car ids only registered (``registry_only``) or only seen by cameras (``seen_only``)."""
    lines = camera_lines(spark, root).where(F.col("text").isNotNull())
    seen = (camera.parse_rows(lines, [], F.col("text"), camera.long_enough)
            .select(F.get("parts", camera.CAR).alias("car_id"))
            .where((F.col("car_id") != camera.UNREAD_PLATE) & (F.col("car_id") != ""))
            .select("car_id", F.lit(1).alias("seen"), F.lit(0).alias("registered")))
    reg = table(spark, root, "car_registry").select("car_id", F.lit(0).alias("seen"), F.lit(1).alias("registered"))
    sides = seen.unionByName(reg).groupBy("car_id").agg(F.max("seen").alias("s"), F.max("registered").alias("r"))
    return (sides.where(F.col("s") != F.col("r"))
            .select("car_id", F.when(F.col("r") == 1, "registry_only").otherwise("seen_only").alias("side")))


# Expected results in DuckDB SQL over the input tables.
LATEST_SQL = """
WITH d AS (SELECT DISTINCT car_id, name, updated_at FROM car_registry)
SELECT car_id, arg_max({'n': name}, (updated_at, name IS NOT NULL, name)).n AS name, max(updated_at) AS updated_at,
       count(*) AS versions
FROM d GROUP BY car_id
"""

RECONCILE_SQL = r"""
WITH parsed AS (
  SELECT list_transform(string_split(regexp_replace(decode(value), '^\s+|\s+$', '', 'g'), ','),
                        lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '''', '')) AS p
  FROM broker_log WHERE topic = 'monitor_flow' AND value IS NOT NULL
), seen AS (
  SELECT DISTINCT p[3] AS car_id FROM parsed WHERE len(p) >= 7 AND p[3] NOT IN ('00000000', '')
), reg AS (SELECT DISTINCT car_id FROM car_registry)
SELECT coalesce(s.car_id, r.car_id) AS car_id, CASE WHEN s.car_id IS NULL THEN 'registry_only' ELSE 'seen_only' END AS side
FROM seen s FULL JOIN reg r ON s.car_id = r.car_id
WHERE s.car_id IS NULL OR r.car_id IS NULL
"""
