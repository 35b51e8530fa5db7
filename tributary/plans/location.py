"""Location track jobs: parse track documents, add the province of each city,
load incrementally and select score ranges.

A track is a JSON text ``member`` scored by epoch milliseconds. The city
dimension maps cities to provinces; a city listed under two provinces yields two
enriched rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.json_docs import is_object
from tributary.operators.once import compute_once
from tributary.sources.tables import table

TRACK_SCHEMA = "id string, customerId string, country string, cityName string, district string"
TRACK_COLUMNS = ["uuid", "msr_id", "country", "province", "city", "district", "time"]


def tracks(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "location_tracks").select("member", "score")


def cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (province, city) pairs with both present."""
    d = table(spark, root, "city_dim").select("province", "city")
    return d.where(F.col("province").isNotNull() & F.col("city").isNotNull()).distinct()


def enrich(t: DataFrame, dim: DataFrame) -> DataFrame:
    """Parsed tracks left-joined to the dimension on exact city text."""
    p = compute_once(t, ["member", F.from_json("member", TRACK_SCHEMA).alias("j"), "score"],
                     lambda r: is_object(r["member"]))
    rows = p.select(F.col("j.id").alias("uuid"), F.col("j.customerId").alias("msr_id"),
                    F.col("j.country").alias("country"), F.col("j.cityName").alias("city"),
                    F.col("j.district").alias("district"),
                    F.substring(F.col("score").cast("string"), 1, 10).cast("long").alias("time"))
    return rows.join(dim, "city", "left").select(*TRACK_COLUMNS)


def location_enrich(spark: SparkSession, root: str) -> DataFrame:
    return enrich(tracks(spark, root), cities(spark, root))


def unparsable(spark: SparkSession, root: str) -> DataFrame:
    """Members that are not JSON objects, for the quarantine table."""
    return tracks(spark, root).where(~is_object(F.col("member")))


def score_range(spark: SparkSession, root: str, min_ms: int = 1772668800000,
                max_ms: int = 1772928000000) -> DataFrame:
    """Members with ``min_ms <= score <= max_ms`` (default 2026-03-05 to 2026-03-08 UTC)."""
    return tracks(spark, root).where(F.col("score").between(min_ms, max_ms))


def incremental_rows(spark: SparkSession, root: str, as_of_ms: int = 1773619200000) -> DataFrame:
    """Load the tracks scored up to ``as_of_ms`` (default 2026-03-16 UTC) into warehouse
    tables of their own and return the rows that were added."""
    name = f"track_load_{uuid.uuid4().hex[:12]}"
    run_incremental_load(spark, root, name, f"{name}_bookmarks", as_of_ms)
    return spark.table(name).where(F.col("load_as_of") == as_of_ms).select(*TRACK_COLUMNS)


def run_incremental_load(spark: SparkSession, root: str, warehouse: str, bookmarks: str, as_of_ms: int) -> int:
    """Load members scored since the highest bookmark up to ``as_of_ms`` into the catalog
    table ``warehouse`` by column position, then record ``(as_of_ms, selected members)`` in
    the table ``bookmarks``. Returns the number of selected members, 0 for a load that is
    already recorded.

    Each load is a partition of the warehouse table. So a load that stopped before its
    bookmark replaces what it had written when it runs again."""
    columns = ", ".join(f"{c} {'BIGINT' if c == 'time' else 'STRING'}" for c in TRACK_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse} ({columns}, load_as_of BIGINT) USING parquet PARTITIONED BY (load_as_of)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {bookmarks} (as_of_ms BIGINT, selected BIGINT) USING parquet")
    marks = spark.table(bookmarks)
    if not marks.where(F.col("as_of_ms") == as_of_ms).isEmpty():
        return 0
    since = marks.where(F.col("as_of_ms") < as_of_ms).agg(F.coalesce(F.max("as_of_ms"), F.lit(0))).first()[0]
    selected = tracks(spark, root).where(F.col("score").between(since, as_of_ms))
    enrich(selected, cities(spark, root)).createOrReplaceTempView("new_tracks_")
    spark.sql(f"INSERT OVERWRITE {warehouse} PARTITION (load_as_of = {int(as_of_ms)}) SELECT * FROM new_tracks_")
    spark.catalog.dropTempView("new_tracks_")
    count = selected.count()
    spark.createDataFrame([(as_of_ms, count)], "as_of_ms long, selected long").coalesce(1).write.insertInto(bookmarks)
    return count


# Expected results in DuckDB SQL over the input tables.
ENRICH_SQL = """
WITH t AS (
  SELECT json_extract_string(member, '$.id') AS uuid, json_extract_string(member, '$.customerId') AS msr_id,
         json_extract_string(member, '$.country') AS country, json_extract_string(member, '$.cityName') AS city,
         json_extract_string(member, '$.district') AS district, CAST(substr(CAST(score AS VARCHAR), 1, 10) AS BIGINT) AS time
  FROM location_tracks WHERE json_valid(member) AND json_type(member) = 'OBJECT'
), d AS (SELECT DISTINCT province, city FROM city_dim WHERE province IS NOT NULL AND city IS NOT NULL)
SELECT uuid, msr_id, country, d.province, t.city, district, time FROM t LEFT JOIN d ON t.city = d.city
"""

SCORE_RANGE_SQL = """
SELECT member, score FROM location_tracks WHERE score BETWEEN 1772668800000 AND 1772928000000
"""


def run_location_enrich(spark: SparkSession, root: str, out_path: str, quarantine_path: str) -> None:
    """Enriched tracks to ``out_path`` and unparsable members to a quarantine table."""
    location_enrich(spark, root).write.mode("overwrite").parquet(out_path)
    unparsable(spark, root).write.mode("overwrite").parquet(quarantine_path)
