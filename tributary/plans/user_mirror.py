"""The user topic mirrored into a wide-column table.

Each user document puts cells into the row of its key, and a record without a value
deletes the row. Changes are applied to the stored table in the order of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions import json_docs as J
from tributary.functions.text import utf8
from tributary.operators import wide
from tributary.operators.once import compute_once
from tributary.sinks.stored import StoredTable
from tributary.session import scratch_path
from tributary.sources.broker import USER_TOPIC, topic_records

FAMILY = "cf"
FIELDS = ["name", "birthday", "channel"]


def user_changes(records: DataFrame) -> DataFrame:
    """Puts and row deletes of broker records, as :func:`wide.apply_changes` takes them."""
    r = compute_once(records.where(F.col("key").isNotNull()), [
        utf8(F.col("key")).alias("rowkey"), F.struct("timestamp", "partition", "offset").alias("place"),
        F.unix_millis("timestamp").alias("version"), F.col("value").isNull().alias("deleted"),
        J.object_map(utf8(F.col("value"))).alias("doc")])
    doc = F.col("doc")
    # A string is put as it is and null as the empty string; other kinds leave the cell alone.
    cells = F.filter(F.array(*[
        F.struct(F.lit(FAMILY).alias("family"), F.lit(f).alias("qualifier"),
                 F.when(F.map_contains_key(doc, F.lit(f)) & doc[f].isNull(), "")
                 .when(doc[f].startswith("S"), J.plain(doc[f])).alias("value")) for f in FIELDS]),
        lambda c: c["value"].isNotNull())
    return r.select("rowkey", "place", "version", "deleted", F.inline_outer(cells)).where("deleted OR qualifier IS NOT NULL")


def apply_user_log(table: StoredTable, records: DataFrame) -> None:
    table.change(lambda cells: wide.apply_changes(cells, user_changes(records)))


def user_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole user topic to a new stored table and return its cells."""
    records = topic_records(spark, root, USER_TOPIC)
    table = StoredTable(spark, scratch_path(spark, "user-cells"), wide.CELLS)
    apply_user_log(table, records)
    return table.rows()


# Expected result in DuckDB SQL over the input tables.
USER_MIRROR_SQL = """
WITH r AS (
  SELECT decode(key) AS rowkey, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS n,
         epoch_us("timestamp") // 1000 AS version, value IS NULL AS deleted,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS doc
  FROM broker_log WHERE topic = 'user_profile' AND key IS NOT NULL
), d AS (SELECT rowkey, max(n) AS n FROM r WHERE deleted GROUP BY rowkey),
f AS (SELECT unnest(['name', 'birthday', 'channel']) AS qualifier),
c AS (
  SELECT r.rowkey, f.qualifier, r.n, r.version, json_type(doc, '$.' || f.qualifier) AS kind,
         json_extract_string(doc, '$.' || f.qualifier) AS text
  FROM r CROSS JOIN f LEFT JOIN d ON r.rowkey = d.rowkey WHERE doc IS NOT NULL AND r.n > coalesce(d.n, 0)
)
SELECT rowkey, 'cf' AS family, qualifier, arg_max(coalesce(text, ''), n) AS value, arg_max(version, n) AS version
FROM c WHERE kind IN ('VARCHAR', 'NULL') GROUP BY rowkey, qualifier
"""
