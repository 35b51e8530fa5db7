"""Coupon jobs over the wide-column coupon table.

Each row key (``yyyyMMdd_<n>``) is one coupon with family ``cf`` columns
member_id, member_uuid, transaction_amount, timestamps, nx_start, nx_end,
nx_type, is_push, date and resend. Jobs read the visible (latest) cells, build
outbound messages, and apply puts and deletes as new cells or new tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import sequence, wide
from tributary.sinks.broker import publish_archive
from tributary.sinks.stored import StoredTable, new_table, read_if_there
from tributary.session import scratch_path
from tributary.sources.tables import table

FAMILY = "cf"
BATCH_SIZE = 100
# Sender name written into every push message.
SENDER = "DMP"
TOPIC = "coupon_push"
TOPIC_RECORD = "key binary, value binary, timestamp timestamp, topic string"


def cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "coupon_cells").select("rowkey", "family", "qualifier", "value", "version")


def rows(spark: SparkSession, root: str) -> DataFrame:
    return wide.rows_as_maps(cells(spark, root))


def filter_unpushed(spark: SparkSession, root: str, qualifier: str = "is_push", value: str = "0") -> DataFrame:
    return wide.filter_value(cells(spark, root), FAMILY, qualifier, value)


def get(c: DataFrame, keys: DataFrame, qualifiers: tuple[str, ...] = ("member_id", "nx_type", "is_push")) -> DataFrame:
    return wide.get(c, keys, [(FAMILY, q) for q in qualifiers])


def exists(c: DataFrame, keys: DataFrame) -> DataFrame:
    return wide.exists(c, keys)


def key_search(spark: SparkSession, root: str, text: str = "0311_", qualifier: str = "member_id") -> DataFrame:
    return wide.key_search(cells(spark, root), text, FAMILY, qualifier)


def changes_since(spark: SparkSession, root: str, since_ms: int = 1773014400000) -> DataFrame:
    """Cells that changed since a moment (default 2026-03-09 00:00 UTC), before and after."""
    return wide.changed_since(cells(spark, root), since_ms)


def purge_rows(spark: SparkSession, root: str, start: str = "20260302", stop: str = "20260305") -> DataFrame:
    """Store the coupon table, delete the rows from ``start`` up to ``stop`` in place and
    return what it then holds."""
    stored = new_table(cells(spark, root), "coupons")
    stored.change(lambda c: wide.delete_row_range(c, start, stop))
    return stored.rows()


def drop_cells(spark: SparkSession, root: str, qualifier: str = "is_push", rowkey: str | None = None) -> DataFrame:
    """Store the coupon table, delete column ``cf:<qualifier>`` in place (every version
    everywhere, or with ``rowkey`` only that row's newest) and return what it then holds."""
    stored = new_table(cells(spark, root), "coupons")
    stored.change(lambda c: wide.delete_column(c, FAMILY, qualifier, rowkey))
    return stored.rows()


def _visible_columns(c: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key with the visible value of each ``cf`` qualifier."""
    v = wide.latest(c.where(F.col("family") == FAMILY))
    return v.groupBy("rowkey").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers])


def json_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Expiry records ``{msrId, expireValue, date}`` in row-key order, packed as JSON
    arrays of at most ``size`` objects."""
    recs = _visible_columns(cells(spark, root), ["member_id", "nx_end", "date"]).where(F.col("member_id").isNotNull())
    obj = F.to_json(F.struct(F.col("member_id").alias("msrId"), F.col("nx_end").alias("expireValue"),
                             F.col("date").alias("date")), {"ignoreNullFields": "false"})
    indexed = sequence.global_index(recs.select("rowkey", obj.alias("obj")), ["rowkey"], "idx")
    batches = (indexed.groupBy(F.floor(F.col("idx") / size).alias("b"))
               .agg(F.array_sort(F.collect_list(F.struct("idx", "obj"))).alias("objs")))
    return batches.select((F.col("b") + 1).cast("int").alias("batch_no"), F.size("objs").cast("int").alias("size"),
                          F.concat(F.lit("["), F.array_join(F.transform("objs", lambda o: o["obj"]), ","),
                                   F.lit("]")).alias("payload"))


def send_batches(batches: DataFrame, sender: Callable[[int, str], None]) -> None:
    """Hand each payload to ``sender(batch_no, payload)`` once per batch, from the
    executors; the batch number lets the receiver drop a retried delivery."""
    def deliver(rows):
        for r in rows:
            sender(r["batch_no"], r["payload"])
    batches.foreachPartition(deliver)


def outbox(spark: SparkSession, root: str, version_ms: int = 1773619200000) -> DataFrame:
    """Send the messages of a stored copy of the coupon table and return them as read from
    the topic. Rows are marked as sent with version ``version_ms``."""
    topic = scratch_path(spark, "coupon-topic")
    run_outbox(new_table(cells(spark, root), "coupons"), topic, version_ms)
    return sent_messages(spark, topic)


def outbox_messages(c: DataFrame) -> DataFrame:
    """Push messages for rows whose is_push is absent or not 1."""
    q = ["nx_type", "member_id", "timestamps", "nx_start", "nx_end", "is_push"]
    v = _visible_columns(c, q).where(F.col("is_push").isNull() | (F.col("is_push") != "1"))
    msg = F.to_json(F.struct(
        F.lit(SENDER).alias("from"), F.col("nx_type").alias("type"), F.col("member_id").alias("userId"),
        F.col("timestamps").alias("timestamp"),
        F.struct(F.col("nx_start").alias("startDt"), F.col("nx_end").alias("endDt")).alias("message")),
        {"ignoreNullFields": "false"})
    return v.select("rowkey", msg.alias("message"))


def run_outbox(stored: StoredTable, topic_path: str, version_ms: int) -> int:
    """Publish messages for unsent rows to the topic under ``topic_path``, then put cell
    ``cf:is_push = 1`` for each of them into the table. A rerun finds every row sent and
    publishes nothing. Returns the number of messages."""
    unsent, at = outbox_messages(stored.rows()), F.timestamp_millis(F.lit(version_ms))

    def published() -> DataFrame:
        sent = read_if_there(stored.spark, topic_path, TOPIC_RECORD).where(F.col("timestamp") == at)
        return sent.select(F.col("key").cast("string").alias("rowkey"))

    # After a stop between the two steps, what this run had published isn't sent again.
    new = unsent.join(published(), "rowkey", "left_anti")
    publish_archive(new.select(F.lit(TOPIC).alias("topic"), F.col("rowkey").cast("binary").alias("key"),
                               F.col("message").cast("binary").alias("value"), at.alias("timestamp")), topic_path)
    marks = unsent.join(published(), "rowkey", "left_semi").select(
        "rowkey", F.lit(FAMILY).alias("family"), F.lit("is_push").alias("qualifier"), F.lit("1").alias("value"),
        F.lit(version_ms).cast("long").alias("version"))
    n = marks.count()
    if n:
        stored.change(lambda rows: wide.put(rows, marks))
    return n


def sent_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """The push messages of a topic."""
    return read_if_there(spark, topic_path, TOPIC_RECORD).select(F.col("key").cast("string").alias("rowkey"),
                                                                 F.col("value").cast("string").alias("message"))


# Expected results in DuckDB SQL over the input tables.
_VISIBLE = """
WITH v AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM coupon_cells GROUP BY rowkey, family, qualifier
)
"""

ROWS_SQL = """
WITH q AS (
  SELECT rowkey, lower(qualifier) AS q, arg_max(value, (version, family = 'cf', family, qualifier)) AS value
  FROM coupon_cells GROUP BY rowkey, lower(qualifier)
)
SELECT rowkey, map_from_entries(list((q, value))) AS cells FROM q GROUP BY rowkey
"""

FILTER_VALUE_SQL = _VISIBLE + """
, k AS (SELECT DISTINCT rowkey FROM coupon_cells),
c AS (SELECT rowkey, value FROM v WHERE family = 'cf' AND qualifier = 'is_push')
SELECT k.rowkey, c.value FROM k LEFT JOIN c USING (rowkey) WHERE c.value IS NULL OR c.value = '0'
"""

KEY_SEARCH_SQL = _VISIBLE + """
SELECT rowkey, value FROM v
WHERE family = 'cf' AND qualifier = 'member_id' AND contains(lower(rowkey), '0311_')
"""

PURGE_ROWS_SQL = """
SELECT * FROM coupon_cells WHERE NOT (rowkey >= '20260302' AND rowkey < '20260305')
"""

DROP_CELLS_SQL = """
SELECT * FROM coupon_cells WHERE NOT (family = 'cf' AND qualifier = 'is_push')
"""

OUTBOX_SQL = _VISIBLE + """
, w AS (
  SELECT rowkey,
         max(value) FILTER (WHERE qualifier = 'nx_type') AS nx_type,
         max(value) FILTER (WHERE qualifier = 'member_id') AS member_id,
         max(value) FILTER (WHERE qualifier = 'timestamps') AS ts,
         max(value) FILTER (WHERE qualifier = 'nx_start') AS nx_start,
         max(value) FILTER (WHERE qualifier = 'nx_end') AS nx_end,
         max(value) FILTER (WHERE qualifier = 'is_push') AS is_push
  FROM v WHERE family = 'cf' GROUP BY rowkey
)
SELECT rowkey,
       '{"from":"DMP","type":' || coalesce(to_json(nx_type), 'null') || ',"userId":' || coalesce(to_json(member_id), 'null')
       || ',"timestamp":' || coalesce(to_json(ts), 'null') || ',"message":{"startDt":' || coalesce(to_json(nx_start), 'null')
       || ',"endDt":' || coalesce(to_json(nx_end), 'null') || '}}' AS message
FROM w WHERE is_push IS NULL OR is_push <> '1'
"""

JSON_BATCHES_SQL = _VISIBLE + """
, w AS (
  SELECT rowkey,
         max(value) FILTER (WHERE qualifier = 'member_id') AS member_id,
         max(value) FILTER (WHERE qualifier = 'nx_end') AS nx_end,
         max(value) FILTER (WHERE qualifier = 'date') AS d
  FROM v WHERE family = 'cf' GROUP BY rowkey
), r AS (
  SELECT rowkey, row_number() OVER (ORDER BY rowkey) - 1 AS idx,
         '{"msrId":' || to_json(member_id) || ',"expireValue":' || coalesce(to_json(nx_end), 'null')
         || ',"date":' || coalesce(to_json(d), 'null') || '}' AS obj
  FROM w WHERE member_id IS NOT NULL
)
SELECT CAST(idx // 100 + 1 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS size,
       '[' || string_agg(obj, ',' ORDER BY idx) || ']' AS payload
FROM r GROUP BY idx // 100
"""

CHANGES_SINCE_SQL = """
WITH c AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) FILTER (WHERE version <= 1773014400000) AS before,
         arg_max(value, version) AS after, max(version) AS changed_ms
  FROM coupon_cells GROUP BY rowkey, family, qualifier
)
SELECT * FROM c WHERE before IS DISTINCT FROM after
"""
