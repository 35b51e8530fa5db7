"""Order ledger jobs: refund matching, purchase/refund lists and de-duplication.

A ledger row is ``(key, order_id, date yyyyMMdd, amount)``; a negative amount is
a refund. One customer key can hold a large share of all rows, so the ordered
walk of refund matching runs as two-level scans blocked by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import sequence
from tributary.sources.tables import table


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "order_ledger").select("key", "order_id", "date", "amount")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with exact repeats removed."""
    return ledger(spark, root).distinct()


def cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per key, sorted purchase ids (amount >= 0) and refund ids, repeats kept."""
    d = ledger(spark, root)
    return d.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(F.col("amount") >= 0, F.col("order_id")))).alias("purchases"),
        F.sort_array(F.collect_list(F.when(F.col("amount") < 0, F.col("order_id")))).alias("refunds"))


def refund_pairs(ledger_rows: DataFrame) -> DataFrame:
    """Pairs (purchase, refund) from walking each key newest first (date, then id,
    descending): a refund joins a queue; a purchase cancels the queue's front.

    With s = running sum of +1 per refund and -1 per purchase, the queue length
    after a row is s - min(0, running min of s); a purchase cancels when the length
    before it is positive. The refunds matched so far are the refunds so far minus
    the queue length, so the k-th cancelling purchase takes the k-th refund."""
    d = ledger_rows.distinct().select(
        "key", "order_id", "date", (F.col("amount") < 0).alias("refund"))
    order = [F.col("date").desc(), F.col("order_id").desc()]
    blk = -F.coalesce(F.col("date").try_cast("long"), F.lit(0))
    x = F.when(F.col("refund"), 1).otherwise(-1)
    s = sequence.running_many(d, ["key"], blk, order, [
        (x, "sum", "s"), (F.col("refund").cast("int"), "sum", "refund_no")])
    m = sequence.running(s, ["key"], blk, order, F.col("s"), "min", "min_before", inclusive=False)
    floor_before = F.least(F.lit(0), F.coalesce(F.col("min_before"), F.lit(0)))
    cancels = (~F.col("refund")) & ((F.col("s") - x) - floor_before > 0)
    queue_after = F.col("s") - F.least(floor_before, F.col("s"))
    pairs = m.select("key", "order_id", "refund", "refund_no", cancels.alias("cancels"),
                     (F.col("refund_no") - queue_after).alias("matched"))
    purchases = pairs.where("cancels").select("key", F.col("matched").cast("int").alias("pair_no"), "order_id")
    refunds = pairs.where("refund").select("key", F.col("refund_no").cast("int").alias("pair_no"),
                                           F.col("order_id").alias("refund_id"))
    return purchases.join(refunds, ["key", "pair_no"]).select("key", "pair_no", "order_id", "refund_id")


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    return refund_pairs(ledger(spark, root))


def cancelled_ids(pairs: DataFrame) -> DataFrame:
    """Both sides of each pair as one list of cancelled order ids."""
    return (pairs.select("key", F.col("order_id").alias("cancelled_id"))
            .unionByName(pairs.select("key", F.col("refund_id").alias("cancelled_id"))))


# Expected results in DuckDB SQL over the input tables.
DISTINCT_SQL = "SELECT DISTINCT key, order_id, date, amount FROM order_ledger"

COGROUP_SQL = """
SELECT key,
       coalesce(list_sort(list(order_id) FILTER (WHERE amount >= 0)), []) AS purchases,
       coalesce(list_sort(list(order_id) FILTER (WHERE amount < 0)), []) AS refunds
FROM order_ledger GROUP BY key
"""

REFUND_MATCHING_SQL = """
WITH d AS (SELECT DISTINCT key, order_id, date, amount < 0 AS refund FROM order_ledger),
s AS (
  SELECT *, sum(CASE WHEN refund THEN 1 ELSE -1 END)
              OVER (PARTITION BY key ORDER BY date DESC, order_id DESC ROWS UNBOUNDED PRECEDING) AS s,
            sum(CASE WHEN refund THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY date DESC, order_id DESC ROWS UNBOUNDED PRECEDING) AS refund_no
  FROM d
), m AS (
  SELECT *, min(s) OVER (PARTITION BY key ORDER BY date DESC, order_id DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS min_before
  FROM s
), c AS (
  SELECT *, NOT refund AND (s + 1) - least(0, coalesce(min_before, 0)) > 0 AS cancels FROM m
), k AS (
  SELECT *, sum(CASE WHEN cancels THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY date DESC, order_id DESC ROWS UNBOUNDED PRECEDING) AS pair_no
  FROM c
)
SELECT p.key, CAST(p.pair_no AS INTEGER) AS pair_no, p.order_id, r.order_id AS refund_id
FROM k p JOIN k r ON p.key = r.key AND p.cancels AND r.refund AND r.refund_no = p.pair_no
"""


def run_refund_matching(spark: SparkSession, root: str, pairs_path: str, cancelled_path: str) -> None:
    """Write the matched pairs and the list of cancelled ids (both sides of each pair)."""
    pairs = refund_matching(spark, root)
    pairs.write.mode("overwrite").parquet(pairs_path)
    cancelled_ids(spark.read.parquet(pairs_path)).write.mode("overwrite").parquet(cancelled_path)
