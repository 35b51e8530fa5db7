"""General-purpose collection operators as table jobs over the order, customer,
part, supplier, line-item, event and conversation tables.

These are the everyday keyed-collection operations (projections, keyed maps,
joins, cogroups, reductions, folds, positional indexes, ordering, layout and set
operations) expressed on DataFrames. Where an operation depends on a physical
partition, the partition is an explicit bucket column, so the answer does not
change with the cluster's partitioning.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.text import strip
from tributary.operators import sequence
from tributary.plans.audience import DEMO_KEY_B64, protect, restore
from tributary.sources.tables import table

BUCKETS = 4


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name)


# --- projections, keyed maps and filters ---------------------------------------------------------------------

def project(spark: SparkSession, root: str) -> DataFrame:
    """One row out per part: key, upper-cased name and price with a 10% markup."""
    p = _t(spark, root, "part")
    return p.select("p_partkey", F.upper("p_name").alias("name"), (F.col("p_retailprice") * 1.1).alias("price"))


def key_by(spark: SparkSession, root: str) -> DataFrame:
    """Parts keyed by brand: (key, value) pairs, duplicates kept."""
    return _t(spark, root, "part").select(F.col("p_brand").alias("key"), F.col("p_partkey").alias("value"))


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Brand-keyed prices doubled; the key is unchanged."""
    return _t(spark, root, "part").select(F.col("p_brand").alias("key"), (F.col("p_retailprice") * 2).alias("value"))


def filter_rows(spark: SparkSession, root: str, min_total: float = 100_000.0) -> DataFrame:
    """Orders above a total price that carry a priority."""
    o = _t(spark, root, "orders")
    return o.where((F.col("o_totalprice") > min_total) & F.col("o_orderpriority").isNotNull())


def filter_key_range(spark: SparkSession, root: str, lo: str = "1995-01-01", hi: str = "1995-12-31") -> DataFrame:
    """Orders whose date key lies in [lo, hi], both ends included."""
    o = _t(spark, root, "orders")
    return o.where(F.to_date("o_orderdate").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))


def flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Part names tokenised into words, one row per word."""
    p = _t(spark, root, "part")
    return p.select("p_partkey", F.explode(F.split("p_name", " ")).alias("word")).where(F.col("word") != "")


def flat_map_values(spark: SparkSession, root: str) -> DataFrame:
    """Each part key repeated once per character of its brand."""
    p = _t(spark, root, "part").where(F.col("p_brand").isNotNull())
    chars = F.filter(F.split("p_brand", ""), lambda c: c != "")
    return p.select(F.col("p_partkey").alias("key"), F.posexplode(chars).alias("pos", "value"))


def filter_valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(number, word) from document lines of exactly two tokens whose first is a signed integer."""
    d = _t(spark, root, "documents").where(F.col("text").isNotNull())
    lines = d.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    toks = lines.select("doc_id", F.filter(F.split(strip(F.col("line")), r"\s+"), lambda t: t != "").alias("t"))
    ok = (F.size("t") == 2) & F.get("t", 0).rlike(r"^[+-]?[0-9]+$")
    return toks.where(ok).select("doc_id", F.get("t", 0).try_cast("long").alias("number"), F.get("t", 1).alias("word")) \
        .where(F.col("number").isNotNull())


# --- joins -----------------------------------------------------------------------------------------------------

def _orders(spark, root):
    return _t(spark, root, "orders").select("o_orderkey", "o_custkey", "o_totalprice")


def _customers(spark, root):
    return _t(spark, root, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their customer; keys on both sides repeat and multiply."""
    return _orders(spark, root).join(_customers(spark, root), "o_custkey", "inner")


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its large orders, or nulls."""
    big = _orders(spark, root).where(F.col("o_totalprice") > 200_000)
    return _customers(spark, root).join(big, "o_custkey", "left")


def join_right(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its large orders from the order side, or nulls."""
    big = _orders(spark, root).where(F.col("o_totalprice") > 200_000)
    return big.join(_customers(spark, root), "o_custkey", "right")


def join_full(spark: SparkSession, root: str) -> DataFrame:
    """Large orders and building-segment customers, matched where possible."""
    big = _orders(spark, root).where(F.col("o_totalprice") > 200_000)
    seg = _customers(spark, root).where(F.col("c_mktsegment") == "BUILDING")
    return big.join(seg, "o_custkey", "full")


def join_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier paired with every region (the region table has a fixed size)."""
    s = _t(spark, root, "supplier").select("s_suppkey", "s_name")
    r = _t(spark, root, "region").select("r_regionkey", "r_name")
    return s.crossJoin(F.broadcast(r))


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Customers without any order."""
    return _customers(spark, root).join(_orders(spark, root), "o_custkey", "left_anti")


def join_chain_using(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: greatest PC reach inner-joined to greatest mobile reach, then
    fully joined to the greatest value, with one merged brand column."""
    from tributary.functions.text import as_double
    b = _t(spark, root, "brand_metrics")
    a = b.groupBy("brand").agg(F.max(as_double(F.col("pc2"))).alias("pc2"))
    m = b.groupBy("brand").agg(F.max(as_double(F.col("mob2"))).alias("mob2"))
    v = b.where(as_double(F.col("value")) > 10_000_000).groupBy("brand").agg(
        F.max(as_double(F.col("value"))).alias("value"))
    return a.join(m, ["brand"], "inner").join(v, ["brand"], "full")


def cogroup_three(spark: SparkSession, root: str) -> DataFrame:
    """Per nation key: sorted customer keys, supplier keys and nation names; a
    missing side is an empty list."""
    tagged = (_t(spark, root, "customer").select(F.col("c_nationkey").alias("k"), F.lit(0).alias("s"),
                                                 F.col("c_custkey").cast("string").alias("v"))
              .unionByName(_t(spark, root, "supplier").select(F.col("s_nationkey").alias("k"), F.lit(1).alias("s"),
                                                              F.col("s_suppkey").cast("string").alias("v")))
              .unionByName(_t(spark, root, "nation").select(F.col("n_nationkey").alias("k"), F.lit(2).alias("s"),
                                                            F.col("n_name").alias("v"))))
    lists = [F.sort_array(F.collect_list(F.when(F.col("s") == i, F.col("v")))).alias(n)
             for i, n in enumerate(["customers", "suppliers", "nations"])]
    return tagged.groupBy("k").agg(*lists)


# --- aggregations ---------------------------------------------------------------------------------------------

def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of line items."""
    return _t(spark, root, "lineitem").agg(F.count(F.lit(1)).alias("count"))


def agg_sum_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sum (0 when empty) and mean of line-item prices."""
    li = _t(spark, root, "lineitem")
    return li.agg(F.coalesce(F.sum("l_extendedprice"), F.lit(0.0)).alias("sum"), F.avg("l_extendedprice").alias("mean"))


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest brand value as stored text (text order, not numbers)."""
    b = _t(spark, root, "brand_metrics")
    return b.agg(F.min("value").alias("min"), F.max("value").alias("max"))


def agg_spread(spark: SparkSession, root: str) -> DataFrame:
    """Population and sample variance and deviation of line-item quantities."""
    q = F.col("l_quantity")
    return _t(spark, root, "lineitem").agg(F.var_pop(q).alias("variance"), F.stddev_pop(q).alias("stdev"),
                                           F.var_samp(q).alias("sample_variance"), F.stddev_samp(q).alias("sample_stdev"))


def agg_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Line-item quantities reduced by addition."""
    return _t(spark, root, "lineitem").agg(F.sum("l_quantity").alias("total"))


def _bucket(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n))


def agg_two_level(spark: SparkSession, root: str, zero: float = 1.0, buckets: int = BUCKETS) -> DataFrame:
    """Sum of order totals with one function inside buckets and another across
    them; the zero value enters every bucket and the final merge."""
    o = _t(spark, root, "orders")
    inner = o.groupBy(_bucket("o_orderkey", buckets).alias("b")).agg((F.sum("o_totalprice") + zero).alias("s"))
    return inner.agg((F.sum("s") + zero).alias("total"))


def agg_two_level_by_key(spark: SparkSession, root: str, zero: float = 0.0, buckets: int = BUCKETS) -> DataFrame:
    """Per order status: the greatest total within each bucket (starting from zero),
    summed across the buckets holding that status."""
    o = _t(spark, root, "orders")
    inner = (o.groupBy("o_orderstatus", _bucket("o_orderkey", buckets).alias("b"))
             .agg(F.greatest(F.max("o_totalprice"), F.lit(zero)).alias("m")))
    return inner.groupBy("o_orderstatus").agg(F.sum("m").alias("value"))


def agg_reduce_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: summed sizes and the part names concatenated in key order."""
    p = _t(spark, root, "part")
    return p.groupBy("p_brand").agg(
        F.sum("p_size").alias("total_size"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("p_partkey", "p_name"))),
                                 lambda x: x["p_name"]), "|").alias("names"))


def agg_fold_by_key(spark: SparkSession, root: str, zero: str = "", sep: str = "\n") -> DataFrame:
    """Each conversation's turns folded into one text in turn order: the zero value,
    then the turns joined by the separator."""
    c = _t(spark, root, "conversations")
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    folded = F.concat(F.lit(zero), F.array_join(F.transform(turns, lambda x: x["text"]), sep))
    return c.groupBy("conv_id").agg(folded.alias("text"))


def agg_collect_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's order keys as a sorted list."""
    o = _t(spark, root, "orders")
    return o.groupBy("o_custkey").agg(F.sort_array(F.collect_list("o_orderkey")).alias("orders"))


def agg_count_by(spark: SparkSession, root: str) -> DataFrame:
    """How often each event type occurs."""
    return _t(spark, root, "events").groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def agg_approx_distinct(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct parts per return flag, with relative standard deviation ``rsd``."""
    li = _t(spark, root, "lineitem")
    return li.groupBy("l_returnflag").agg(F.approx_count_distinct("l_partkey", rsd).alias("parts"))


def agg_approx_bounds(spark: SparkSession, root: str, fraction: float = 0.1, confidence: float = 0.95) -> DataFrame:
    """Mean order total per status estimated from a sample, with bounds."""
    from tributary.operators.estimate import sample_mean
    o = _t(spark, root, "orders").select("o_orderkey", "o_orderstatus", "o_totalprice")
    return sample_mean(o, "o_orderstatus", "o_totalprice", fraction, confidence, 7, ["o_orderkey"])


# --- positional operators and ordering ---------------------------------------------------------------------------

def zip_with_index(spark: SparkSession, root: str) -> DataFrame:
    """Orders numbered 0, 1, 2, ... in key order."""
    return sequence.global_index(_t(spark, root, "orders").select("o_orderkey", "o_totalprice"), ["o_orderkey"])


def zip_with_unique_id(spark: SparkSession, root: str, buckets: int = 1024) -> DataFrame:
    """Unique ids i * n + b: item i (in key order) of bucket b of n. Positions within
    a bucket come from a two-level scan, so a bucket is not one task."""
    o = _t(spark, root, "orders").select("o_orderkey").withColumn("b", _bucket("o_orderkey", buckets))
    pos = sequence.position(o, ["b"], F.floor(F.col("o_orderkey") / (1 << 20)), ["o_orderkey"], "i")
    return pos.select("o_orderkey", ((F.col("i") - 1) * buckets + F.col("b")).alias("uid"))


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Customers and parts paired by position in key order; stops at the shorter."""
    c = sequence.global_index(_t(spark, root, "customer").select("c_custkey", "c_name"), ["c_custkey"], "pos")
    p = sequence.global_index(_t(spark, root, "part").select("p_partkey", "p_name"), ["p_partkey"], "pos")
    return c.join(p, "pos")


def adjacent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive (previous, current) event types of each user in event order."""
    e = _t(spark, root, "events").select("user_id", "event_id", "ts", "event_type")
    blk = F.floor(F.col("event_id") / (1 << 20))
    order = ["event_id", "ts", "event_type"]
    p = sequence.previous(e, ["user_id"], blk, order, ["event_type", "event_id"])
    return p.where(F.col("prev_event_id").isNotNull()).select(
        "user_id", "event_id", F.col("prev_event_type").alias("previous"), F.col("event_type").alias("current"))


def sort_by(spark: SparkSession, root: str) -> DataFrame:
    """Orders by total price, highest first (key breaks ties), with their position."""
    o = _t(spark, root, "orders").select("o_orderkey", "o_totalprice")
    return sequence.global_index(o, [F.col("o_totalprice").desc(), F.col("o_orderkey")], "position")


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest and the k smallest order totals (orders without a total are left out)."""
    o = _t(spark, root, "orders").select("o_orderkey", "o_totalprice").where(F.col("o_totalprice").isNotNull())
    top = o.orderBy(F.col("o_totalprice").desc(), "o_orderkey").limit(k).withColumn("side", F.lit("top"))
    low = o.orderBy("o_totalprice", "o_orderkey").limit(k).withColumn("side", F.lit("smallest"))
    return top.unionByName(low)


def take_first(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n events in event order; all columns break ties, so the rows are
    the same each time."""
    e = _t(spark, root, "events")
    return e.orderBy("event_id", *[c for c in e.columns if c != "event_id"]).limit(n)


def lookup_key(spark: SparkSession, root: str, key: int = 1) -> DataFrame:
    """All orders of one customer key (a pushed-down equality filter)."""
    return _t(spark, root, "orders").where(F.col("o_custkey") == key)


def last_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each user's last event type by event id (then time and type on ties)."""
    e = _t(spark, root, "events")
    last = F.max(F.struct("event_id", "ts", F.col("event_type").isNotNull().alias("typed"), "event_type"))
    return e.groupBy("user_id").agg(last["event_type"].alias("event_type"))


# --- layout -------------------------------------------------------------------------------------------------

def layout_rebalance(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The same order rows spread evenly over n partitions."""
    return _t(spark, root, "orders").repartition(n)


def layout_custom(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Orders placed in partition ``key mod n`` (null keys in 0), with the profile of
    what each partition holds."""
    o = _t(spark, root, "orders").select("o_orderkey")
    return layout_profile(placed_by_key(o, "o_orderkey", n).withColumn("partition", F.spark_partition_id()))


def placed_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows in the physical partition ``key mod n``; null keys are in partition 0."""
    return df.repartitionById(n, F.coalesce(F.pmod(F.col(key), F.lit(n)), F.lit(0)).cast("int"))


def layout_profile(df: DataFrame) -> DataFrame:
    """Rows, least and greatest key per partition."""
    return df.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"), F.min("o_orderkey").alias("min_key"),
                                       F.max("o_orderkey").alias("max_key"))


def layout_range_sorted(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Orders range-partitioned by key into n partitions and sorted inside each."""
    o = _t(spark, root, "orders").select("o_orderkey", "o_totalprice")
    return (o.repartitionByRange(n, "o_orderkey").sortWithinPartitions("o_orderkey")
            .withColumn("partition", F.spark_partition_id()))


# --- set operations -------------------------------------------------------------------------------------------

def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys of all orders followed by those of large orders, repeats kept."""
    o = _t(spark, root, "orders").select("o_custkey")
    return o.unionByName(o.where(F.col("o_totalprice") > 200_000).select("o_custkey"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (return flag, line status) pairs of the line items."""
    return _t(spark, root, "lineitem").select("l_returnflag", "l_linestatus").distinct()


def intersect_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with both a large and an urgent order."""
    o = _t(spark, root, "orders")
    big = o.where(F.col("o_totalprice") > 200_000).select("o_custkey")
    urgent = o.where(F.col("o_orderpriority") == "1-URGENT").select("o_custkey")
    return big.intersect(urgent)


def subtract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order customer keys without any urgent order; every copy of a removed value
    goes, and the remaining duplicates stay."""
    o = _t(spark, root, "orders")
    keys = o.select("o_custkey")
    urgent = o.where(F.col("o_orderpriority") == "1-URGENT").select("o_custkey").distinct()
    return keys.join(urgent, keys["o_custkey"].eqNullSafe(urgent["o_custkey"]), "left_anti")


def reconcile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order keys present in orders only or in line items only."""
    a = _t(spark, root, "orders").select(F.col("o_orderkey").alias("k"), F.lit(1).alias("a"), F.lit(0).alias("b"))
    b = _t(spark, root, "lineitem").select(F.col("l_orderkey").alias("k"), F.lit(0).alias("a"), F.lit(1).alias("b"))
    g = a.unionByName(b).groupBy("k").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return g.where(F.col("a") != F.col("b")).select(
        F.when(F.col("a") == 1, F.col("k")).alias("id1"), F.when(F.col("b") == 1, F.col("k")).alias("id2"))


# --- column work ----------------------------------------------------------------------------------------------

def calendar_enrich(spark: SparkSession, root: str, as_of: str = "1998-08-02") -> DataFrame:
    """Order dates with day keys, epoch values, the week's Monday and Sunday and
    offsets from an as-of day in days and weeks, with the day before and the week before."""
    o = _t(spark, root, "orders").select("o_orderkey", "o_orderdate")
    ts = F.col("o_orderdate")
    d = F.to_date(ts)
    monday = F.date_sub(d, F.weekday(d))
    as_of_day = F.to_date(F.lit(as_of))
    return o.select(
        "o_orderkey", F.date_format(ts, "yyyy-MM-dd").alias("day"), F.date_format(ts, "yyyyMMdd").alias("day_key"),
        F.date_format(ts, "HH").alias("hour"), F.unix_seconds(ts.cast("timestamp")).alias("epoch_s"),
        F.unix_millis(ts.cast("timestamp")).alias("epoch_ms"), monday.alias("week_monday"),
        F.date_add(monday, 6).alias("week_sunday"), F.datediff(as_of_day, d).alias("days_before_as_of"),
        # Weeks begin on Monday: 0 in the week of the as-of day, 1 in the one before.
        (F.datediff(F.date_sub(as_of_day, F.weekday(as_of_day)), monday) / 7).cast("int").alias("weeks_before_as_of"),
        F.date_sub(d, 1).alias("yesterday"), F.date_sub(monday, 7).alias("last_week_monday"), F.date_sub(monday, 1).alias("last_week_sunday"))


def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """The nested ``k`` value of each event's JSON properties."""
    e = _t(spark, root, "events").select("event_id", "props")
    return e.select("event_id", F.get_json_object("props", "$.k").alias("k"))


def protect_columns(spark: SparkSession, root: str, key_b64: str = DEMO_KEY_B64) -> DataFrame:
    """Customer names encrypted, and restored from the encrypted text."""
    c = _t(spark, root, "customer").select("c_custkey", "c_name")
    enc = c.withColumn("protected", protect(F.col("c_name"), key_b64))
    return enc.withColumn("restored", restore(F.col("protected"), key_b64))


# Expected results in DuckDB SQL over the input tables.
PROJECT_SQL = "SELECT p_partkey, upper(p_name) AS name, p_retailprice * 1.1 AS price FROM part"
KEY_BY_SQL = "SELECT p_brand AS key, p_partkey AS value FROM part"
MAP_VALUES_SQL = "SELECT p_brand AS key, p_retailprice * 2 AS value FROM part"
FILTER_ROWS_SQL = "SELECT * FROM orders WHERE o_totalprice > 100000.0 AND o_orderpriority IS NOT NULL"
FILTER_KEY_RANGE_SQL = ("SELECT * FROM orders WHERE CAST(o_orderdate AS DATE) "
                        "BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'")
FLAT_MAP_SQL = """
SELECT p_partkey, word FROM (SELECT p_partkey, unnest(string_split(p_name, ' ')) AS word FROM part) WHERE word <> ''
"""
FLAT_MAP_VALUES_SQL = """
SELECT p_partkey AS key, CAST(i - 1 AS INTEGER) AS pos, substr(p_brand, i, 1) AS value
FROM (SELECT p_partkey, p_brand, unnest(range(1, length(p_brand) + 1)) AS i FROM part WHERE p_brand IS NOT NULL)
"""
_OC = """
WITH o AS (SELECT o_orderkey, o_custkey, o_totalprice FROM orders),
c AS (SELECT c_custkey AS o_custkey, c_name, c_mktsegment FROM customer)
"""
JOIN_INNER_SQL = _OC + "SELECT o.o_custkey, o_orderkey, o_totalprice, c_name, c_mktsegment FROM o JOIN c USING (o_custkey)"
JOIN_LEFT_SQL = _OC + """SELECT c.o_custkey, c_name, c_mktsegment, o_orderkey, o_totalprice
FROM c LEFT JOIN (SELECT * FROM o WHERE o_totalprice > 200000) b ON b.o_custkey = c.o_custkey"""
JOIN_RIGHT_SQL = _OC + """SELECT c.o_custkey, o_orderkey, o_totalprice, c_name, c_mktsegment
FROM (SELECT * FROM o WHERE o_totalprice > 200000) b RIGHT JOIN c ON b.o_custkey = c.o_custkey"""
JOIN_FULL_SQL = _OC + """SELECT coalesce(b.o_custkey, s.o_custkey) AS o_custkey, o_orderkey, o_totalprice, c_name, c_mktsegment
FROM (SELECT * FROM o WHERE o_totalprice > 200000) b
FULL JOIN (SELECT * FROM c WHERE c_mktsegment = 'BUILDING') s ON b.o_custkey = s.o_custkey"""
JOIN_CROSS_SQL = "SELECT s_suppkey, s_name, r_regionkey, r_name FROM supplier CROSS JOIN region"
JOIN_ANTI_SQL = _OC + "SELECT * FROM c WHERE o_custkey NOT IN (SELECT o_custkey FROM o WHERE o_custkey IS NOT NULL)"
AGG_COUNT_SQL = "SELECT count(*) AS count FROM lineitem"
AGG_SUM_MEAN_SQL = "SELECT coalesce(sum(l_extendedprice), 0.0) AS sum, avg(l_extendedprice) AS mean FROM lineitem"
AGG_MIN_MAX_SQL = "SELECT min(value) AS min, max(value) AS max FROM brand_metrics"
AGG_SPREAD_SQL = """SELECT var_pop(l_quantity) AS variance, stddev_pop(l_quantity) AS stdev,
var_samp(l_quantity) AS sample_variance, stddev_samp(l_quantity) AS sample_stdev FROM lineitem"""
AGG_REDUCE_SQL = "SELECT sum(l_quantity) AS total FROM lineitem"
AGG_REDUCE_BY_KEY_SQL = """SELECT p_brand, sum(p_size) AS total_size, string_agg(p_name, '|' ORDER BY p_partkey) AS names
FROM part GROUP BY p_brand"""
AGG_FOLD_BY_KEY_SQL = """SELECT conv_id, string_agg(coalesce(text, ''), chr(10) ORDER BY coalesce(turn, -1), coalesce(text, ''))
  AS text FROM conversations GROUP BY conv_id"""
AGG_COLLECT_BY_KEY_SQL = "SELECT o_custkey, list_sort(list(o_orderkey)) AS orders FROM orders GROUP BY o_custkey"
AGG_COUNT_BY_SQL = "SELECT event_type, count(*) AS count FROM events GROUP BY event_type"
COGROUP_SQL = """
WITH t AS (
  SELECT c_nationkey AS k, 0 AS s, CAST(c_custkey AS VARCHAR) AS v FROM customer
  UNION ALL SELECT s_nationkey, 1, CAST(s_suppkey AS VARCHAR) FROM supplier
  UNION ALL SELECT n_nationkey, 2, n_name FROM nation
)
SELECT k, coalesce(list_sort(list(v) FILTER (WHERE s = 0 AND v IS NOT NULL)), []) AS customers,
       coalesce(list_sort(list(v) FILTER (WHERE s = 1 AND v IS NOT NULL)), []) AS suppliers,
       coalesce(list_sort(list(v) FILTER (WHERE s = 2 AND v IS NOT NULL)), []) AS nations
FROM t GROUP BY k
"""
ZIP_WITH_INDEX_SQL = "SELECT o_orderkey, o_totalprice, row_number() OVER (ORDER BY o_orderkey) - 1 AS idx FROM orders"
ZIP_BY_POSITION_SQL = """
WITH c AS (SELECT row_number() OVER (ORDER BY c_custkey) - 1 AS pos, c_custkey, c_name FROM customer),
p AS (SELECT row_number() OVER (ORDER BY p_partkey) - 1 AS pos, p_partkey, p_name FROM part)
SELECT pos, c_custkey, c_name, p_partkey, p_name FROM c JOIN p USING (pos)
"""
ADJACENT_PAIRS_SQL = """
SELECT user_id, event_id, previous, current FROM (
  SELECT user_id, event_id, lag(event_type) OVER w AS previous, event_type AS current,
         row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts, event_type NULLS FIRST)
) WHERE rn > 1
"""
SORT_BY_SQL = ("SELECT o_orderkey, o_totalprice, row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) - 1 "
               "AS position FROM orders")
TOP_K_SQL = """
(SELECT o_orderkey, o_totalprice, 'top' AS side FROM orders WHERE o_totalprice IS NOT NULL
 ORDER BY o_totalprice DESC, o_orderkey LIMIT 10)
UNION ALL
(SELECT o_orderkey, o_totalprice, 'smallest' FROM orders WHERE o_totalprice IS NOT NULL
 ORDER BY o_totalprice, o_orderkey LIMIT 10)
"""
TAKE_FIRST_SQL = "SELECT * FROM events ORDER BY event_id LIMIT 5"
LOOKUP_KEY_SQL = "SELECT * FROM orders WHERE o_custkey = 1"
LAST_PER_KEY_SQL = """SELECT user_id, arg_max({'t': event_type}, (event_id, ts, event_type IS NOT NULL, event_type)).t
  AS event_type FROM events GROUP BY user_id"""
LAYOUT_CUSTOM_SQL = """
SELECT CAST(coalesce(o_orderkey % 4, 0) AS INTEGER) AS partition, count(*) AS rows, min(o_orderkey) AS min_key,
       max(o_orderkey) AS max_key
FROM orders GROUP BY 1
"""
UNION_ALL_SQL = "SELECT o_custkey FROM orders UNION ALL SELECT o_custkey FROM orders WHERE o_totalprice > 200000"
DISTINCT_ROWS_SQL = "SELECT DISTINCT l_returnflag, l_linestatus FROM lineitem"
INTERSECT_SQL = """SELECT o_custkey FROM orders WHERE o_totalprice > 200000
INTERSECT SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT'"""
SUBTRACT_SQL = """SELECT o_custkey FROM orders o WHERE NOT EXISTS (
  SELECT 1 FROM orders u WHERE u.o_orderpriority = '1-URGENT' AND u.o_custkey IS NOT DISTINCT FROM o.o_custkey)"""
RECONCILE_IDS_SQL = """
WITH a AS (SELECT DISTINCT o_orderkey AS k FROM orders), b AS (SELECT DISTINCT l_orderkey AS k FROM lineitem)
SELECT a.k AS id1, b.k AS id2 FROM a FULL JOIN b ON a.k = b.k WHERE a.k IS NULL OR b.k IS NULL
"""
JSON_EXTRACT_SQL = "SELECT event_id, json_extract_string(props, '$.k') AS k FROM events"


# --- stream routing in batch form ------------------------------------------------------------------------------

def stream_co_map(spark: SparkSession, root: str) -> DataFrame:
    """Two inputs of different shapes mapped into one output, with no matching:
    sensor readings and camera records."""
    from tributary.sources.broker import camera_passes
    r = _t(spark, root, "sensor_readings").select(F.lit("sensor").alias("source"), F.col("sensor_id").alias("id"),
                                                  F.col("temperature").alias("measure"))
    c = camera_passes(spark, root).select(F.lit("camera").alias("source"), F.col("monitor_id").alias("id"),
                                          F.col("speed").cast("double").alias("speed"))
    return r.unionByName(c, allowMissingColumns=True)


def stream_co_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """(word, 1) from conversation turns and from document texts alike."""
    from tributary.plans.words import words
    a = _t(spark, root, "conversations").select(F.explode(words(F.coalesce("text", F.lit("")))).alias("word"))
    b = _t(spark, root, "documents").select(F.explode(words(F.coalesce("text", F.lit("")))).alias("word"))
    return a.unionByName(b).select("word", F.lit(1).alias("one"))


def stream_iterate(spark: SparkSession, root: str) -> DataFrame:
    """Each event's whole value repeatedly decremented while positive: a positive
    value exits at 0 after that many steps; the rest pass through unchanged."""
    v = F.floor("value").cast("long")
    e = _t(spark, root, "events").select("event_id", v.alias("value"))
    return e.select("event_id", "value", F.greatest(F.col("value"), F.lit(0)).alias("steps"),
                    F.when(F.col("value") > 0, F.lit(0)).otherwise(F.col("value")).alias("exit_value"))


def stream_map_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document language, how often each word occurs."""
    from tributary.plans.words import words
    d = _t(spark, root, "documents").where(F.col("text").isNotNull())
    return (d.select("lang", F.explode(words(F.col("text"))).alias("word"))
            .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count")))


def stream_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of events, without keys."""
    return _t(spark, root, "events").agg(F.count(F.lit(1)).alias("count"))


def sink_table_append(df: DataFrame, table_name: str) -> None:
    """Append rows to a catalog table: by name if both have the same columns, in any order,
    else by position. Rows with more or fewer columns than the target are an error, as is a
    column that would land in another one while the target has one of its name."""
    target = df.sparkSession.table(table_name).columns
    if sorted(target) == sorted(df.columns):
        df = df.select(*target)
    elif len(target) != len(df.columns) or any(c in target and c != t for c, t in zip(df.columns, target)):
        raise ValueError(f"{table_name} has the columns {target}, the rows have {df.columns}")
    df.write.insertInto(table_name)


def sink_sequence_file(pairs: DataFrame, path: str) -> None:
    """(key, value) text pairs as a Hadoop SequenceFile."""
    pairs.rdd.map(lambda r: (str(r[0]), str(r[1]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.sparkContext.sequenceFile(path).toDF(["key", "value"])


STREAM_ITERATE_SQL = """
SELECT event_id, CAST(floor(value) AS BIGINT) AS value, greatest(CAST(floor(value) AS BIGINT), 0) AS steps,
       CASE WHEN floor(value) > 0 THEN 0 ELSE CAST(floor(value) AS BIGINT) END AS exit_value
FROM events
"""
STREAM_TOTAL_COUNT_SQL = "SELECT count(*) AS count FROM events"
STREAM_MAP_COUNTS_SQL = r"""
WITH w AS (
  SELECT lang, unnest(string_split_regex(replace(text, chr(13) || chr(10), chr(10)), '[\n ]')) AS word
  FROM documents WHERE text IS NOT NULL
)
SELECT lang, word, count(*) AS count FROM w WHERE word <> '' GROUP BY lang, word
"""
