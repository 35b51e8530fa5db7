"""Brand scoring jobs over brand metrics stored as text.

Flags ``pc`` and ``mob`` say whether a brand is on the PC and mobile channels;
measures ``pc2`` and ``mob2`` are channel reach and ``value`` a money amount.
All arrive as text with n/a markers, blanks and padding, so every job first
reads the numbers leniently: anything that is not a decimal number is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.text import as_decimal, as_double, strip
from tributary.sources.tables import table


def metrics(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "brand_metrics").select("brand", "pc", "mob", "pc2", "mob2", "value")


def _flag(col: str) -> F.Column:
    f = F.lower(strip(F.col(col)))
    return F.when((f == "") | (f == "n/a"), F.lit(None).cast("string")).otherwise(f)


def clean_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Measures as doubles (n/a, blanks and words become null), flags trimmed and lower-cased."""
    return metrics(spark, root).select(
        "brand", _flag("pc").alias("pc"), _flag("mob").alias("mob"),
        as_double(F.col("pc2")).alias("pc2"), as_double(F.col("mob2")).alias("mob2"),
        as_double(F.col("value")).alias("value"))


def piecewise_score(total: F.Column) -> F.Column:
    """Reach score on a scale that rises more slowly the greater the reach, up to 100."""
    return (F.when(total > 500_000, 100.0)
            .when(total > 200_000, 80 + 20 * (total - 200_000) / 300_000)
            .when(total > 50_000, 60 + 20 * (total - 50_000) / 150_000)
            .otherwise(60 * total / 50_000))


def piecewise(spark: SparkSession, root: str) -> DataFrame:
    """Flag score (30 for pc = yes, 70 for mob = yes, exact case) and reach score."""
    m = metrics(spark, root)
    pc2, mob2 = as_double(F.col("pc2")), as_double(F.col("mob2"))
    total = F.coalesce(pc2 + mob2, F.lit(0.0))
    flag = (F.when(F.col("pc") == "yes", 30).otherwise(0) + F.when(F.col("mob") == "yes", 70).otherwise(0))
    return m.select("brand", flag.cast("int").alias("flag_score"), total.alias("total"),
                    piecewise_score(total).alias("score"))


def weighted(spark: SparkSession, root: str) -> DataFrame:
    """0.2 * pc2 + 0.7 * mob2, and a zone score where pc ignores case and mob does not."""
    m = metrics(spark, root)
    w = F.lit(0.2) * as_double(F.col("pc2")) + F.lit(0.7) * as_double(F.col("mob2"))
    zone = (F.when(F.upper(F.col("pc")) == "YES", 30).otherwise(0) + F.when(F.col("mob") == "YES", 70).otherwise(0))
    return m.select("brand", w.alias("weighted"), zone.cast("int").alias("zone_score"))


def ratios(spark: SparkSession, root: str) -> DataFrame:
    """pc2 / mob2, mob2 / pc2 (null on a zero divisor) and the text of the larger measure."""
    m = metrics(spark, root)
    pc2, mob2 = as_double(F.col("pc2")), as_double(F.col("mob2"))
    larger = F.when(F.coalesce(pc2 > mob2, F.lit(False)), F.col("pc2")).otherwise(F.col("mob2"))
    return m.select("brand", F.try_divide(pc2, F.when(mob2 != 0, mob2)).alias("pc_ratio"),
                    F.try_divide(mob2, F.when(pc2 != 0, pc2)).alias("mob_ratio"), larger.alias("larger"))


def global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every row with the overall mean and sample deviation of value, and their product."""
    m = metrics(spark, root).select("brand", "value", as_double(F.col("value")).alias("v"))
    # Exactly one row: the table-wide statistics.
    st = F.broadcast(m.agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev")))
    return m.crossJoin(st).select("brand", "value", "mean", "stddev", (F.col("mean") * F.col("stddev")).alias("product"))


def max_value(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, the largest pc2 rounded to a whole number (halves away from zero)
    and the row count, unparsable rows included."""
    m = metrics(spark, root)
    return m.groupBy("brand").agg(F.max(as_decimal(F.col("pc2"), 10, 0)).alias("max_pc2"),
                                  F.count(F.lit(1)).alias("rows"))


# Expected results in DuckDB SQL over the input tables.
_NUM = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
THEN CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""


def _num(c: str) -> str:
    return _NUM.format(c=c)


_FLAG = r"""CASE WHEN lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) IN ('', 'n/a') THEN NULL
ELSE lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) END"""

CLEAN_NUMERIC_SQL = f"""
SELECT brand, {_FLAG.format(c='pc')} AS pc, {_FLAG.format(c='mob')} AS mob, {_num('pc2')} AS pc2,
       {_num('mob2')} AS mob2, {_num('value')} AS value
FROM brand_metrics
"""

PIECEWISE_SQL = f"""
WITH t AS (
  SELECT brand, CAST((CASE WHEN pc = 'yes' THEN 30 ELSE 0 END) + (CASE WHEN mob = 'yes' THEN 70 ELSE 0 END) AS INTEGER)
         AS flag_score, coalesce({_num('pc2')} + {_num('mob2')}, 0.0) AS total
  FROM brand_metrics
)
SELECT brand, flag_score, total,
       CASE WHEN total > 500000 THEN 100.0
            WHEN total > 200000 THEN 80 + 20 * (total - 200000) / 300000
            WHEN total > 50000 THEN 60 + 20 * (total - 50000) / 150000
            ELSE 60 * total / 50000 END AS score
FROM t
"""

WEIGHTED_SQL = f"""
SELECT brand, 0.2 * {_num('pc2')} + 0.7 * {_num('mob2')} AS weighted,
       CAST((CASE WHEN upper(pc) = 'YES' THEN 30 ELSE 0 END) + (CASE WHEN mob = 'YES' THEN 70 ELSE 0 END) AS INTEGER)
       AS zone_score
FROM brand_metrics
"""

RATIOS_SQL = f"""
WITH t AS (SELECT brand, pc2, mob2, {_num('pc2')} AS a, {_num('mob2')} AS b FROM brand_metrics)
SELECT brand, CASE WHEN b <> 0 THEN a / b END AS pc_ratio, CASE WHEN a <> 0 THEN b / a END AS mob_ratio,
       CASE WHEN coalesce(a > b, false) THEN pc2 ELSE mob2 END AS larger
FROM t
"""

GLOBAL_STATS_SQL = f"""
WITH t AS (SELECT brand, value, {_num('value')} AS v FROM brand_metrics),
s AS (SELECT avg(v) AS mean, stddev_samp(v) AS stddev FROM t)
SELECT brand, value, mean, stddev, mean * stddev AS product FROM t CROSS JOIN s
"""

MAX_VALUE_SQL = r"""
SELECT brand,
       max(CASE WHEN regexp_full_match(regexp_replace(pc2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(CAST(regexp_replace(pc2, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 10)) AS DECIMAL(10, 0)) END)
         AS max_pc2,
       count(*) AS "rows"
FROM brand_metrics GROUP BY brand
"""
