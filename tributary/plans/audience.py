"""Tag catalog and audience jobs: tag counts, taxonomy export and protected
audience export.

A tag has attribute values ``(attr_id, text)``; an audience row is an id of some
type (``source``) with the attributes it carries. Exports write quoted
comma-separated lines; audience ids leave only encrypted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.text import strip
from tributary.sources.tables import table

# Id type code per audience source: 0 phone, 1 IMEI, 4, 5 and 6 device ids.
ID_TYPES = {0: "aaa", 1: "bbb", 4: "ccc", 5: "ddd", 6: "eee"}
# Parent code of every level-0 tag in the taxonomy.
ROOT_CODE = "W001"
# A demonstration AES-128 key (Base64 of 16 bytes); real exports pass their own.
DEMO_KEY_B64 = "MDEyMzQ1Njc4OWFiY2RlZg=="


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct audience ids (source, trimmed value) per attribute, with the tags
    whose values contain that attribute."""
    aud = table(spark, root, "audience").where(F.col("source").isin(list(ID_TYPES)))
    carried = (aud.select("source", strip(F.col("value")).alias("v"),
                          F.explode(F.array_distinct(F.transform("taglist", lambda t: t["attr_id"]))).alias("attr_id"))
               .where(F.col("attr_id").isNotNull()))
    ids = carried.groupBy("attr_id").agg(F.count_distinct("source", "v").alias("ids"))
    owners = (table(spark, root, "tag_catalog")
              .select("tag_id", F.explode("attr_values").alias("a"))
              .select(F.col("a.attr_id").alias("attr_id"), "tag_id")
              .groupBy("attr_id").agg(F.sort_array(F.collect_set("tag_id")).alias("tags")))
    return (ids.join(owners, "attr_id", "left")
            .select("attr_id", "ids", F.coalesce("tags", F.array().cast("array<bigint>")).alias("tags")))


def _quoted_line(*cols: F.Column) -> F.Column:
    return F.concat_ws(",", *[F.concat(F.lit('"'), c, F.lit('"')) for c in cols])


def taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Two-level taxonomy rows: one per tag (level 0) and one per attribute value (level 1)."""
    tags = table(spark, root, "tag_catalog")
    code = F.concat(F.lit("W"), F.col("tag_id").cast("string"))
    level0 = tags.select("tag_id", F.lit(0).alias("seq"), strip(F.col("tag_name")).alias("name"),
                         code.alias("code"), F.lit(ROOT_CODE).alias("parent"), F.lit(0).alias("level"))
    level1 = (tags.select("tag_id", F.posexplode("attr_values").alias("i", "a"))
              .select("tag_id", (F.col("i") + 1).cast("int").alias("seq"), F.col("a.text").alias("name"),
                      F.concat(F.lit("W"), F.col("a.attr_id").cast("string")).alias("code"),
                      code.alias("parent"), F.lit(1).alias("level")))
    rows = level0.unionByName(level1)
    return rows.withColumn("line", _quoted_line(F.col("name"), F.col("code"), F.col("parent"),
                                                F.col("level").cast("string")))


def protect(value: F.Column, key_b64: str) -> F.Column:
    """Base64 of AES-128-ECB with PKCS#5 padding over the UTF-8 text."""
    enc = F.aes_encrypt(value, F.unbase64(F.lit(key_b64)), F.lit("ECB"), F.lit("PKCS"))
    return F.regexp_replace(F.base64(enc), r"[\r\n]", "")


def restore(token: F.Column, key_b64: str) -> F.Column:
    """Inverse of :func:`protect`; null when the token does not decrypt."""
    raw = F.try_aes_decrypt(F.unbase64(token), F.unbase64(F.lit(key_b64)), F.lit("ECB"), F.lit("PKCS"))
    return raw.cast("string")


def _id_type() -> F.Column:
    types = F.create_map(*[x for k, v in ID_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return types[F.col("source")]


def audience_export(spark: SparkSession, root: str, key_b64: str = DEMO_KEY_B64) -> DataFrame:
    """Accepted audience rows as (id type, encrypted id, W-prefixed tag codes, line)."""
    aud = table(spark, root, "audience").where(_id_type().isNotNull())
    tags = F.coalesce(F.array_join(F.transform("taglist", lambda t: F.concat(F.lit("W"), t["attr_id"].cast("string"))),
                                   ","), F.lit(""))
    out = aud.select(_id_type().alias("id_type"), protect(F.col("value"), key_b64).alias("encrypted_id"),
                     tags.alias("tags"))
    return out.withColumn("line", _quoted_line(F.col("id_type"), F.col("encrypted_id"), F.col("tags")))


def audience_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Audience rows whose source code is not a known id type."""
    return table(spark, root, "audience").where(_id_type().isNull()).select("source", "value")


# Expected results in DuckDB SQL over the input tables.
TAG_COUNTS_SQL = r"""
WITH a AS (
  SELECT source, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v, unnest(list_distinct(list_transform(taglist, lambda t: t.attr_id))) AS attr_id
  FROM audience WHERE source IN (0, 1, 4, 5, 6)
), ids AS (SELECT attr_id, count(DISTINCT (source, v)) AS ids FROM a WHERE attr_id IS NOT NULL GROUP BY attr_id),
o AS (SELECT x.attr_id, list_sort(list(DISTINCT tag_id)) AS tags
      FROM (SELECT tag_id, unnest(attr_values) AS x FROM tag_catalog) GROUP BY x.attr_id)
SELECT ids.attr_id, ids.ids, coalesce(o.tags, []) AS tags FROM ids LEFT JOIN o USING (attr_id)
"""

TAXONOMY_SQL = r"""
WITH r AS (
  SELECT tag_id, 0 AS seq, regexp_replace(tag_name, '^\s+|\s+$', '', 'g') AS name, 'W' || tag_id AS code,
         'W001' AS parent, 0 AS level
  FROM tag_catalog
  UNION ALL
  SELECT tag_id, i AS seq, attr_values[i].text, 'W' || attr_values[i].attr_id, 'W' || tag_id, 1
  FROM (SELECT tag_id, attr_values, unnest(range(1, len(attr_values) + 1)) AS i FROM tag_catalog
        WHERE attr_values IS NOT NULL)
)
SELECT tag_id, CAST(seq AS INTEGER) AS seq, name, code, parent, CAST(level AS INTEGER) AS level,
       concat_ws(',', '"' || name || '"', '"' || code || '"', '"' || parent || '"', '"' || level || '"') AS line
FROM r
"""


def run_taxonomy_export(spark: SparkSession, root: str, path: str) -> None:
    """The taxonomy lines as one gzip-compressed text file."""
    from tributary.sinks.files import write_text
    rows = taxonomy(spark, root).orderBy("tag_id", "seq")
    write_text(rows, path, "line", compression="gzip", single_file=True)


def run_audience_export(spark: SparkSession, root: str, path: str, quarantine_path: str,
                        key_b64: str = DEMO_KEY_B64) -> None:
    """Compressed export lines, and rejected rows with their source code in a quarantine table."""
    from tributary.sinks.files import write_text
    write_text(audience_export(spark, root, key_b64), path, "line", compression="gzip")
    audience_rejected(spark, root).write.mode("overwrite").parquet(quarantine_path)
