"""Follow-graph jobs: degrees, neighbourhoods, subgraphs, components and paths.

Vertices are people ``(id, name, age)``; edges are follows ``(src, dst, weight)``
meaning "src follows dst". Edges may be parallel, self-loops, or point at ids
missing from people; a handful of celebrities are followed by a large share of
all edges, which the aggregations absorb with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import graph
from tributary.sources.tables import table

# Constant added per merge of two parallel edges.
MERGE_BONUS = 100_000_000


def people(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "people").select("id", "name", "age")


def follows(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "follows").select("src", "dst", "weight")


def all_ids(spark: SparkSession, root: str) -> DataFrame:
    return graph.vertex_ids(people(spark, root), follows(spark, root))


def degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.degrees(follows(spark, root))


def balanced_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints whose in-degree equals their out-degree; ``degree`` is that count."""
    d = graph.degrees(follows(spark, root))
    return d.where(F.col("in_degree") == F.col("out_degree")).select("id", F.col("in_degree").alias("degree"))


def triplets(spark: SparkSession, root: str) -> DataFrame:
    t = graph.triplets(people(spark, root), follows(spark, root), ["name", "age"])
    return t.select("src", "src_name", "src_age", "dst", "dst_name", "dst_age", "weight")


def subgraph(spark: SparkSession, root: str, min_age: int = 18, min_weight: int = 5) -> DataFrame:
    """Adults and the follow edges of weight ``min_weight`` or more between them."""
    v, e = graph.subgraph(people(spark, root), follows(spark, root),
                          F.col("age") >= min_age, F.col("weight") >= min_weight)
    return (v.select(F.lit("vertex").alias("kind"), "id", F.lit(None).cast("long").alias("dst"),
                     F.lit(None).cast("int").alias("weight"))
            .unionByName(e.select(F.lit("edge").alias("kind"), F.col("src").alias("id"), "dst", "weight")))


def transition_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each edge weighted 1 / out-degree of its source; every vertex ranked 1.0."""
    e = follows(spark, root)
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return (e.join(out, "src")
            .select("src", "dst", (F.lit(1.0) / F.col("n")).alias("transition"), F.lit(1.0).alias("src_rank")))


def group_edges(spark: SparkSession, root: str, bonus: int = MERGE_BONUS) -> DataFrame:
    """Parallel edges merged pairwise as a + b + bonus."""
    return (follows(spark, root).groupBy("src", "dst")
            .agg((F.sum("weight") + F.lit(bonus) * (F.count(F.lit(1)) - 1)).cast("long").alias("weight")))


def neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Sorted ids each vertex follows and is followed by (empty lists, never null)."""
    e = follows(spark, root)
    empty = F.array().cast("array<bigint>")
    following = e.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("following"))
    followers = e.groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_list("src")).alias("followers"))
    return (all_ids(spark, root).join(following, "id", "left").join(followers, "id", "left")
            .select("id", F.coalesce("following", empty).alias("following"),
                    F.coalesce("followers", empty).alias("followers")))


def oldest_follower(spark: SparkSession, root: str) -> DataFrame:
    """For each vertex, its follower with the greatest known age (smallest id on ties)."""
    t = graph.triplets(people(spark, root), follows(spark, root), ["age"]).where(F.col("src_age").isNotNull())
    top = t.groupBy(F.col("dst").alias("id")).agg(F.max(F.struct("src_age", (-F.col("src")).alias("neg"))).alias("t"))
    return (all_ids(spark, root).join(top, "id", "left")
            .select("id", (-F.col("t.neg")).alias("follower_id"), F.col("t.src_age").alias("follower_age")))


def older_followers_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean age of each person's strictly older followers (per edge)."""
    t = graph.triplets(people(spark, root), follows(spark, root), ["age"])
    msgs = t.where(F.col("src_age").isNotNull() & F.col("dst_age").isNotNull() & (F.col("src_age") > F.col("dst_age")))
    return msgs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("older_followers"),
                                                      F.avg("src_age").alias("mean_age"))


def components(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_components(all_ids(spark, root), follows(spark, root))


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """Influence of each person by who follows them, within 0.1 % of the exact rank."""
    return graph.page_rank(all_ids(spark, root), follows(spark, root))


def shortest_paths(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    return graph.shortest_paths(all_ids(spark, root), follows(spark, root), source)


def longest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Longest hop counts over the acyclic part of the graph (edges with src < dst)."""
    dag = follows(spark, root).where(F.col("src") < F.col("dst"))
    return graph.longest_paths(all_ids(spark, root), dag)


# Expected results in DuckDB SQL over the input tables.
DEGREES_SQL = """
WITH e AS (SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows)
SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree, count(*) AS degree FROM e GROUP BY id
"""

BALANCED_SQL = """
WITH e AS (SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows),
d AS (SELECT id, sum(i)::BIGINT AS i, sum(o)::BIGINT AS o FROM e GROUP BY id)
SELECT id, i AS degree FROM d WHERE i = o
"""

TRIPLETS_SQL = """
SELECT f.src, s.name AS src_name, s.age AS src_age, f.dst, d.name AS dst_name, d.age AS dst_age, f.weight
FROM follows f LEFT JOIN people s ON s.id = f.src LEFT JOIN people d ON d.id = f.dst
"""

SUBGRAPH_SQL = """
WITH v AS (SELECT id FROM people WHERE age >= 18)
SELECT 'vertex' AS kind, id, CAST(NULL AS BIGINT) AS dst, CAST(NULL AS INTEGER) AS weight FROM v
UNION ALL
SELECT 'edge', src, dst, weight FROM follows
WHERE weight >= 5 AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
"""

TRANSITION_SQL = """
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS transition, 1.0 AS src_rank FROM follows
"""

GROUP_EDGES_SQL = """
SELECT src, dst, CAST(sum(weight) + 100000000 * (count(*) - 1) AS BIGINT) AS weight FROM follows GROUP BY src, dst
"""

_IDS = """
WITH ids AS (SELECT id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows)
"""

NEIGHBORS_SQL = _IDS + """
, a AS (SELECT src AS id, list_sort(list(dst)) AS following FROM follows GROUP BY src),
b AS (SELECT dst AS id, list_sort(list(src)) AS followers FROM follows GROUP BY dst)
SELECT ids.id, coalesce(a.following, []) AS following, coalesce(b.followers, []) AS followers
FROM ids LEFT JOIN a USING (id) LEFT JOIN b USING (id)
"""

OLDEST_FOLLOWER_SQL = _IDS + """
, f AS (
  SELECT f.dst AS id, arg_max(f.src, (p.age, -f.src)) AS follower_id, max(p.age) AS follower_age
  FROM follows f JOIN people p ON p.id = f.src WHERE p.age IS NOT NULL GROUP BY f.dst
)
SELECT ids.id, f.follower_id, f.follower_age FROM ids LEFT JOIN f USING (id)
"""

OLDER_MEAN_AGE_SQL = """
SELECT f.dst AS id, count(*) AS older_followers, avg(s.age) AS mean_age
FROM follows f JOIN people s ON s.id = f.src JOIN people d ON d.id = f.dst
WHERE s.age > d.age GROUP BY f.dst
"""

COMPONENTS_SQL = _IDS + """
, sym AS (SELECT src AS u, dst AS v FROM follows UNION SELECT dst, src FROM follows)
, reach AS (
  SELECT id, component FROM (
    WITH RECURSIVE r(id, c) AS (
      SELECT id, id FROM ids
      UNION
      SELECT r.id, s.v FROM r JOIN sym s ON s.u = r.c
    )
    SELECT id, min(c) AS component FROM r GROUP BY id
  )
)
SELECT id, component FROM reach
"""


def mapped(spark: SparkSession, root: str) -> DataFrame:
    """New vertex and edge attributes on the same structure: names upper-cased and
    ages in months; edge weights scaled by ten. Rows carry ``kind``."""
    v = people(spark, root).select(F.lit("vertex").alias("kind"), "id", F.lit(None).cast("long").alias("dst"),
                                   F.upper("name").alias("label"), (F.col("age") * 12).cast("long").alias("value"))
    e = follows(spark, root).select(F.lit("edge").alias("kind"), F.col("src").alias("id"), "dst",
                                    F.lit(None).cast("string").alias("label"), (F.col("weight") * 10).cast("long")
                                    .alias("value"))
    return v.unionByName(e)


def reverse(spark: SparkSession, root: str) -> DataFrame:
    """Every follow edge flipped."""
    return follows(spark, root).select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")


def mask(spark: SparkSession, root: str, min_weight: int = 5) -> DataFrame:
    """Edges of the graph that also appear (as a src, dst pair) in its strong-edge
    subgraph, keeping the full graph's attributes."""
    e = follows(spark, root)
    strong = e.where(F.col("weight") >= min_weight).select("src", "dst").distinct()
    return e.join(strong, ["src", "dst"], "left_semi")


def join_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex joined with its out-degree: matched vertices get ``age + degree``,
    others keep their age; ids only in the degree table are ignored."""
    d = graph.degrees(follows(spark, root)).select("id", "out_degree")
    p = people(spark, root)
    return p.join(d, "id", "left").select(
        "id", "name", F.when(F.col("out_degree").isNotNull(), F.col("age") + F.col("out_degree"))
        .otherwise(F.col("age")).alias("age"))


def vertex_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Messages (edge weights) summed per known vertex id; ids missing from people
    are dropped before the merge."""
    e = follows(spark, root).select(F.col("dst").alias("id"), "weight")
    known = e.join(people(spark, root).select("id"), "id", "left_semi")
    return known.groupBy("id").agg(F.sum("weight").alias("total"))


def vertex_diff(spark: SparkSession, root: str) -> DataFrame:
    """Compared with the vertices' out-degrees: ids only in people (``minus``), and
    shared ids whose age differs from the degree, with the degree (``diff``)."""
    d = graph.degrees(follows(spark, root)).select("id", F.col("out_degree").cast("int").alias("value"))
    p = people(spark, root).select("id", F.col("age").alias("value"))
    minus = p.join(d, "id", "left_anti").select(F.lit("minus").alias("kind"), "id", "value")
    diff = (p.alias("a").join(d.alias("b"), "id")
            .where(~F.col("a.value").eqNullSafe(F.col("b.value")))
            .select(F.lit("diff").alias("kind"), "id", F.col("b.value").alias("value")))
    return minus.unionByName(diff)


REVERSE_SQL = "SELECT dst AS src, src AS dst, weight FROM follows"

MASK_SQL = """
SELECT * FROM follows f WHERE EXISTS (SELECT 1 FROM follows s WHERE s.weight >= 5 AND s.src = f.src AND s.dst = f.dst)
"""

_OUT_DEGREE = "WITH d AS (SELECT src AS id, count(*) AS out_degree FROM follows GROUP BY src)"

JOIN_VERTICES_SQL = _OUT_DEGREE + """
SELECT p.id, p.name, CASE WHEN d.out_degree IS NOT NULL THEN p.age + d.out_degree ELSE p.age END AS age
FROM people p LEFT JOIN d USING (id)
"""

VERTEX_AGGREGATE_SQL = """
SELECT dst AS id, sum(weight) AS total FROM follows WHERE dst IN (SELECT id FROM people) GROUP BY dst
"""

VERTEX_DIFF_SQL = """
WITH e AS (SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows),
d AS (SELECT id, CAST(sum(o) AS INTEGER) AS value FROM e GROUP BY id)
SELECT 'minus' AS kind, p.id, p.age AS value FROM people p WHERE p.id NOT IN (SELECT id FROM d)
UNION ALL
SELECT 'diff', p.id, d.value FROM people p JOIN d USING (id) WHERE p.age IS DISTINCT FROM d.value
"""

MAP_SQL = """
SELECT 'vertex' AS kind, id, CAST(NULL AS BIGINT) AS dst, upper(name) AS label, CAST(age * 12 AS BIGINT) AS value
FROM people
UNION ALL
SELECT 'edge', src, dst, NULL, CAST(weight * 10 AS BIGINT) FROM follows
"""


def build(spark: SparkSession, root: str) -> DataFrame:
    """The vertex table of the graph: every person plus every edge endpoint missing
    from people, which gets the default attributes (null name and age)."""
    return all_ids(spark, root).join(people(spark, root), "id", "left")


def filtered(spark: SparkSession, root: str, min_age: int = 30, min_weight: int = 5) -> DataFrame:
    """Triplets whose follower is at least ``min_age`` and whose weight is at least
    ``min_weight``."""
    t = triplets(spark, root)
    return t.where((F.col("src_age") >= min_age) & (F.col("weight") >= min_weight))


BUILD_SQL = _IDS + "SELECT ids.id, p.name, p.age FROM ids LEFT JOIN people p USING (id)"

FILTER_SQL = TRIPLETS_SQL + " WHERE s.age >= 30 AND f.weight >= 5"
