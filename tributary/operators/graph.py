"""Property-graph operators on vertex and edge DataFrames.

Vertices are ``(id, ...attributes)``, edges ``(src, dst, ...attributes)``, a
directed multigraph with 64-bit ids. Iterative algorithms run as loops of joins
and aggregations; each round's state is checkpointed to the shared checkpoint
folder so the plan stays small, and only emptiness or change counts reach the
driver. Loops run until a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tributary.session import shared_dir


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex id plus every edge endpoint."""
    return (vertices.select("id")
            .unionByName(edges.select(F.col("src").alias("id")))
            .unionByName(edges.select(F.col("dst").alias("id")))
            .distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every endpoint; parallel edges count each time."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    d = ends.groupBy(F.col("e.id").alias("id")).agg(F.sum("e.i").cast("long").alias("in_degree"),
                                                     F.sum("e.o").cast("long").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str]) -> DataFrame:
    """Each edge with both endpoints' attributes; unknown endpoints get nulls."""
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def subgraph(vertices: DataFrame, edges: DataFrame, vpred, epred) -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``vpred``; edges passing ``epred`` whose both ends pass."""
    kept = vertices.where(vpred)
    ids = kept.select("id")
    e = (edges.where(epred)
         .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, e


def _keep(df: DataFrame) -> DataFrame:
    """Checkpoint a round's state to the shared folder: it cuts the plan's lineage,
    which would otherwise grow with every round, and survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _signature(df: DataFrame, cols: list[str]) -> tuple:
    """Row count and an order-free hash sum: equal sets give equal signatures."""
    r = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()
    return (r[0], r[1])


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest id of each vertex's weakly connected component.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014) turn
    the edge set into stars around each component's smallest id in O(log^2 n)
    rounds; every round is two aggregations and two joins, and the loop ends when
    a round leaves the edge set unchanged."""
    e = _keep(edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
              .where(F.col("u") != F.col("v")).distinct())
    sig = _signature(e, ["u", "v"])
    while True:
        # Large star: link every larger neighbour of u to the least id around u.
        sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (sym.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v")).distinct())
        # Small star: link u and its smaller neighbours to the least of them.
        m2 = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(m2, "v")
                 .select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("p"))
                 .select(F.least("p.a", "p.b").alias("u"), F.greatest("p.a", "p.b").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        e = _keep(small)
        new_sig = _signature(e, ["u", "v"])
        if new_sig == sig:
            labels = (e.select(F.col("v").alias("id"), F.col("u").alias("c"))
                      .unionByName(e.select(F.col("u").alias("id"), F.col("u").alias("c")))
                      .groupBy("id").agg(F.min("c").alias("component")))
            return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        sig = new_sig


def page_rank(ids: DataFrame, edges: DataFrame, damping: float = 0.85, within: float = 0.001, steps: int = 4) -> DataFrame:
    """Rank of each vertex: ``1 - damping`` plus ``damping`` times what its followers pass
    on, where each vertex shares its rank equally among its outgoing edges. The ranks are
    within the share ``within`` of the exact solution.

    A rank is the sum of what arrives over paths of no, one, two and more edges; each step
    adds the ``gain`` of one more edge. What a vertex passes to itself is summed at once, in
    its ``start``. Soon all gains shrink by nearly the same factor, ``shrink``, so the gains
    still to come are added as the rest of a geometric series. The loop ends when that is
    close enough: with ``rest = shrink / (1 - shrink)``, the sum ``rank + 2 * rest * gain`` is
    at most twice the estimated rank, and it bounds the error for each vertex once a step
    takes more from it than the estimate is off. State is saved after every few ``steps``."""
    base = 1 - damping
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    # Parallel edges are one edge that passes on more.
    e = _keep(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(out, "src")
              .select("src", "dst", (damping * F.col("n") / F.col("out")).alias("share")).repartition("src"))
    loops = e.where("src = dst").select(F.col("src").alias("id"), (base / (1 - F.col("share"))).alias("start"))
    e = e.where("src != dst")
    start = F.coalesce("start", F.lit(base))
    state = _keep(ids.join(loops, "id", "left")
                  .select("id", start.alias("start"), start.alias("rank"), start.alias("gain"), start.alias("before")))
    while True:
        for _ in range(steps):
            passed = (state.where("gain > 0").join(e, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("to"))
                      .agg(F.sum(F.col("gain") * F.col("share")).alias("passed")))
            gain = F.coalesce(F.col("passed") * F.col("start") / base, F.lit(0.0))
            state = state.join(passed, F.col("id") == F.col("to"), "left").select(
                "id", "start", (F.col("rank") + gain).alias("rank"), gain.alias("gain"), F.col("gain").alias("before"))
        state = _keep(state)
        now, earlier = state.agg(F.sum(F.col("gain") / F.col("start")), F.sum(F.col("before") / F.col("start"))).first()
        shrink = now / earlier if earlier else 0.0
        off = F.abs(F.col("gain") - shrink * F.col("before"))
        taken = (1 - shrink) * (F.col("start") - F.col("gain")) + 2 * shrink * (F.col("before") - F.col("gain"))
        if state.where(off > within / (2 + 2 * within) * taken).isEmpty():
            return state.select("id", (F.col("rank") + shrink / (1 - shrink) * F.col("gain")).alias("rank"))


def shortest_paths(ids: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Least total weight of a directed path from ``source``; null when unreachable.

    Bellman-Ford over a frontier: only vertices whose distance fell in the last
    round relax their out-edges. Weights must be positive."""
    # Edges are hash-partitioned by source once; the checkpoint keeps that layout, so
    # each round shuffles only the frontier to meet them.
    e = _keep(edges.groupBy("src", "dst").agg(F.min("weight").cast("long").alias("w")).repartition("src"))
    spark = ids.sparkSession
    # State: best distance so far per reached vertex, and whether it fell this round.
    state = spark.createDataFrame([(source, 0, True)], "id long, d long, changed boolean")
    while True:
        frontier = state.where("changed")
        cand = (frontier.join(e, frontier["id"] == e["src"])
                .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("d") + F.col("w")).alias("nd")))
        merged = state.select("id", "d").join(cand, "id", "full")
        improves = F.col("nd").isNotNull() & (F.col("d").isNull() | (F.col("nd") < F.col("d")))
        state = _keep(merged.select("id", F.when(improves, F.col("nd")).otherwise(F.col("d")).alias("d"),
                                    improves.alias("changed")))
        if state.where("changed").isEmpty():
            return ids.join(state.select("id", F.col("d").alias("distance")), "id", "left")


def longest_paths(ids: DataFrame, dag_edges: DataFrame) -> DataFrame:
    """For each vertex of a DAG, the most hops on a path ending there and the start
    of such a path (smallest id on ties); 0 hops and itself when nothing enters it.

    Vertices whose best (hops, origin) changed in a round push it along their
    out-edges in the next one, so the number of rounds is the longest path plus one.
    Edges with a cycle raise an error, once a path has more hops than there are vertices."""
    most = ids.count()
    rounds = 0
    e = _keep(dag_edges.select("src", "dst").distinct().repartition("src"))
    # State: best (hops, origin) per vertex, and whether it improved this round.
    state = _keep(ids.select("id", F.lit(0).alias("hops"), F.col("id").alias("origin"), F.lit(True).alias("changed")))
    while True:
        rounds += 1
        if rounds > most + 1:
            raise ValueError("the edges have a cycle, so there is no longest path")
        frontier = state.where("changed")
        cand = (frontier.join(e, frontier["id"] == e["src"])
                .groupBy(F.col("dst").alias("id"))
                .agg(F.max(F.struct((F.col("hops") + 1).alias("hops"), (-F.col("origin")).alias("neg"))).alias("c")))
        merged = state.select("id", "hops", "origin").join(cand, "id", "left")
        ch, co = F.col("c.hops"), -F.col("c.neg")
        improves = ch.isNotNull() & ((ch > F.col("hops")) | ((ch == F.col("hops")) & (co < F.col("origin"))))
        state = _keep(merged.select("id", F.when(improves, ch).otherwise(F.col("hops")).alias("hops"),
                                    F.when(improves, co).otherwise(F.col("origin")).alias("origin"),
                                    improves.alias("changed")))
        if state.where("changed").isEmpty():
            return state.select("id", F.col("hops").cast("int").alias("hops"), "origin")
