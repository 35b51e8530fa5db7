"""Change logs, earlier states, item lists, ranks and loops, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from tributary.operators import graph, wide
from tributary.operators.loops import feed_back
from tributary.plans import catalogue, traffic, user_mirror, visits
from tributary.sinks.stored import StoredTable

LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def record(topic: str, offset: int, value: str | None, key: str | None = None, second: int = 0) -> tuple:
    """A broker record made up for the test."""
    return (topic, 0, offset, dt.datetime(2026, 3, 2, 0, 0, second), key and key.encode(), value and value.encode())


def stored_log(spark, scratch: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/broker_log.parquet")
    return scratch


def test_user_changes_apply_in_order(spark, scratch):
    rows = [record("user_profile", 1, '{"name":"Ann","birthday":null,"channel":7}', "u1", 1),
            record("user_profile", 2, '{"name":"Bob"}', "u2", 2), record("user_profile", 3, None, "u2", 3),
            record("user_profile", 4, '{"channel":"web"}', "u2", 4), record("user_profile", 5, '{"name":"An"}', "u1", 5),
            record("user_profile", 6, '{"name":"cut', "u1", 6), record("user_profile", 7, '{"name":"no key"}', None, 7)]
    log = spark.createDataFrame(rows, LOG)
    table = StoredTable(spark, f"{scratch}/users", wide.CELLS)
    ms = 1772409600000
    want = [("u1", "cf", "birthday", "", ms + 1000), ("u1", "cf", "name", "An", ms + 5000), ("u2", "cf", "channel", "web", ms + 4000)]
    for _ in range(2):
        user_mirror.apply_user_log(table, log)
        assert sorted(map(tuple, table.rows().collect())) == want


def test_cells_compared_with_an_earlier_moment(spark):
    cells = spark.createDataFrame([("r", "cf", "a", "1", 5), ("r", "cf", "a", "2", 15), ("r", "cf", "b", "1", 5), ("r", "cf", "b", "1", 15),
                                   ("r", "cf", "c", "", 11), ("r", "cf", "d", "x", 10)], wide.CELLS)
    got = sorted(map(tuple, wide.changed_since(cells, 10).collect()))
    assert got == [("r", "cf", "a", "1", "2", 15), ("r", "cf", "c", None, "", 11)]


def test_plates_at_two_monitors_within_a_minute(spark, scratch):
    passes = [("B", "c1", 0), ("A", "c1", 60), ("A", "c1", 60), ("C", "c1", 121), ("B", "c2", 5), ("A", "c2", 5), ("A", "c2", 6)]
    start = dt.datetime(2026, 3, 2, 10)
    root = stored_log(spark, scratch, [record("monitor_flow", i, f"'{m}','x','{c}','r','{start + dt.timedelta(seconds=s)}','k','50'")
                                       for i, (m, c, s) in enumerate(passes)])
    got = sorted((r.car_id, r.first_monitor, r.first_time.second, r.second_monitor) for r in traffic.cloned_plates(spark, root).collect())
    assert got == [("c1", "B", 0, "A"), ("c2", "A", 5, "B"), ("c2", "B", 5, "A")]


def test_visits_read_only_their_days(spark, scratch):
    day = 86_400_000
    tracks = [('{"customerId":"x","cityName":"P"}', day), ('{"customerId":"x","cityName":"P"} ', day + 5), ('{"customerId":"y","cityName":"P"}', 2 * day),
              ('{"cityName":null}', day), ("{cut", day), ('{"customerId":"z","cityName":"P"}', 3 * day)]
    spark.createDataFrame(tracks, "member string, score long").write.parquet(f"{scratch}/location_tracks.parquet")
    spark.createDataFrame([("N", "P"), ("N", "P"), ("M", "P"), (None, "P")], "province string, city string").write.parquet(f"{scratch}/city_dim.parquet")
    report = visits.visits_by_day(spark, scratch, "1970-01-02", "1970-01-03")
    first, second = dt.date(1970, 1, 2), dt.date(1970, 1, 3)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        [(first, "N", "P", 2, 1), (first, "M", "P", 2, 1), (first, None, None, 1, 0), (second, "N", "P", 1, 1), (second, "M", "P", 1, 1)], key=str)
    assert "PartitionFilters: [isnotnull(day" in report._jdf.queryExecution().executedPlan().toString()


def test_ranks_solve_the_equation(spark, data_dir):
    edges = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (4, 1), (6, 1)]
    ids = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    got = {r.id: r["rank"] for r in graph.page_rank(ids, spark.createDataFrame(edges, "src long, dst long")).collect()}
    passed = np.zeros((6, 6))
    for a, b in edges:
        passed[b - 1, a - 1] += 0.85 / sum(x == a for x, _ in edges)
    exact = np.linalg.solve(np.eye(6) - passed, np.full(6, 0.15))
    assert all(abs(got[i + 1] - x) <= 0.001 * x for i, x in enumerate(exact))


def test_ranks_settle_soon_beside_a_hub(spark, monkeypatch):
    """A vertex that all others follow has a rank of hundreds, and follows only itself."""
    saves, keep = [], graph._keep
    monkeypatch.setattr(graph, "_keep", lambda df: saves.append(1) or keep(df))
    n = 1000
    edges = [(0, 0)] + [(i, to) for i in range(1, n) for to in (0, (7 * i + 1) % n, (13 * i + 5) % n)]
    ids = spark.range(n)
    got = {r.id: r["rank"] for r in graph.page_rank(ids, spark.createDataFrame(edges, "src long, dst long")).collect()}
    passed = np.zeros((n, n))
    for a, b in edges:
        passed[b, a] += 0.85 / (3 if a else 1)
    exact = np.linalg.solve(np.eye(n) - passed, np.full(n, 0.15))
    assert exact[0] > 100 and all(abs(got[i] - x) <= 0.001 * x for i, x in enumerate(exact))
    assert len(saves) <= 8


def test_loop_with_two_different_steps(spark):
    rows = spark.createDataFrame([(1, 3, 0), (2, 0, 0), (3, -2, 0), (4, None, 0), (5, 12, 0)], "id int, v int, turns int")
    count = F.col("turns") + 1
    down = feed_back(rows, lambda r: r.select("id", F.when(F.col("v") > 0, F.col("v") - 1).otherwise(F.col("v")).alias("v"), count.alias("turns")), F.col("v") > 0)
    assert sorted(map(tuple, down.collect())) == [(1, 0, 3), (2, 0, 1), (3, -2, 1), (4, None, 1), (5, 0, 12)]
    # Halve even numbers until an odd one or zero is left; odd and missing rows go at once.
    even = (F.col("v") % 2 == 0) & (F.col("v") != 0)
    halved = feed_back(rows.where(even), lambda r: r.select("id", (F.col("v") / 2).cast("int").alias("v"), count.alias("turns")), even)
    assert sorted(map(tuple, halved.collect())) == [(3, -1, 1), (5, 3, 2)]


def test_calendar_of_an_order(spark, scratch):
    # 2 August 1998 was a Sunday, and 22 July a Wednesday.
    spark.createDataFrame([(1, dt.datetime(1998, 7, 22, 9))], "o_orderkey long, o_orderdate timestamp").write.parquet(f"{scratch}/orders.parquet")
    r = catalogue.calendar_enrich(spark, scratch).first()
    assert (r.day, r.day_key, r.hour, r.days_before_as_of, r.weeks_before_as_of) == ("1998-07-22", "19980722", "09", 11, 1)
    assert [r.week_monday, r.week_sunday, r.yesterday, r.last_week_monday, r.last_week_sunday] == [
        dt.date(1998, 7, d) for d in (20, 26, 21, 13, 19)]
