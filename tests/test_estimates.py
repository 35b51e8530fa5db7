"""Approximate jobs stay within their stated error on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.plans import sensors, traffic


def test_sample_mean_covers_and_collapses(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    r = spark.read.parquet(f"{root}/sensor_readings.parquet").where("temperature IS NOT NULL")
    exact = {k: (m, n) for k, m, n in r.groupBy("sensor_id").agg(F.avg("temperature"), F.count("*")).collect()}
    est = sensors.approx_mean(spark, root).collect()
    big = [e for e in est if exact[e["sensor_id"]][1] >= 30]
    covered = sum(1 for e in big if e["low"] <= exact[e["sensor_id"]][0] <= e["high"])
    assert big and covered >= 0.9 * len(big)
    assert all(e["low"] <= e["estimate"] <= e["high"] and e["sampled"] >= 1 for e in est)
    full = sensors.approx_mean(spark, root, fraction=1.0).collect()
    assert all(abs(e["estimate"] - exact[e["sensor_id"]][0]) <= 1e-9 * max(1.0, abs(e["estimate"])) for e in full)
    width = {e["sensor_id"]: e["high"] - e["low"] for e in est}
    wider = {e["sensor_id"]: e["high"] - e["low"] for e in sensors.approx_mean(spark, root, fraction=0.5).collect()}
    assert sum(wider.values()) < sum(width.values())


def test_distinct_sensors_per_hour_within_15_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    r = spark.read.parquet(f"{root}/sensor_readings.parquet")
    hour = F.timestamp_seconds(F.floor(F.col("epoch_s") / 3600) * 3600)
    exact = {h: n for h, n in r.groupBy(hour).agg(F.count_distinct("sensor_id")).collect()}
    est = {h: n for h, n in sensors.approx_distinct(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.15 * exact[h] for h in exact)


def test_speed_percentiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = traffic.speed_percentiles(spark, root).collect()
    sample = sorted(got, key=lambda r: -r["passes"])[:20]
    # Exact speeds of the busiest monitor-hours, from the batch parse of the same lines.
    lines = traffic.camera_lines(spark, root).where(F.col("text").isNotNull())
    parts = traffic.camera.parse_rows(lines, [], F.col("text"), traffic.camera.long_enough)
    speeds = parts.select(F.get("parts", 0).alias("m"), F.date_trunc("hour", traffic.camera.event_time(F.col("parts")))
                          .alias("h"), traffic.camera.speed_int(F.col("parts")).alias("s")) \
        .where(F.col("h").isNotNull() & F.col("s").between(0, 1000))
    for row in sample:
        vals = sorted(r[0] for r in speeds.where((F.col("m") == row["monitor_id"]) & (F.col("h") == row["hour"]))
                      .select("s").collect())
        n = len(vals)
        assert n == row["passes"]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)
