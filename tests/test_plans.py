"""Plan checks: filters reach the scan, columns are pruned, Python runs only where a
job needs it, and no large input is funnelled through a single partition."""

from __future__ import annotations

import re

import pytest

from tributary.plans.oracle import CHECKS

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDTF|"
                          r"FlatMapGroupsInPandasWithState|MapInArrow")
# Jobs whose work is per-row or per-partition Python by design.
PYTHON_JOBS = {"udf_scalar", "udf_table", "udf_aggregate", "udf_partition", "udf_pipe"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_no_python_where_expressions_do(spark, data_dir, name):
    _, job = CHECKS[name]
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    if name not in PYTHON_JOBS:
        assert not PYTHON_NODES.search(plan), plan


def test_topic_filter_and_pruning_reach_the_scan(spark, data_dir):
    from tributary.plans import traffic
    plan = _plan(traffic.extract(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(topic,monitor_flow)" in plan
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "headers" not in scan and "key" not in scan.split("ReadSchema")[1]


def test_two_level_scans_do_not_use_single_partition_windows(spark, data_dir):
    from tributary.plans import ledger, sensors, traffic
    for df in (traffic.monitor_transitions(spark, f"{data_dir}/sf0.001"),
               sensors.running_max_by(spark, f"{data_dir}/sf0.001"),
               ledger.refund_matching(spark, f"{data_dir}/sf0.001")):
        plan = _plan(df)
        big_windows = [ln for ln in plan.splitlines() if "Window [" in ln and "_blk" not in ln]
        assert not big_windows, big_windows


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_ignore_partition_count(spark, data_dir, partitions):
    from tributary.plans import coupons, ledger, sensors
    root = f"{data_dir}/sf0.001"
    jobs = [ledger.refund_matching, sensors.count_window, coupons.json_batches, sensors.random_split]
    base = [sorted(tuple(r) for r in j(spark, root).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = [sorted(tuple(r) for r in j(spark, root).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again
