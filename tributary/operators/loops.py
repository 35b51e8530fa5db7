"""Rows that go through a step again and again until they are done."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame

from tributary.session import shared_dir


def feed_back(rows: DataFrame, step: Callable[[DataFrame], DataFrame], again: Column) -> DataFrame:
    """Put ``rows`` through ``step``; results for which ``again`` holds go through it once
    more, all others leave the loop. Returns those that left.

    The step may change, drop or add rows but keeps the columns. A result whose test is
    null leaves. Each turn's rows are checkpointed in the shared folder, and only whether
    any are left reaches the driver."""
    shared_dir(rows.sparkSession)
    left = []
    while True:
        rows = step(rows).withColumn("again_", again).checkpoint(eager=True)
        left.append(rows.where("again_ IS NOT TRUE").drop("again_"))
        rows = rows.where("again_").drop("again_")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, left)
