"""Read the input tables of a data folder by name.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Callers select the
columns they need right after reading so that the scan prunes the rest; filters
and projections pass through the spreading step below down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import prepare


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")
