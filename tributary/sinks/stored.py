"""A stored table that changes in place: readers always see its latest complete version.

Plain files can't be updated, so a change writes the whole new version beside the old one
and then switches the table to it with one row in its list of versions. A run that fails
before the switch leaves the table as it was. Old versions stay until their owner removes
them, as readers may still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.session import scratch_path

VERSIONS = "version long, folder string"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


class StoredTable:
    """The table kept under ``path``, which all executors must reach."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _latest(self) -> tuple[int, str | None]:
        top = read_if_there(self.spark, f"{self.path}/versions", VERSIONS).agg(F.max(F.struct("version", "folder"))).first()[0]
        return (top["version"], top["folder"]) if top else (0, None)

    def rows(self) -> DataFrame:
        _, folder = self._latest()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which may be computed from the table itself, its content."""
        version, _ = self._latest()
        folder = f"rows-{version + 1}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(version + 1, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def change(self, how: Callable[[DataFrame], DataFrame]) -> None:
        self.replace(how(self.rows()))


def new_table(rows: DataFrame, name: str) -> StoredTable:
    """A table of its own in the cluster's shared folder, holding ``rows``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    table = StoredTable(rows.sparkSession, scratch_path(rows.sparkSession, name), schema)
    table.replace(rows)
    return table
