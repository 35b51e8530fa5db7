"""Wide-column table operations over a long table of cells.

A cell is ``(rowkey, family, qualifier, value, version)``; a row is every cell of
one row key and a column is ``family:qualifier``. A read sees the greatest version
of each cell. Changes return a new cells DataFrame (or new cells to append), which a
stored table then takes as its new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

CELL = ["rowkey", "family", "qualifier"]
CELLS = "rowkey string, family string, qualifier string, value string, version long"


def latest(cells: DataFrame) -> DataFrame:
    """The visible value of each cell: its greatest version."""
    return (cells.groupBy(*CELL)
            .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version")))


def changed_since(cells: DataFrame, version: int) -> DataFrame:
    """Cells whose visible value differs from the one they had at ``version``, with both
    values and the version of the newer one; a new cell had none."""
    old = F.col("version") <= version
    both = cells.groupBy(*CELL).agg(F.max_by(F.when(old, F.col("value")), F.when(old, F.col("version"))).alias("before"),
                                    F.max_by("value", "version").alias("after"), F.max("version").alias("changed_ms"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def column_values(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(rowkey, value)`` of one column's visible cells."""
    c = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return c.groupBy("rowkey").agg(F.max_by("value", "version").alias("value"))


def rows_as_maps(cells: DataFrame) -> DataFrame:
    """One row per row key: lower-cased qualifier -> visible value, family dropped.

    When two cells share a lower-cased qualifier, the greater version wins, then
    family ``cf``. Both aggregations group by row key first, so one shuffle serves both."""
    c = cells.repartition("rowkey").withColumn("q", F.lower("qualifier"))
    order = F.struct("version", (F.col("family") == "cf").alias("is_cf"), "family", "qualifier")
    per_q = c.groupBy("rowkey", "q").agg(F.max_by("value", order).alias("value"))
    return per_q.groupBy("rowkey").agg(F.map_from_entries(F.collect_list(F.struct("q", "value"))).alias("cells"))


def filter_value(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """Row keys whose visible ``family:qualifier`` equals ``value`` or that lack the column."""
    keys = cells.select("rowkey").distinct()
    col = column_values(cells, family, qualifier)
    return (keys.join(col, "rowkey", "left")
            .where(F.col("value").isNull() | (F.col("value") == value)))


def get(cells: DataFrame, keys: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """For each distinct requested key, the visible value of each column or null."""
    wanted = F.struct(F.col("family"), F.col("qualifier")).isin(
        [F.struct(F.lit(f), F.lit(q)) for f, q in columns])
    c = cells.where(wanted).join(keys.select("rowkey").distinct(), "rowkey", "left_semi")
    vals = c.groupBy("rowkey").agg(*[
        F.max_by(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value")),
                 F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("version"))).alias(q)
        for f, q in columns])
    return keys.select("rowkey").where(F.col("rowkey").isNotNull()).distinct().join(vals, "rowkey", "left")


def exists(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct requested key, whether any cell has it; a null key is false."""
    present = cells.select("rowkey").distinct().withColumn("exists", F.lit(True))
    req = keys.select("rowkey").distinct()
    return (req.join(present, "rowkey", "left")
            .select("rowkey", F.coalesce("exists", F.lit(False)).alias("exists")))


def key_search(cells: DataFrame, text: str, family: str, qualifier: str) -> DataFrame:
    """Visible values of a column for row keys containing ``text``, ignoring case."""
    hit = cells.where(F.lower("rowkey").contains(text.lower()))
    return column_values(hit, family, qualifier)


def delete_row_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Cells left after removing whole rows with ``start <= rowkey < stop`` (text order)."""
    return cells.where(~((F.col("rowkey") >= start) & (F.col("rowkey") < stop)))


def delete_column(cells: DataFrame, family: str, qualifier: str, rowkey: str | None = None) -> DataFrame:
    """Remove a column: with ``rowkey``, only that row's newest version (an older one
    becomes visible); without, every version in every row."""
    is_col = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    if rowkey is None:
        return cells.where(~is_col)
    target = is_col & (F.col("rowkey") == rowkey)
    newest = cells.where(target).agg(F.max("version").alias("_v"))
    # One row: the newest version of the targeted cell.
    marked = cells.crossJoin(F.broadcast(newest))
    return marked.where(~(target & (F.col("version") == F.col("_v")))).drop("_v")


def put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """The table with new cells added; a newer version shadows the old one on read."""
    return cells.unionByName(puts.select(*CELL, "value", "version"))


def apply_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after an ordered log of puts and row deletes.

    A change has ``rowkey``, its ``place`` in the log and ``deleted``; a put also has
    ``family``, ``qualifier``, ``value`` and ``version``. A delete removes the row's cells
    that are there by then, and later puts may create it anew. A put replaces the cell
    whatever its version, so applying a log twice gives the same table."""
    deletes = changes.where("deleted").groupBy("rowkey").agg(F.max("place").alias("gone"))
    puts = changes.where("NOT deleted").groupBy(*CELL).agg(F.max_by(F.struct("value", "version"), "place").alias("put"),
                                                         F.max("place").alias("place"))
    puts = puts.join(deletes, "rowkey", "left").where("gone IS NULL OR place > gone").select(*CELL, "put.value", "put.version")
    left = cells.join(deletes, "rowkey", "left_anti").join(puts, CELL, "left_anti")
    return left.select(*CELL, "value", "version").unionByName(puts)
