"""Order-dependent operators that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task. These operators also cut each key's rows into consecutive *blocks* (a
column that rises with the order, such as ``reading_id div 2**20`` or the day of
an event time). Each (key, block) is scanned on its own in parallel; a small
table with one row per (key, block) then carries the effect of earlier blocks
forward (a two-level prefix scan). The large side is shuffled once, by
(key, block); the joins back reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tributary.session import shared_dir

_BLK = "_blk"

_AGG = {
    "min": (F.min, lambda a, b: F.least(a, b)),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b),
}


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


_DEFAULTS = {"string": "", "boolean": False, "date": "1970-01-01", "timestamp": "1970-01-01 00:00:00"}


def _with_group(df: DataFrame, keys: Sequence[str], block: Column) -> tuple[DataFrame, list[str], list[str]]:
    """Add never-null grouping columns: (key is null, key or a default) per key, and the block.

    Grouping, windows and joins then all use plain equality on the same columns, so
    a join back to the scanned rows reuses their partitioning, and null keys form
    their own group as they do in a window."""
    types = dict(df.dtypes)
    d = df.withColumn(_BLK, F.coalesce(block, F.lit(0)).cast("long"))
    group = []
    for i, k in enumerate(keys):
        t = types[k]
        default = F.lit(_DEFAULTS.get(t, 0)).cast(t)
        d = d.withColumn(f"_n{i}", F.col(k).isNull()).withColumn(f"_c{i}", F.coalesce(F.col(k), default))
        group += [f"_n{i}", f"_c{i}"]
    return d, group, group + [_BLK]


def running(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column],
            value: Column, how: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = min, max or sum of ``value`` over the key's rows up to this one.

    Rows are ordered by ``order`` within each key; ``block`` must never fall as the
    order rises. With ``inclusive=False`` the row itself is left out. Nulls are
    ignored as in the SQL aggregate. Structs compare field by field, so ``max`` of
    ``struct(v, -seq)`` is a running arg-max where the earliest row wins ties.
    """
    return running_many(df, keys, block, order, [(value, how, out)], inclusive)


def running_many(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column],
                 aggs: Sequence[tuple[Column, str, str]], inclusive: bool = True) -> DataFrame:
    """Several running aggregates ``(value, how, out)`` in one two-level scan."""
    d, group, cell = _with_group(df, keys, block)
    for i, (value, _, _) in enumerate(aggs):
        d = d.withColumn(f"_v{i}", value)
    upper = 0 if inclusive else -1
    w = Window.partitionBy(*cell).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upper)
    local = d
    for i, (_, how, _) in enumerate(aggs):
        local = local.withColumn(f"_r{i}", _AGG[how][0](f"_v{i}").over(w))
    totals = d.groupBy(*cell).agg(*[_AGG[how][0](f"_v{i}").alias(f"_t{i}") for i, (_, how, _) in enumerate(aggs)])
    wb = Window.partitionBy(*group).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*cell, *[_AGG[how][0](f"_t{i}").over(wb).alias(f"_c{i}x")
                                   for i, (_, how, _) in enumerate(aggs)])
    res = local.join(carry, cell, "left")
    drop = list(cell)
    for i, (_, how, out) in enumerate(aggs):
        c, r = F.col(f"_c{i}x"), F.col(f"_r{i}")
        if how == "sum":
            result = F.coalesce(c, F.lit(0)) + F.coalesce(r, F.lit(0))
        else:
            result = F.when(c.isNull(), r).when(r.isNull(), c).otherwise(_AGG[how][1](c, r))
        res = res.withColumn(out, result)
        drop += [f"_v{i}", f"_r{i}", f"_c{i}x"]
    return res.drop(*drop)


def previous(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column],
             columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the key's preceding row.

    The first row of a key gets nulls. Ordering ties must be broken by ``order``.
    """
    order_cols = _cols(order)
    d, group, cell = _with_group(df, keys, block)
    w = Window.partitionBy(*cell).orderBy(*order_cols)
    local = d.withColumn("_rn", F.row_number().over(w))
    for c in columns:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = local.groupBy(*cell).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_last"))
    wb = Window.partitionBy(*group).orderBy(_BLK)
    carry = last.select(*cell, F.lag("_last").over(wb).alias("_carry"))
    res = local.join(carry, cell, "left")
    for c in columns:
        res = res.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    return res.drop(*cell, "_rn", "_carry", *[f"_lag_{c}" for c in columns])


def position(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column],
             out: str = "pos") -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in order within each key."""
    return running(df, keys, block, order, F.lit(1).cast("long"), "sum", out)


def global_index(df: DataFrame, order: Sequence[str | Column], out: str = "idx") -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... in a total order over the whole table.

    Range partitioning spreads the order over all tasks; each task numbers its
    sorted rows, and a table with one row per partition turns those local numbers
    into global ones. The order must have no ties.

    The numbered partitions are saved to the shared checkpoint folder first. Rows and
    partition sizes both come from that copy, as a second range partitioning would
    draw other boundaries.
    """
    order_cols = _cols(order)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    local = (ranged.withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    shared_dir(df.sparkSession)
    local = local.checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: a size bound known before the join.
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def min_in_recent(df: DataFrame, keys: Sequence[str], time_us: Column, span_us: int,
                  block_us: int, out: str) -> DataFrame:
    """Add ``out`` = least time among the key's rows in ``[t - span_us, t]``.

    Rows are cut into time blocks of ``block_us`` (at least ``span_us``); rows in
    the last ``span_us`` of a block are also copied into the next block, where
    they only serve as candidates. Each (key, block) is then an independent range
    window, so a hot key is spread over many tasks and the answer stays exact.
    """
    if block_us < span_us:
        raise ValueError("block_us must be at least span_us")
    keys = list(keys)
    d = df.withColumn("_t", time_us).withColumn(_BLK, F.floor(F.col("_t") / block_us)).withColumn("_own", F.lit(True))
    spill = (d.where(F.col("_t") >= (F.col(_BLK) + 1) * block_us - span_us)
             .select(*keys, "_t", (F.col(_BLK) + 1).alias(_BLK), F.lit(False).alias("_own")))
    both = d.unionByName(spill, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BLK).orderBy("_t").rangeBetween(-span_us, 0)
    return (both.withColumn(out, F.min("_t").over(w))
            .where(F.col("_own")).drop("_t", _BLK, "_own"))
