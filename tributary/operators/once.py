"""Evaluate expensive derived columns once per row.

The optimizer moves filters below the projections that define the columns they
test, copying the column's expression into the filter; for a parse (JSON, split
lines) that means parsing two or three times, and below a repartition it means
parsing in the scan's tasks. Columns computed here come out of a generator over a
one-element array, which filters cannot be moved below, so each expression runs
once, after the rows have been spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def compute_once(df: DataFrame, columns: Sequence[str | Column],
                 keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``df`` projected to ``columns`` (names or aliased expressions), keeping the
    rows where ``keep(row)`` holds; ``row`` is a struct of those columns."""
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    arr = F.array(row)
    if keep is not None:
        arr = F.filter(arr, keep)
    return df.select(F.inline(arr))
