"""Repeatable random sampling and splitting.

Each row draws a uniform number from a hash of the seed and its identifying
columns, so the draw does not depend on partitioning, task retries or row order:
the same seed on the same input always selects the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

_SCALE = float(1 << 53)


def uniform(seed: int, id_cols: Sequence[str]) -> Column:
    """A number in [0, 1) drawn from the seed and the row's identifying columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return F.shiftrightunsigned(h, 11).cast("double") / _SCALE


def sample_fraction(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, id_cols) < fraction)


def sample_by_key(df: DataFrame, key: str, fractions: Mapping[str, float], default: float, seed: int,
                  id_cols: Sequence[str]) -> DataFrame:
    """Stratified sample: each row is kept with the fraction of its key."""
    table = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    fraction = F.coalesce(table[F.col(key)], F.lit(float(default)))
    return df.where(uniform(seed, id_cols) < fraction)


def sample_exact(df: DataFrame, n: int, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows without replacement: the n smallest draws.

    Each task keeps only its own n smallest before the final merge, so the shuffle
    moves at most n rows per task."""
    u = uniform(seed, id_cols)
    return df.orderBy(u, *[F.col(c) for c in id_cols]).limit(n)


def split_parts(df: DataFrame, weights: Sequence[float], seed: int, id_cols: Sequence[str],
                out: str = "part") -> DataFrame:
    """Assign every row to exactly one part 0..k-1 with probability weight / total."""
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    u = uniform(seed, id_cols)
    expr = None
    acc = 0.0
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        expr = F.when(u < acc, i) if expr is None else expr.when(u < acc, i)
    last = len(weights) - 1
    expr = F.lit(last) if expr is None else expr.otherwise(last)
    return df.withColumn(out, expr.cast("int"))
