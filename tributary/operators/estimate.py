"""Estimates from a sample with confidence bounds."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, functions as F

from tributary.operators.sampling import uniform


def _t_quantile(df_col: Column, confidence: float) -> Column:
    """Two-sided Student t critical value for ``df_col`` degrees of freedom.

    Exact for 1 and 2 degrees of freedom; a four-term Cornish-Fisher expansion in
    1/df around the normal quantile for more."""
    p = (1.0 + confidence) / 2.0
    z = NormalDist().inv_cdf(p)
    g = [
        (z ** 3 + z) / 4,
        (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96,
        (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384,
        (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160,
    ]
    nu = F.greatest(df_col.cast("double"), F.lit(1.0))
    series = F.lit(z) + F.lit(g[0]) / nu + F.lit(g[1]) / nu ** 2 + F.lit(g[2]) / nu ** 3 + F.lit(g[3]) / nu ** 4
    t1 = math.tan(math.pi * (p - 0.5))
    t2 = (2 * p - 1) / math.sqrt(2 * p * (1 - p))
    return F.when(df_col == 1, F.lit(t1)).when(df_col == 2, F.lit(t2)).otherwise(series)


def sample_mean(df: DataFrame, key: str, value: str, fraction: float, confidence: float, seed: int,
                id_cols: list[str]) -> DataFrame:
    """Per key, the mean of a hash sample of ``value`` with a confidence interval.

    Each row joins the sample with probability ``fraction``; a key whose sample is
    empty uses its single row with the smallest draw. The interval is the Student t
    interval with the finite-population correction, so a fraction of 1 gives the
    exact mean with zero width. It is clipped to the key's [min, max], which always
    holds the mean.
    """
    d = df.where(F.col(value).isNotNull()).withColumn("_u", uniform(seed, id_cols))
    x = F.col(value)
    inside = F.col("_u") < fraction
    g = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("pop"),
        F.min(x).alias("lo"), F.max(x).alias("hi"),
        F.count(F.when(inside, 1)).alias("cnt"),
        F.sum(F.when(inside, x)).alias("s"),
        F.var_samp(F.when(inside, x)).alias("var"),
        F.min_by(x, F.col("_u")).alias("fallback"))
    n = F.col("cnt").cast("double")
    mean = F.when(F.col("cnt") == 0, F.col("fallback")).otherwise(F.col("s") / n)
    fpc = F.sqrt(F.greatest(F.lit(0.0), 1 - n / F.col("pop")))
    half = _t_quantile(F.col("cnt") - 1, confidence) * F.sqrt(F.col("var") / n) * fpc
    wide = F.col("cnt") < 2
    low = F.when(wide, F.col("lo")).otherwise(F.greatest(F.col("lo"), mean - half))
    high = F.when(wide, F.col("hi")).otherwise(F.least(F.col("hi"), mean + half))
    exact = F.col("cnt") == F.col("pop")
    return g.select(key, mean.alias("estimate"),
                    F.when(exact, mean).otherwise(low).alias("low"),
                    F.when(exact, mean).otherwise(high).alias("high"),
                    F.greatest(F.col("cnt"), F.lit(1)).alias("sampled"))
