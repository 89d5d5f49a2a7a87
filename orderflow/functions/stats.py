"""Exact order statistics that scale: percentiles from value histograms.

``percentile`` buffers every value of a group in one task. Here values are
first counted per group and distinct value (a partial aggregation, so a
group holding a third of all rows is reduced in every task), and the
percentile is read from cumulative counts over the much smaller histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      probabilities: dict[str, float]) -> DataFrame:
    """Per group, the linear-interpolation percentile at rank ``p * (n - 1)``.

    Matches ``percentile(value, p)`` over the non-null values of each group;
    groups without values are absent. Returns ``keys`` plus one double
    column per entry of ``probabilities``.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    hist = hist.select(
        *keys, value, "_c",
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs = []
    for name, p in probabilities.items():
        h = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        covers = lambda k: (F.col("_cum") - F.col("_c") <= k) & (k < F.col("_cum"))
        aggs += [
            F.min(F.when(covers(lo), F.col(value))).alias(f"_{name}_lo"),
            F.min(F.when(covers(hi), F.col(value))).alias(f"_{name}_hi"),
            F.first(h - lo).alias(f"_{name}_frac"),
        ]
    g = hist.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in probabilities:
        lo, hi, frac = (F.col(f"_{name}_{s}").cast("double") for s in ("lo", "hi", "frac"))
        out.append((lo + (hi - lo) * frac).alias(name))
    return g.select(*out)
