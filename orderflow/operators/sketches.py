"""Approximate aggregates with stated error bounds, for reports over large data.

* Distinct customers per day: HyperLogLog++ (``approx_count_distinct``),
  relative standard error 1%; small counts are exact in its sparse mode.
* Order-value quantiles per month: ``percentile_approx`` summaries, rank
  error at most ``1 / accuracy`` of the group's count.
* Top products by units: Misra–Gries heavy-hitter summaries. Each task
  keeps at most ``counters`` products, folding Arrow batches into its
  summary with vectorised pandas; summaries are merged by a grouped sum and
  pruned again. Every estimate undercounts by at most N / (counters + 1)
  units (N = all units), independent of the number of distinct products.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.reports import top_k

# The pandas functions below run in Python workers. Pickling this module's
# functions by value lets them run on executors without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_daily_distinct_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact order count and estimated distinct customers."""
    return facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"),
    )


def approx_order_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact count and maximum, approximate p50/p90/p99 order price."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    g = facts.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"), F.max("price").alias("max_price"))
    return g.select(
        "year", "month", "orders",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50_price"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90_price"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99_price"),
        F.col("max_price").cast("decimal(18,2)").alias("max_price"),
    )


def _prune(summary: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` entries by subtracting the next-largest count."""
    if len(summary) <= counters:
        return summary
    ordered = summary.sort_values(ascending=False)
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def misra_gries_partitions(counters: int):
    """A ``mapInPandas`` function: one Misra–Gries summary per task, as rows."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby("product_id")["quantity"].sum()
            summary = _prune(summary.add(counts, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"product_id": summary.index.astype(object),
                            "units": summary.values.astype("int64")})

    return summarise


def approx_top_products(lines: DataFrame, k: int = 20, counters: int = 4096) -> DataFrame:
    """The ``k`` products with the most units, from merged Misra–Gries summaries.

    Each task emits at most ``counters`` rows, so the merge handles
    ``tasks * counters`` rows whatever the data size. Summed per product,
    the task summaries undercount each product by at most the sum of the
    tasks' bounds, N / (counters + 1) in all.
    """
    per_task = lines.select("product_id", "quantity").mapInPandas(
        misra_gries_partitions(counters), "product_id string, units bigint"
    )
    merged = per_task.groupBy("product_id").agg(
        F.sum("units").alias("units")
    )
    ranked = top_k(
        merged, k, [F.col("units").desc(), F.col("product_id").asc()], ["product_id", "units"]
    )
    return ranked.select("rank", "product_id", F.col("units").cast("bigint").alias("units_estimate"))
