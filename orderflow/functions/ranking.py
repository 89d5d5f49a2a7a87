"""Distributed global ranking.

A window without ``partitionBy`` sorts every row in one task. Here rows are
range-partitioned by the ordering, numbered inside each partition, and
offset by the row counts of the partitions before them (a table with one
row per partition), so the work stays spread over all tasks. Range boundaries
come from a sample that each evaluation draws anew, so the ranged rows are
written once and both steps read that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import work_dir


def global_row_number(df: DataFrame, order: list[Column], partitions: int | None = None,
                      name: str = "row_number") -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order``.

    ``order`` must be a total order (end it with a unique column) so the
    numbering is deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    path = work_dir(df.sparkSession, "ranking")
    df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition, a size fixed by ``n``.
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_local") + F.col("_offset")).drop(
        "_pid", "_local", "_offset"
    )


def ntile_of(rank: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` group of a 1-based ``rank`` among ``total`` rows.

    Groups are as equal as possible and the first ``total % tiles`` groups
    hold one row more, as SQL's ``ntile`` does.
    """
    base = F.floor(total / F.lit(tiles))
    extra = total % F.lit(tiles)
    big = extra * (base + 1)
    return F.when(
        rank <= big, F.floor((rank - 1) / (base + 1)) + 1
    ).otherwise(extra + F.floor((rank - big - 1) / base) + 1).cast("int")
