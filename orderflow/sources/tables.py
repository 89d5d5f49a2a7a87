"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan evenly over the cluster's cores before CPU-heavy work.

    A table of many files passes through unchanged. One of few files may hold
    a single row group in each, which one task reads whole however many
    splits there are; JSON parsing over it would leave most cores idle, so it
    is repartitioned round-robin first. Very large files hold many row groups
    and pass through too. Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= target and (len(df.inputFiles()) >= 2 * target or splits >= 8 * target):
        return df
    return df.repartition(target * max(1, -(-splits // target)))


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df
