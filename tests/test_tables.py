"""Tables are read in parts that keep all cores busy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderflow.session import configure
from orderflow.sources.tables import spread


@pytest.fixture
def splits(spark):
    """Set the greatest size of a split for one test."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


def test_one_row_group_is_spread_over_all_cores(spark, scratch, splits):
    cores = spark.sparkContext.defaultParallelism
    spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(f"{scratch}/one")
    splits(3_000_000 // (3 * cores))
    table = spark.read.parquet(f"{scratch}/one")
    assert table.rdd.getNumPartitions() >= cores
    rows = [r["count"] for r in spread(table).groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) >= cores and max(rows) < 1.5 * min(rows)


def test_many_files_are_read_in_small_parts(spark, scratch):
    cores = configure(spark).sparkContext.defaultParallelism
    spark.range(1000).repartition(6 * cores).write.parquet(f"{scratch}/many")
    table = spark.read.parquet(f"{scratch}/many")
    assert spread(table).rdd.getNumPartitions() >= 3 * cores
