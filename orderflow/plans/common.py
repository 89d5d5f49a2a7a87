"""Building blocks shared by the jobs: read, judge and curate the topic once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import curate as CU
from orderflow.operators import validate as V
from orderflow.session import configure
from orderflow.sources.tables import read_table, table_path
from orderflow.sources.topic import read_records


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_records(spark, table_path(base_dir, "order_records"))


def judged(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.judge(records(spark, base_dir))


def curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated orders; only the columns curation needs are scanned."""
    return CU.curate(V.judge(records(spark, base_dir).select("partition", "offset", "value")))


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CU.fact_orders(curated(spark, base_dir))


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return CU.explode_order_items(curated(spark, base_dir))


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "product_catalog")


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "customer_profiles")

