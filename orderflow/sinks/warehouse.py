"""Loading the warehouse so that a rerun leaves the same rows.

Each table is written to ``<root>/<table>``. A load is a rebuild from the
whole curated input, so it replaces the target (never appends): loading the
same input twice gives the same rows, and a load with more input replaces
rows by key because the rebuilt table holds each key exactly once. Facts are
partitioned by order month, so readers prune by date. Any write error
raises and fails the job.

For JDBC targets (a PostgreSQL warehouse), ``load_jdbc`` writes a staging
table and the caller's ``merge_sql`` replaces rows by key inside the
database in one statement; credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sinks.tables import current, replace_table

PARTITIONING = {
    "fact_orders": "order_month",
    "fact_order_items": "order_month",
}


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every table under ``root`` and return ``table_name, row_count`` read back."""
    for name, df in tables.items():
        part = PARTITIONING.get(name)
        if part:
            df = df.withColumn(part, F.date_format("order_date", "yyyy-MM"))
            replace_table(df, f"{root}/{name}", partition_by=[part])
        else:
            replace_table(df, f"{root}/{name}")
    counts = None
    for name in tables:
        c = spark.read.parquet(current(spark, f"{root}/{name}")).agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(current(spark, f"{root}/{name}"))
    part = PARTITIONING.get(name)
    return df.drop(part) if part else df


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict,
              merge_sql: str | None = None) -> None:
    """Write ``df`` to ``<table>_staging`` over JDBC, then run ``merge_sql`` once.

    ``merge_sql`` (for example ``INSERT ... ON CONFLICT (key) DO UPDATE``
    from the staging table) replaces rows by key inside the database in one
    statement, so a rerun leaves the same rows. It runs on a single
    connection opened by the Spark driver; no data passes through it.
    """
    staging = f"{table}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    if merge_sql:
        jvm = df.sparkSession.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(
            url, properties.get("user"), properties.get("password"))
        try:
            conn.createStatement().executeUpdate(merge_sql)
        finally:
            conn.close()
