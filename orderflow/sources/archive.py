"""The typed archive of older events, presented with the topic's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schemas import ARCHIVE_TOPIC, EVENT_FIELDS
from orderflow.sources.tables import spread


def event_json(cols=None):
    """The six-field event as JSON text, fields in declared order, nulls written."""
    cols = cols or [F.col(c) for c in EVENT_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def archive_as_records(archive: DataFrame) -> DataFrame:
    """Typed events with ``key`` and a rebuilt JSON ``value``, like topic records."""
    items = F.transform(
        F.col("items"),
        lambda x: F.when(x.isNotNull(), F.struct(
            x["product_id"].alias("product_id"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
        )),
    )
    ev = archive.select(
        F.col("order_id").cast("string"), F.col("correlation_id").cast("string"),
        F.col("customer_id").cast("string"), items.alias("items"),
        F.col("price").cast("double"), F.col("timestamp").cast("bigint"),
    )
    return ev.select(
        F.lit(ARCHIVE_TOPIC).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("order_id").alias("key"),
        event_json().alias("value"),
        F.lit(None).cast("timestamp").alias("record_time"),
        *EVENT_FIELDS,
    )


def read_order_archive(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read typed archived events into the topic's wire columns."""
    return archive_as_records(spread(spark.read.format(format).load(path)))
