"""One order history across the typed archive and the topic.

Valid events of both sources are pooled and one row per order id survives:
the lowest event timestamp, then the lowest value text, then the archive
before the topic. That order is total, so merging is idempotent and does
not depend on the order of merges or of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators import curate as CU

HISTORY_COLUMNS = [
    "order_id", "customer_id", "price", "event_time", "order_date", "item_count",
    "total_quantity", "items_total", "source",
]

# Sources in merge priority when timestamp and value are equal.
SOURCE_RANK = {"archive": 0, "topic": 1}


def typed_history_rows(judged: DataFrame, source: str) -> DataFrame:
    """Valid judged events of one source as typed history rows with their merge keys."""
    return _with_keys(CU.typed_event(judged.filter(F.col("is_valid"))), source)


def _with_keys(typed: DataFrame, source: str) -> DataFrame:
    zero = F.lit(0).cast("decimal(38,2)")
    total_qty = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"])
    items_total = F.aggregate(
        "items", zero, lambda acc, x: (acc + x["quantity"] * x["unit_price"]).cast("decimal(38,2)")
    )
    event_time = F.timestamp_millis("timestamp")
    return typed.select(
        "order_id", "customer_id", "price", event_time.alias("event_time"),
        F.to_date(event_time).alias("order_date"),
        F.size("items").alias("item_count"), total_qty.alias("total_quantity"),
        items_total.alias("items_total"), F.lit(source).alias("source"),
        "timestamp", "value", F.lit(SOURCE_RANK[source]).alias("source_rank"),
    )


def merge_order() -> list:
    """Merge priority: timestamp, value text, then source rank."""
    return [F.col("timestamp"), F.col("value"), F.col("source_rank")]


def pool_history(*typed_rows: DataFrame) -> DataFrame:
    """One row per order id over all sources, by merge priority (grouped ``min_by``)."""
    pooled = typed_rows[0]
    for other in typed_rows[1:]:
        pooled = pooled.unionByName(other)
    payload = [c for c in pooled.columns if c != "order_id"]
    best = F.min_by(F.struct(*payload), F.struct(*merge_order()))
    return pooled.groupBy("order_id").agg(best.alias("_b")).select("order_id", "_b.*")


def history_daily_metrics(history: DataFrame) -> DataFrame:
    """Orders and revenue per day over the merged history, with orders per source."""
    return history.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").cast("decimal(38,2)").alias("revenue"),
        F.count_if(F.col("source") == "archive").alias("archive_orders"),
        F.count_if(F.col("source") == "topic").alias("topic_orders"),
    )
