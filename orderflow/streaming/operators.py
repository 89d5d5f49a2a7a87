"""Streaming operators: the batch column logic applied to unbounded DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators import curate as CU
from orderflow.operators import validate as V
from orderflow.sinks.tables import load_batch, merge_small
from orderflow.sources.topic import RECORD_COLUMNS

AMOUNT = "decimal(38,2)"


def curated_records(records: DataFrame) -> DataFrame:
    """Each valid record curated on its own (no deduplication), with its position and merge keys."""
    judged = V.judge(records.select(*RECORD_COLUMNS))
    typed = CU.typed_event(judged.filter(F.col("is_valid")))
    zero = F.lit(0).cast(AMOUNT)
    event_time = F.timestamp_millis("timestamp")
    return typed.select(
        "partition", "offset", "order_id", "customer_id", "price",
        event_time.alias("event_time"), F.to_date(event_time).alias("order_date"),
        F.size("items").alias("item_count"),
        F.aggregate("items", F.lit(0).cast("bigint"), lambda a, x: a + x["quantity"])
        .alias("total_quantity"),
        F.aggregate("items", zero, lambda a, x: (a + x["quantity"] * x["unit_price"]).cast(AMOUNT))
        .alias("items_total"),
        "timestamp", "value",
    )


def dedupe_order_stream(orders: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop redelivered order ids with state bounded by an event-time watermark.

    The first arrival of an order id passes; later copies within ``delay``
    of event time are dropped. Rows behind the watermark are dropped and
    counted in the query's progress (``numRowsDroppedByWatermark``).
    """
    return orders.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["order_id"])


def windowed_daily_metrics(deduped: DataFrame) -> DataFrame:
    """Order count and revenue per tumbling UTC day of event time."""
    g = deduped.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("price").cast(AMOUNT).alias("revenue")
    )
    return g.select(F.to_date("window.start").alias("order_date"), "order_count", "revenue")


def load_micro_batch(path: str, merge: Callable[[DataFrame], DataFrame], every: int = 10):
    """A ``foreachBatch`` function adding each micro-batch to the table at ``path``, with its ``batch_id``.

    A replayed micro-batch takes the place of its first load. Earlier ones are
    joined, ``every`` at a time, into the rows that ``merge`` keeps of them.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, str(batch_id))
        merge_small(batch.sparkSession, path, merge, every, spare=(str(batch_id),))

    return load
