"""From valid records to curated, typed, deduplicated orders and their lines.

Deduplication keeps one record per ``order_id``: the lowest event timestamp,
then the lowest value text (code-point order), then the lowest offset and
partition. It is a grouped ``min``, so each task first reduces its own
copies (partial aggregation) before the shuffle; a hot order id repeated in
a third of all records is collapsed map-side rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AMOUNT = "decimal(38,2)"


def typed_event(judged_valid: DataFrame | None, as_columns: bool = False):
    """Typed event columns of valid judged records, with their record position."""
    cols = [F.col(f"_event.{name}").alias(name) for name in TYPED_EVENT_COLUMNS]
    if as_columns:
        return cols
    return judged_valid.select("partition", "offset", "value", *cols)


TYPED_EVENT_COLUMNS = ["order_id", "correlation_id", "customer_id", "items", "price", "timestamp"]


def typed_event_columns(only_if: Column | None = None) -> list[Column]:
    """The typed event columns over judged records; NULL where ``only_if`` is false."""
    cols = typed_event(None, as_columns=True)
    if only_if is None:
        return cols
    return [F.when(only_if, c).alias(name) for c, name in zip(cols, TYPED_EVENT_COLUMNS)]


def _pick_first(typed: DataFrame, payload: list[str]) -> DataFrame:
    # The payload follows from the value, so it never decides; as part of the order, the value is carried once.
    best = F.min(F.struct("timestamp", "value", "offset", "partition", *payload))
    return typed.groupBy("order_id").agg(best.alias("_best")).select("order_id", "_best.*")


def dedupe_orders(typed: DataFrame) -> DataFrame:
    """One row per order id: ``order_id, partition, offset, value, timestamp``."""
    return _pick_first(typed, []).select("order_id", "partition", "offset", "value", "timestamp")


def normalize_orders(events: DataFrame) -> DataFrame:
    """Add event time, UTC date and item totals to typed events.

    ``items_total`` is Σ quantity × unit_price in exact decimal arithmetic and
    ``price_delta`` is ``price - items_total``; the price is never recomputed.
    """
    zero = F.lit(0).cast(AMOUNT)
    total_qty = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"])
    items_total = F.aggregate(
        "items", zero, lambda acc, x: (acc + x["quantity"] * x["unit_price"]).cast(AMOUNT)
    )
    out = events.select(
        "order_id", "correlation_id", "customer_id", "items", "price",
        F.timestamp_millis("timestamp").alias("event_time"),
        F.size("items").alias("item_count"),
        total_qty.alias("total_quantity"),
        items_total.alias("items_total"),
    )
    return out.select(
        "order_id", "correlation_id", "customer_id", "items", "price", "event_time",
        F.to_date("event_time").alias("order_date"),
        "item_count", "total_quantity", "items_total",
        (F.col("price") - F.col("items_total")).cast(AMOUNT).alias("price_delta"),
    )


def curate(judged: DataFrame) -> DataFrame:
    """Valid judged records to one curated order per order id."""
    return curate_typed(typed_event(judged.filter(F.col("is_valid"))))


def curate_typed(typed: DataFrame) -> DataFrame:
    """Typed valid events (with partition, offset, value) to one curated order per id."""
    best = _pick_first(typed, ["correlation_id", "customer_id", "items", "price"])
    return normalize_orders(best)


def explode_order_items(orders: DataFrame) -> DataFrame:
    """One row per item with its 0-based position and exact line amount."""
    lines = orders.select(
        "order_id", "customer_id", "order_date",
        F.posexplode("items").alias("item_pos", "item"),
    )
    return lines.select(
        "order_id", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.product_id").alias("product_id"), "customer_id", "order_date",
        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"),
        (F.col("item.quantity") * F.col("item.unit_price")).cast(AMOUNT).alias("line_amount"),
    )


def fact_orders(curated: DataFrame) -> DataFrame:
    """Warehouse order facts: one row per curated order with its measures."""
    return curated.select(
        "order_id", "customer_id", "order_date", "event_time", "item_count",
        "total_quantity", "price", "items_total",
    )


__all__ = [
    "typed_event", "typed_event_columns", "dedupe_orders", "normalize_orders", "curate",
    "curate_typed", "explode_order_items", "fact_orders",
]
