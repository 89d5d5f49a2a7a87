"""Data-quality checks over the topic, the archive and raw requests.

Each check is one or two grouped aggregations. Groups of copies (a key sent
many times) are reduced with partial aggregation before any shuffle, and
per-record attribution uses windows over already-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.functions.contract import fence
from orderflow.schemas import REQUIRED_FIELDS


def null_checks(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: records, nulls among them and whether there were none, in one scan."""
    columns = columns or list(REQUIRED_FIELDS)
    counts = decoded.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot("row_count", columns, "column_name", "null_count")
    return long.select(
        "column_name", "row_count", "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def duplicate_checks(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys published more than once; one payload is a redelivery, several a conflict."""
    keys = keys or ["order_id"]
    present = decoded
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    g = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_payloads"),
    ).filter(F.col("copies") > 1)
    return g.withColumn(
        "kind",
        F.when(F.col("distinct_payloads") == 1, F.lit("redelivery")).otherwise(F.lit("conflict")),
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Request keys delivered more than once by the gateway."""
    return requests.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_bodies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).filter(F.col("copies") > 1)


def topic_partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, keys, tombstones, offset range and gaps, bytes, times."""
    g = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
    return g.select(
        "topic", "partition", "records", "distinct_keys", "tombstones", "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "value_bytes", "first_time", "last_time",
    )


def late_record_report(valid_events: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Per event day: valid records, those reaching the topic over ``delay_ms`` late, max lateness.

    ``valid_events`` has ``record_time`` and the event ``timestamp`` (epoch ms).
    """
    lateness = F.unix_millis("record_time") - F.col("timestamp")
    return valid_events.groupBy(
        F.to_date(F.timestamp_millis("timestamp")).alias("event_date")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lateness > F.lit(delay_ms)).alias("late_records"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def data_quality_daily(judged_decoded: DataFrame) -> DataFrame:
    """Per UTC day of broker time: records, invalid ones, valid orders, redeliveries, conflicts.

    ``judged_decoded`` has the record columns, ``is_valid`` and the decoded
    ``order_id``. A redelivery is a valid record whose key and value equal an
    earlier record's (by broker time, then offset). Records are first
    reduced to one row per key, value and day (partial aggregation, so a
    key sent many times is reduced in every task); every figure is derived
    from that table, so the JSON is parsed once. The earliest copy is found
    by a window over those per-day rows, never over raw copies.
    """
    copies = judged_decoded.groupBy(
        "key", "value", F.to_date("record_time").alias("record_date")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("is_valid").alias("is_valid"),
        F.first("order_id").alias("order_id"),
        F.min(F.struct("record_time", "offset")).alias("first"),
    )
    per_day = copies.groupBy("record_date").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(~F.col("is_valid"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("invalid"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("order_id"))).alias("valid_orders"),
    )
    valid = copies.filter(F.col("is_valid"))
    w = Window.partitionBy("key", "value")
    redeliveries = (
        valid.withColumn("is_first_day", F.col("first") == F.min("first").over(w))
        .groupBy("record_date")
        .agg(F.sum(F.col("n") - F.when(F.col("is_first_day"), 1).otherwise(0))
             .cast("bigint").alias("redeliveries"))
    )
    per_id = valid.groupBy("order_id").agg(
        F.count_distinct("value").alias("payloads"),
        F.min("first").alias("first"),
    ).filter(F.col("payloads") >= 2)
    conflicts = per_id.groupBy(F.to_date("first.record_time").alias("record_date")).agg(
        F.count(F.lit(1)).alias("conflicting_ids")
    )
    return (
        per_day.join(redeliveries, "record_date", "left")
        .join(conflicts, "record_date", "left")
        .select(
            "record_date", "records", "invalid", "valid_orders",
            F.coalesce("redeliveries", F.lit(0)).cast("bigint").alias("redeliveries"),
            F.coalesce("conflicting_ids", F.lit(0)).cast("bigint").alias("conflicting_ids"),
        )
    )


def archive_validation_summary(judged_archive: DataFrame) -> DataFrame:
    """Per violation code (and ``none`` for valid rows): rows, distinct orders, duplicate rows.

    Duplicate rows are rows beyond the first of each set of identical rows;
    identical archive rows have identical rebuilt JSON, so sets are counted
    by ``value`` with partial aggregation.
    """
    codes = judged_archive.select(
        "order_id", "value",
        F.explode(F.when(F.col("is_valid"), F.array(F.lit("none")))
                  .otherwise(F.col("violations"))).alias("code"),
    )
    per_value = codes.groupBy("code", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("order_id").alias("order_id")
    )
    return per_value.groupBy("code").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"),
    )


#: The JSON type of each field that the order contract names, for the event and for the objects in its items.
USUAL_FIELDS = {
    "event": {"order_id": "string", "correlation_id": "string", "customer_id": "string", "items": "array",
              "price": "number", "timestamp": "number"},
    "item": {"product_id": "string", "quantity": "number", "unit_price": "number"},
}


def payload_field_profile(fielded: DataFrame) -> DataFrame:
    """Every field and JSON type in the payloads, with how often and when it occurs.

    ``fielded`` comes from ``contract.with_fields`` or, with the same result in
    less time, from ``contract.with_unusual_fields``. Keys of the event and of
    the objects in its items count, once per record; a key repeated within one
    object counts with its last value. ``in_contract`` marks the fields that
    the order contract names. Records are first counted by all their fields
    together, so only one row for each such set is taken apart.
    """
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    json_type = lambda v: F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]),
                         F.regexp_extract(J.vtype(v), "^[A-Z]+", 0)), F.lit("number"))
    entry = lambda level, field, kind: F.struct(level.alias("level"), field.alias("field"), kind.alias("json_type"))
    fields = lambda level, v: F.transform(
        F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")),
        lambda e: entry(F.lit(level), e["key"], json_type(e["value"])))
    items = F.filter("_items", lambda x: F.coalesce(J.is_object(x), F.lit(False)))
    found = F.concat(fields("event", F.col("_v")),
                     F.coalesce(F.flatten(F.transform(items, lambda x: fields("item", x))), F.array()))
    usual = F.array(*[entry(F.lit(level), F.lit(field), F.lit(kind))
                      for level, kinds in USUAL_FIELDS.items() for field, kind in kinds.items()])
    in_contract = F.when(F.col("level") == "event", F.col("field").isin(*REQUIRED_FIELDS)).otherwise(
        F.col("field").isin("product_id", "quantity", "unit_price"))
    held = F.when(F.col("_obj"), F.array_distinct(found))
    if "_usual" in fielded.columns:
        held = F.when(F.col("_usual"), usual).otherwise(held)
    # Unfenced, the filter that comes with ``explode`` would find the fields of each record a second time.
    together = fence(fielded.select("record_time", held.alias("held"))).groupBy("held").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_time").alias("first"), F.max("record_time").alias("last"))
    each = together.select("n", "first", "last", F.explode("held").alias("f")).select("n", "first", "last", "f.*")
    return each.groupBy("level", "field", "json_type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    ).select("level", "field", "json_type", "records", in_contract.alias("in_contract"), "first_seen", "last_seen")
