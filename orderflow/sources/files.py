"""Batch scans of order event files: JSON Lines or Parquet.

JSON Lines are read as text, one record per line, so malformed lines are
kept for validation instead of being dropped by a JSON reader. Typed
Parquet events are re-serialised to the six-field JSON ``value``, so both
formats come out with the topic's columns and go through the same contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.sources.archive import archive_as_records
from orderflow.sources.tables import spread


def read_order_files(spark: SparkSession, path: str, format: str = "jsonl") -> DataFrame:
    """Event files as records: ``topic, partition, offset, key, value, record_time``.

    ``format`` is ``jsonl`` (one JSON event per line) or ``parquet`` (typed
    events with the six event fields).
    """
    if format == "parquet":
        typed = archive_as_records(spread(spark.read.parquet(path)))
        return typed.select("topic", "partition", "offset", "key", "value", "record_time")
    if format != "jsonl":
        raise ValueError(f"unknown event file format {format!r}")
    lines = spread(spark.read.text(path)).select(F.col("value"))
    key = F.when(F.col("_t") == F.lit("STRING"),
                 F.variant_get(F.col("_k"), "$", "string"))
    keyed = lines.select(
        "value", F.try_variant_get(J.parse(F.col("value")), "$.order_id", "variant").alias("_k")
    ).select("value", "_k", F.schema_of_variant("_k").alias("_t"))
    return keyed.select(
        F.lit("order-files").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), key.alias("key"), "value",
        F.lit(None).cast("timestamp").alias("record_time"),
    )


def lines_of_files(files: DataFrame) -> DataFrame:
    """One row per line of whole files given as ``file_name`` and ``content``.

    A line ends with a line feed, a carriage return or both. Lines without
    anything but spaces and tabs give no row; all others stay as they are.
    """
    lines = files.select("file_name", F.explode(F.split("content", "\r\n|\n|\r")).alias("value"))
    return lines.filter(F.col("value").rlike("[^ \t]"))
