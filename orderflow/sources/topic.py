"""The order-created topic as keyed records, and its decoding to event fields.

Records are read from Kafka or from a folder holding the same columns
(``key, value, topic, partition, offset, timestamp``). The broker's own
``timestamp`` is renamed ``record_time`` because the event carries its own
``timestamp`` field. Decoding is lenient: a field of the wrong JSON type
decodes to NULL and the raw ``value`` is always kept for validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.schemas import RECORD_DDL
from orderflow.sources.tables import spread

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "record_time"]


def read_records(spark: SparkSession, source: str, format: str = "parquet",
                 streaming: bool = False, options: dict | None = None,
                 topic: str = "order-created") -> DataFrame:
    """Read keyed records, batch or streaming, as ``RECORD_COLUMNS``.

    ``format="kafka"`` reads the topic (``source`` is the bootstrap servers);
    any file format reads a folder with the keyed-record columns.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", source)
              .option("subscribe", topic)
              .options(**options).load())
        df = df.select(
            F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("record_time"),
        )
        return df
    reader = reader.format(format).options(**options)
    if streaming:
        reader = reader.schema(RECORD_DDL)
    df = reader.load(source)
    if not streaming:
        df = spread(df)
    return df.select(
        F.col("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"), F.col("key"), F.col("value"),
        F.col("timestamp").cast("timestamp").alias("record_time"),
    )


def decoded_columns():
    """Wire event columns from the helper columns of ``contract.with_fields``."""
    f = {n: F.col(f"_f_{n}") for n in ("order_id", "correlation_id", "customer_id",
                                        "price", "timestamp")}
    t = {n: F.col(f"_t_{n}") for n in ("order_id", "correlation_id", "customer_id",
                                        "price", "timestamp")}
    string = lambda n: F.when(t[n] == F.lit("STRING"), F.variant_get(f[n], "$", "string"))
    return [
        string("order_id").alias("order_id"),
        string("correlation_id").alias("correlation_id"),
        string("customer_id").alias("customer_id"),
        F.col("_items").alias("items"),
        F.when(C._type_is_number(t["price"]),
               F.try_variant_get(f["price"], "$", "double")).alias("price"),
        F.when(C._type_is_integer(t["timestamp"], f["timestamp"]),
               F.try_variant_get(f["timestamp"], "$", "bigint")).alias("timestamp"),
    ]


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded wire event columns to keyed records, dropping nothing."""
    fielded = C.with_fields(records.select(*RECORD_COLUMNS))
    return fielded.select(*RECORD_COLUMNS, *decoded_columns())


def read_order_topic(spark: SparkSession, source: str, format: str = "parquet",
                     streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Read the topic's keyed records and decode each value to the wire event columns."""
    return decode_records(read_records(spark, source, format, streaming, options))
