"""Publishing keyed records to the order-created topic or to a folder.

Kafka partitions by key itself. A folder gets the same guarantee from a
``partition`` column, a hash of the key modulo the partition count, which
also names the sub-folder, so every record of one key lands together. The
producer's durability, retry and compression settings are passed through as
Kafka options and do not change rows. A failed write raises and fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import TOPIC

# The order service's producer settings, passed to the Kafka sink.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
    "kafka.retry.backoff.ms": "100",
    "kafka.retry.backoff.max.ms": "32000",
    "kafka.compression.type": "snappy",
    "kafka.delivery.timeout.ms": "120000",
}


def keyed(records: DataFrame, partitions: int, topic: str = TOPIC) -> DataFrame:
    """Records with ``topic`` and a key-hash ``partition`` in ``[0, partitions)``."""
    return records.select(
        F.lit(topic).alias("topic"), "key", "value",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
    )


def publish_orders(records: DataFrame, target: str, format: str = "parquet",
                   topic: str = TOPIC, partitions: int = 3, options: dict | None = None) -> None:
    """Append ``key, value`` records to a Kafka topic or a folder of the same columns."""
    if format == "kafka":
        opts = {**PRODUCER_OPTIONS, **(options or {})}
        (records.select("key", "value")
         .write.format("kafka")
         .option("kafka.bootstrap.servers", target)
         .option("topic", topic)
         .options(**opts).save())
        return
    out = keyed(records, partitions, topic)
    (out.write.mode("append").format(format).options(**(options or {}))
     .partitionBy("partition").save(target))
