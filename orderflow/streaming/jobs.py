"""Streaming jobs over the tables of a folder, run until the available data is processed.

Each job reads its table as a file stream, writes its sinks under a fresh
run folder in the shared checkpoint location (with the query checkpoints
beside them) and returns the final sink content read back. Run again with
the same ``out_dir`` to resume from the checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import curate as CU
from orderflow.operators import intake as I
from orderflow.operators import tracing as T
from orderflow.operators import validate as V
from orderflow.schemas import LOG_DDL, RECORD_DDL, REQUEST_DDL
from orderflow.session import configure, work_dir
from orderflow.sinks.tables import keep_best, loaded
from orderflow.sources.tables import table_path
from orderflow.streaming import operators as SO
from orderflow.streaming.requests import RequestLog
from orderflow.streaming.runtime import LateRows, read_stream, run

RECORD_STREAM_COLUMNS = ["topic", "partition", "offset", "key", "value", "record_time"]


def _records_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    configure(spark)
    df = read_stream(spark, table_path(base_dir, "order_records"), RECORD_DDL,
                     max_files_per_trigger=max_files)
    return df.select("topic", "partition", "offset", "key", "value",
                     F.col("timestamp").alias("record_time"))


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by=None):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def stream_topic_landing(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Land the topic's raw records in a folder partitioned by UTC record date, exactly once."""
    root = out_dir or work_dir(spark, "stream_topic_landing")
    landed = _records_stream(spark, base_dir, max_files).withColumn(
        "record_date", F.to_date("record_time"))
    run(_file_sink(landed, f"{root}/landed", f"{root}/_checkpoint", ["record_date"]))
    return spark.read.parquet(f"{root}/landed").select(*RECORD_STREAM_COLUMNS, "record_date")


def stream_curate_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Validate records as they arrive: typed orders on one side, rejected records on the other.

    One stream parses each record once and writes ``<out>/judged``, partitioned
    by ``is_valid``, so each record lands exactly once on exactly one side, also
    across restarts. The ``is_valid=false`` folder is the quarantine.
    """
    root = out_dir or work_dir(spark, "stream_curate_orders")
    judged = V.judge(_records_stream(spark, base_dir, max_files)).select(
        *RECORD_STREAM_COLUMNS, "violations", "is_valid", *CU.typed_event_columns(F.col("is_valid")))
    run(_file_sink(judged, f"{root}/judged", f"{root}/_checkpoint", ["is_valid"]))
    valid = spark.read.schema(judged.schema).parquet(f"{root}/judged").filter("is_valid")
    event_time = F.timestamp_millis("timestamp")
    return valid.select("partition", "offset", "order_id", "customer_id", "price", event_time.alias("event_time"),
                        F.to_date(event_time).alias("order_date"), F.size("items").alias("item_count"))


def _deduped(spark: SparkSession, base_dir: str, delay: str,
             max_files: int | None = None) -> DataFrame:
    orders = SO.curated_records(_records_stream(spark, base_dir, max_files))
    return SO.dedupe_order_stream(orders, delay)


def stream_order_dedupe(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files: int | None = None, delay: str = "10 minutes") -> DataFrame:
    """Valid orders with redelivered ids dropped under a 10-minute event-time watermark.

    The number of rows dropped as late is added to ``<out>/late_rows`` after each
    batch (read it with ``runtime.late_rows``); a restarted run adds its own batches.
    """
    root = out_dir or work_dir(spark, "stream_order_dedupe")
    deduped = _deduped(spark, base_dir, delay, max_files).select(
        "order_id", "customer_id", "price", "event_time")
    name = f"order-dedupe-{uuid.uuid4().hex}"
    with LateRows(spark, f"{root}/late_rows", name):
        run(_file_sink(deduped, f"{root}/orders", f"{root}/_checkpoint").queryName(name), spark=spark)
    return spark.read.parquet(f"{root}/orders")


def stream_daily_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files: int | None = None, delay: str = "10 minutes") -> DataFrame:
    """Daily counts and revenue over the deduplicated stream, upserted into a metrics table.

    Windows are emitted in update mode and merged by day into the table, a
    later micro-batch replacing a day's earlier values; the aggregation state
    lives in the checkpoint, so a restart does not count twice.
    """
    root = out_dir or work_dir(spark, "stream_daily_metrics")
    latest = lambda rows: keep_best(rows, ["order_date"], [-F.col("batch_id")])
    metrics = SO.windowed_daily_metrics(_deduped(spark, base_dir, delay, max_files))
    writer = (metrics.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(SO.load_micro_batch(f"{root}/metrics", latest)))
    run(writer, spark=spark)
    return latest(loaded(spark, f"{root}/metrics")).select("order_date", "order_count", "revenue")


FACT_COLUMNS = ["order_id", "customer_id", "order_date", "event_time", "item_count",
                "total_quantity", "price", "items_total"]


def stream_fact_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Merge each micro-batch of curated records into the order fact table by order id.

    Per order id the copy with the lowest event timestamp, then lowest value
    text, wins, so replaying a batch or changing batch boundaries gives the
    same table. A micro-batch writes its own rows only.
    """
    root = out_dir or work_dir(spark, "stream_fact_upsert")
    first = lambda rows: keep_best(rows, ["order_id"], [F.col("timestamp"), F.col("value")])
    curated = SO.curated_records(_records_stream(spark, base_dir, max_files))
    writer = (curated.writeStream.outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(SO.load_micro_batch(f"{root}/fact_orders", first)))
    run(writer)
    return first(loaded(spark, f"{root}/fact_orders")).select(*FACT_COLUMNS)


def stream_order_intake(requests: DataFrame, target: str, checkpoint: str,
                        receipts: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Continuous intake: bind, stamp and encode requests, and add the records to the table at ``target``.

    ``requests`` is a streaming DataFrame of ``request_key, received_at,
    value``. One query reads and parses each request once; every micro-batch
    writes its records and, with ``receipts``, its replies. Read both tables with
    ``sinks.tables.loaded``: a replayed micro-batch takes the place of its first load.
    """
    encoded = I.receipts_and_records(I.stamp_orders(I.parse_order_requests(requests)))
    together = lambda rows: rows.hint("rebalance")
    publish = SO.load_micro_batch(target, together)
    reply = SO.load_micro_batch(receipts, together) if receipts else None

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish(batch.filter(F.col("status") == 201).select(F.lit("order-created").alias("topic"), "key", "value"), batch_id)
            if reply:
                reply(batch.select(*I.RECEIPT_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    return run(encoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load), available_now)


def order_intake_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuous intake: requests stamped and published as records, with receipts.

    Ids derive from request keys and the event time from ``received_at``, so
    a request replayed after a restart gets the same key and value.
    """
    configure(spark)
    root = out_dir or work_dir(spark, "order_intake_stream")
    requests = read_stream(spark, table_path(base_dir, "order_requests"), REQUEST_DDL)
    stream_order_intake(requests, f"{root}/topic", f"{root}/_checkpoint", f"{root}/receipts")
    return loaded(spark, f"{root}/topic").select("topic", "key", "value")


def _follow_requests(spark: SparkSession, base_dir: str, root: str, max_files: int | None, alerts: bool) -> RequestLog:
    configure(spark)
    lines = read_stream(spark, table_path(base_dir, "producer_logs"), LOG_DDL, max_files_per_trigger=max_files)
    log = RequestLog(spark, root)
    run(T.parse_producer_logs(lines).writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(log.add_and_alert if alerts else log.add))
    return log


def stream_request_traces(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Assemble request traces from log lines as they are shipped, writing each once it is complete.

    Each micro-batch adds the requests it completes to ``<out>/requests``. Those
    that don't complete within two minutes of log time are added as they are.
    Returns all traces, with those still open as ``pending``; for any batch
    boundaries they equal the traces of the whole log.
    """
    root = out_dir or work_dir(spark, "stream_request_traces")
    return T.finish_traces(_follow_requests(spark, base_dir, root, max_files, alerts=False).requests())


def stream_undelivered_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Alert for each order that the client was told exists, but whose event wasn't confirmed as sent.

    A failed send raises its alert at once, a missing confirmation after two
    minutes of log time or when the input ends. Alerts are added to
    ``<out>/alerts``, each once. Returns those that stand: a confirmation that
    comes later withdraws its alert.
    """
    root = out_dir or work_dir(spark, "stream_undelivered_orders")
    log = _follow_requests(spark, base_dir, root, max_files, alerts=True)
    log.alert_rest()
    return log.undelivered()
