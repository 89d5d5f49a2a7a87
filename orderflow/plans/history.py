"""History jobs: the typed archive and the topic merged into one order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import history as H
from orderflow.operators import validate as V
from orderflow.plans import common
from orderflow.plans.topic import read_order_archive
from orderflow.session import work_dir
from orderflow.sinks.tables import keep_best, load_batch, loaded
from orderflow.sources.topic import RECORD_COLUMNS


def archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = V.judge(read_order_archive(spark, base_dir).select(*RECORD_COLUMNS))
    return H.typed_history_rows(judged, "archive")


def topic_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.typed_history_rows(common.judged(spark, base_dir), "topic")


def merge_order_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the history table from the archive, then merge the topic into it by order id.

    Each source is one batch of the table, and the row first in merge priority
    is kept per order id, so merging the same rows again (or in another order)
    changes nothing and no merge rewrites what is already there.
    """
    path = out_dir or work_dir(spark, "merge_order_history")
    load_batch(archive_rows(spark, base_dir), path, "archive")
    load_batch(topic_rows(spark, base_dir), path, "topic")
    return keep_best(loaded(spark, path), ["order_id"], H.merge_order()).select(*H.HISTORY_COLUMNS)


def history_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders and revenue over archive and topic events merged without duplicates."""
    pooled = H.pool_history(archive_rows(spark, base_dir), topic_rows(spark, base_dir))
    return H.history_daily_metrics(pooled)
