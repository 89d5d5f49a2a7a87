"""Loads that run again and again: weekly topic batches, event files and orders missing from the topic."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.operators import curate as CU
from orderflow.operators import validate as V
from orderflow.plans import common
from orderflow.schemas import TOPIC
from orderflow.session import configure, work_dir
from orderflow.sinks.tables import keep_best, load_batch, loaded, replace_table
from orderflow.sources.files import lines_of_files
from orderflow.sources.tables import read_table, spread
from orderflow.sources.topic import RECORD_COLUMNS, decoded_columns

#: Stands for the batch of records without a week, which is loaded before all others.
FIRST_WEEK = dt.date(1000, 1, 1)


def judge_weeks(records: DataFrame) -> DataFrame:
    """Records judged and typed, with the Monday of their UTC week; null for those without a broker time."""
    return V.judge(records).select(
        F.to_date(F.date_trunc("week", "record_time")).alias("week_start"), *RECORD_COLUMNS, "violations", "is_valid",
        *CU.typed_event_columns(F.col("is_valid")))


def load_week(judged: DataFrame, root: str, week_start: dt.date | None) -> None:
    """Add one week of judged records to the table under ``root``.

    Only the batch's own rows are written. Valid ones become facts and the
    others the quarantine (see :func:`order_facts` and :func:`quarantine`).
    """
    load_batch(judged.filter(F.col("week_start").eqNullSafe(F.lit(week_start).cast("date"))), f"{root}/orders", f"week-{week_start}")


def stage_weeks(spark: SparkSession, base_dir: str, root: str) -> tuple[DataFrame, list[dt.date | None]]:
    """Judge the whole topic once, laid out by week, and list its weeks in loading order."""
    path = f"{root}/staged-{uuid.uuid4().hex}"
    judged = judge_weeks(common.records(spark, base_dir))
    staged = spark.read.schema(judged.schema).parquet(replace_table(judged, path, partition_by=["week_start"]))
    return staged, [week for (week,) in staged.select("week_start").distinct().orderBy("week_start").collect()] or [None]


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The order fact table over all loaded weeks."""
    return CU.fact_orders(CU.curate_typed(loaded(spark, f"{root}/orders").filter("is_valid")))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records of all loaded weeks, with their reasons."""
    return loaded(spark, f"{root}/orders").filter("not is_valid").select("week_start", *RECORD_COLUMNS, "violations")


def load_report(rows: DataFrame) -> DataFrame:
    """What each week brought to the fact table, and the table's size after it.

    An order's first week inserts it. In a later week it is known, and replaced
    if that week has a copy that comes first in merge priority. The window
    holds one row for each week of an order, however often it was delivered.
    """
    copies = rows.filter("is_valid").groupBy("order_id", "week_start").agg(
        F.min(F.struct("timestamp", "value", "price")).alias("best"))
    earlier = Window.partitionBy("order_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    merged = copies.withColumn("before", F.min("best").over(earlier))
    replaced = F.coalesce(F.col("best") < F.col("before"), F.lit(False))
    changes = merged.groupBy("week_start").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"), F.count("before").alias("known"),
        F.count_if(replaced).alias("replaced"),
        F.sum(F.when(F.col("before").isNull(), F.col("best.price"))
              .when(replaced, F.col("best.price") - F.col("before.price"))).alias("added"))
    counts = rows.groupBy("week_start").agg(F.count("*").alias("records"), F.count_if(~F.col("is_valid")).alias("rejected"))
    both = counts.join(changes.withColumnRenamed("week_start", "week"), F.col("week_start").eqNullSafe(F.col("week")), "left")
    # One row per week is left here, so a single task can add them up.
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return both.select(
        "week_start", "records", "rejected", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted", "known", "replaced")],
        total("inserted").alias("table_orders"), total("added").cast("decimal(38,2)").alias("table_revenue"))


def incremental_order_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the topic week by week (Monday to Sunday) into an order fact table, and report on each load.

    Records without a broker time form a batch of their own, loaded first. A
    load that broke off is not seen by readers; running it again completes the
    table without loss or doubling.
    """
    root = out_dir or work_dir(spark, "incremental_order_load")
    staged, weeks = stage_weeks(spark, base_dir, root)
    for week in weeks:
        load_week(staged, root, week)
    return load_report(loaded(spark, f"{root}/orders"))


def first_copies(rows: DataFrame) -> DataFrame:
    """The copy of each order that comes first in merge priority, as ``best``."""
    return rows.filter("is_valid").groupBy("order_id").agg(F.min(F.struct("timestamp", "value", "price")).alias("best"))


def metric_changes(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What a load changes in the daily metrics: signed ``count_change`` and ``revenue_change`` by ``order_date``.

    A new order adds itself to its day. An order that replaces its earlier copy
    also takes that one out of the day it was in. Of the earlier loads only the
    orders that the batch holds again are looked up. Days whose changes cancel out have no row.
    """
    new = first_copies(batch)
    if earlier is None:
        both = new.withColumn("before", F.lit(None).cast(new.schema["best"].dataType))
    else:
        known = first_copies(earlier.join(new.select("order_id"), "order_id", "left_semi")).withColumnRenamed("best", "before")
        both = new.join(known, "order_id", "left")
    moved = both.filter(F.col("before").isNull() | (F.col("best") < F.col("before")))
    signed = moved.select(F.inline(F.filter(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("best").alias("copy")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("copy"))), lambda x: x["copy"].isNotNull())))
    changes = signed.groupBy(F.to_date(F.timestamp_millis("copy.timestamp")).alias("order_date")).agg(
        F.sum("sign").alias("count_change"), F.sum(F.col("sign") * F.col("copy.price")).cast("decimal(38,2)").alias("revenue_change"))
    return changes.filter("count_change <> 0 or revenue_change <> 0")


def load_metrics(spark: SparkSession, root: str, week_start: dt.date | None) -> None:
    """Bring the daily metrics under ``root`` up to date after the load of a week.

    Writes the changed days alone, as a batch of the metrics table. All is
    derived from this and earlier weeks, so repeating a week, also one that broke
    off, gives the same rows, and readers see the last complete metrics meanwhile.
    """
    week = F.coalesce("week_start", F.lit(FIRST_WEEK))
    this = F.lit(week_start or FIRST_WEEK)
    orders, metrics = loaded(spark, f"{root}/orders"), loaded(spark, f"{root}/metrics")
    batch, earlier = orders.filter(week == this), orders.filter(week < this)
    # Few orders come again. Their ids are found and written first, so that whole rows of earlier weeks needn't be shuffled.
    again = batch.filter("is_valid").select("order_id").join(earlier.filter("is_valid").select("order_id"), "order_id", "left_semi").distinct()
    again = spark.read.parquet(replace_table(again, f"{root}/again-{uuid.uuid4().hex}"))
    changes = metric_changes(batch, earlier.join(again, "order_id", "left_semi"))
    before = current_metrics(metrics.filter(week < this)) if metrics is not None else None
    if before is None:
        before = changes.select("order_date", F.lit(0).cast("long").alias("order_count"), F.lit(0).cast("decimal(38,2)").alias("revenue")).limit(0)
    after = changes.join(before, "order_date", "left").select(
        F.lit(week_start).cast("date").alias("week_start"), "order_date",
        (F.coalesce("order_count", F.lit(0)) + F.col("count_change")).alias("order_count"),
        (F.coalesce("revenue", F.lit(0)) + F.col("revenue_change")).cast("decimal(38,2)").alias("revenue"), "count_change", "revenue_change")
    load_batch(after, f"{root}/metrics", f"week-{week_start}")


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Orders and revenue of each day with orders, from the changes of all weeks."""
    age = -F.unix_date(F.coalesce("week_start", F.lit(FIRST_WEEK)))
    latest = keep_best(metrics, ["order_date"], [age])
    return latest.filter("order_count > 0").select("order_date", "order_count", "revenue")


def incremental_daily_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily orders and revenue kept up to date through the weekly loads; returns what each load changed.

    The metrics themselves are in ``<out>/metrics``; read them with
    :func:`current_metrics`. They equal a report built anew from all orders.
    """
    root = out_dir or work_dir(spark, "incremental_daily_metrics")
    staged, weeks = stage_weeks(spark, base_dir, root)
    for week in weeks:
        load_week(staged, root, week)
        load_metrics(spark, root, week)
    return loaded(spark, f"{root}/metrics")


def file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return lines_of_files(spread(read_table(spark, base_dir, "order_files", ["file_name", "content"])))


def read_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the event files with its decoded event fields; malformed lines keep their text."""
    return C.with_fields(file_lines(spark, base_dir)).select("file_name", "value", *decoded_columns())


def recover_missing_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish valid orders of the event files that the topic lacks, as keyed records.

    An order is missing if neither the topic nor an earlier run has a valid
    record of it. Of several copies the one first in merge priority is
    published, so another run adds nothing. Invalid lines go to
    ``<out>/quarantine`` with their reasons. Returns all that was published.
    """
    root = out_dir or work_dir(spark, "recover_missing_orders")
    run = uuid.uuid4().hex
    load_batch(V.judge(file_lines(spark, base_dir)).select(
        "file_name", "value", "violations", "is_valid", *CU.typed_event_columns(F.col("is_valid"))), f"{root}/lines-{run}", "all")
    lines = loaded(spark, f"{root}/lines-{run}")
    load_batch(lines.filter("not is_valid").select("file_name", "value", "violations"), f"{root}/quarantine", "files")
    known = common.judged(spark, base_dir).filter("is_valid").select(
        F.variant_get("_f_order_id", "$", "string").alias("order_id"))
    published = loaded(spark, f"{root}/topic")
    if published is not None:
        known = known.union(published.select("key"))
    missing = lines.filter("is_valid").join(known, "order_id", "left_anti").groupBy("order_id").agg(
        F.min(F.struct("timestamp", "value")).alias("first"))
    load_batch(missing.select(F.lit(TOPIC).alias("topic"), F.col("order_id").alias("key"), "first.value"), f"{root}/topic", run)
    return loaded(spark, f"{root}/topic")
