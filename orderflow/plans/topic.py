"""Jobs over the order-created topic: decoding, validation, curation and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.operators import curate as CU
from orderflow.operators import quality as Q
from orderflow.operators import validate as V
from orderflow.plans import common
from orderflow.session import configure, work_dir
from orderflow.sinks.tables import current, replace_table
from orderflow.sources.archive import read_order_archive as _read_archive
from orderflow.sources.tables import table_path
from orderflow.sources.topic import RECORD_COLUMNS, decoded_columns


def _judged_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = common.judged(spark, base_dir)
    return judged.select(*RECORD_COLUMNS, *decoded_columns(), "violations", "is_valid")


def read_order_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its raw value and leniently decoded event fields."""
    fielded = C.with_fields(common.records(spark, base_dir))
    return fielded.select(*RECORD_COLUMNS, *decoded_columns())


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its sorted distinct contract violations."""
    return V.validate_orders(common.records(spark, base_dir))


def quarantine_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write judged records split into ``is_valid=true`` and ``is_valid=false`` folders.

    One scan and one write produce both sides, so valid plus rejected always
    equals the input. Returns the rejected side, read back.
    """
    judged = common.judged(spark, base_dir).select(*RECORD_COLUMNS, "violations", "is_valid")
    path = out_dir or work_dir(spark, "quarantine_orders")
    rejected = spark.read.parquet(replace_table(judged, path, partition_by=["is_valid"])).filter(~F.col("is_valid").cast("boolean"))
    return rejected.select("topic", "partition", "offset", "key", "value", "violations")


def violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    records = common.records(spark, base_dir)
    return V.violation_summary(V.judge(records), records)


def null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.null_checks(read_order_topic(spark, base_dir))


def duplicate_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_checks(read_order_topic(spark, base_dir))


def dedupe_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid record per order id, chosen deterministically."""
    judged = common.judged(spark, base_dir)
    return CU.dedupe_orders(CU.typed_event(judged.filter(F.col("is_valid"))))


def curate_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topic to curated orders: validate, quarantine, deduplicate and type.

    One pass parses and judges every record and writes ``<out>/judged``,
    partitioned by ``is_valid``, with the typed event fields of valid
    records. Its ``is_valid=false`` folder is the quarantine (raw value and
    reasons); the curated orders are deduplicated from the valid folder,
    without parsing again, and written to ``<out>/orders``. Returns the
    curated table as read back.
    """
    root = out_dir or work_dir(spark, "curate_orders")
    judged = common.judged(spark, base_dir)
    staged = judged.select(*RECORD_COLUMNS, "violations", "is_valid",
                           *CU.typed_event_columns(F.col("is_valid")))
    written = replace_table(staged, f"{root}/judged", partition_by=["is_valid"])
    # Partition values read back as text; the filter prunes to one folder.
    valid = spark.read.parquet(written).filter(F.col("is_valid").cast("boolean"))
    return spark.read.parquet(replace_table(CU.curate_typed(valid), f"{root}/orders"))


def quarantine_table(spark: SparkSession, curate_root: str) -> DataFrame:
    """The rejected records written by :func:`curate_orders` under ``curate_root``."""
    rejected = spark.read.parquet(current(spark, f"{curate_root}/judged")).filter(
        ~F.col("is_valid").cast("boolean"))
    return rejected.select("topic", "partition", "offset", "key", "value", "violations")


def explode_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return CU.explode_order_items(common.curated(spark, base_dir))


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.facts(spark, base_dir)


def fact_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.lines(spark, base_dir)


def topic_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.topic_partition_stats(common.records(spark, base_dir))


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = _judged_decoded(spark, base_dir).filter(F.col("is_valid"))
    return Q.late_record_report(judged)


def data_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.data_quality_daily(_judged_decoded(spark, base_dir))


def read_order_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed archive rows as topic-like records with a rebuilt JSON value."""
    configure(spark)
    return _read_archive(spark, table_path(base_dir, "order_archive"))


def archive_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract violations and duplicate rows of the typed archive, before a backfill."""
    archive = read_order_archive(spark, base_dir)
    judged = V.judge(archive.select(*RECORD_COLUMNS, "order_id"))
    return Q.archive_validation_summary(judged)


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types in the topic's payloads, to spot drift from the contract."""
    return Q.payload_field_profile(C.with_unusual_fields(common.records(spark, base_dir).select("value", "record_time")))
