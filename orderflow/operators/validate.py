"""Checking records against the order contract, and quarantining the bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.functions import json as J


def judge(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records plus the contract's helper columns, ``_event``, ``violations`` and ``is_valid``.

    Most records are plain: told to be valid, and typed, as a whole. Only the
    others are checked field by field. ``_event`` is the typed event of a
    valid record; the fields' variants and JSON types are taken from the
    parsed document where a later operator uses them.
    """
    plain, value = F.col("_plain"), F.col(value_col)
    read = C.with_plain_event(records, value_col)
    others = C.add_fields(read.withColumn("_v", F.when(~plain, J.parse(value))), value_col)
    # A lambda over no or one document: the codes are only worked out for records that need them.
    helpers = [c for c in others.columns if c in ("_v", "_obj", "_items", "_lines") or c.startswith(("_f_", "_t_"))]
    found = F.element_at(F.transform(F.when(~plain, F.array(F.struct(*helpers))), lambda d: C.violations_col(lambda name: d[name])), 1)
    with_v = others.withColumn("violations", F.when(plain, F.array().cast("array<string>")).otherwise(found))
    judged = with_v.select(
        *records.columns, "violations", C.is_valid_col(F.col("violations")).alias("is_valid"), "_plain", "_v",
        F.when(plain, F.col("_event")).otherwise(C.typed_fields()).alias("_event"))
    parsed = C.fence(judged).withColumn("_v", F.when(plain, F.try_parse_json(value)).otherwise(F.col("_v")))
    # The whole parsed document is not needed past this point; its fields are.
    return C.add_fields(parsed, value_col).drop("_v", "_obj", "_plain")


def validate_orders(records: DataFrame, col: str = "value") -> DataFrame:
    """One row per record with its sorted distinct violation codes; drops nothing."""
    judged = judge(records, col)
    return judged.select("topic", "partition", "offset", "key", "violations", "is_valid")


def quarantine_orders(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split judged records into (valid, rejected).

    The two sides are complementary filters on a never-null flag, so their
    row counts add up to the input. Rejected rows keep the raw payload and
    the reasons.
    """
    valid = judged.filter(F.col("is_valid"))
    rejected = judged.filter(~F.col("is_valid")).select(
        "topic", "partition", "offset", "key", "value", "violations"
    )
    return valid, rejected


def violation_summary(judged: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per violation code: records breaking it, their distinct keys, and share of all records.

    ``records`` (the unjudged input) gives the total row count without
    parsing the JSON a second time.
    """
    total = (records if records is not None else judged).agg(F.count(F.lit(1)).alias("total"))
    per_code = (
        judged.select("key", F.explode("violations").alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys"))
    )
    # ``total`` is a single row, so this join broadcasts one row.
    return per_code.crossJoin(F.broadcast(total)).select(
        "code", "records", "distinct_keys",
        (F.col("records") / F.col("total")).cast("double").alias("share"),
    )


__all__ = ["judge", "validate_orders", "quarantine_orders", "violation_summary"]
