"""Request traces from the order service's log lines.

Lines are parsed to typed rows, then one grouped aggregation per
correlation id reassembles each request (a single shuffle instead of a join
per stage). Line order is ignored, so shipping order and node clocks do not
matter, and a line shipped twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import logs as L
from orderflow.functions.stats import exact_percentiles

PARSED_COLUMNS = [
    "log_file", "line_no", "log_time", "stage", "correlation_id", "order_id", "customer_id",
    "size", "partition", "offset", "duration_ms", "error",
]


def tag_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line with its stage (NULL for other lines) and the stage's fields."""
    line = F.col(col)
    staged = lines.select("log_file", "line_no", line.alias("_line"), L.stage(line).alias("stage"))
    f = L.fields(F.col("_line"))
    cols = []
    for name in ["correlation_id", "order_id", "customer_id", "size", "partition", "offset",
                 "duration_ms", "error"]:
        owners = [s for s, fs in L.STAGE_FIELDS.items() if name in fs]
        if name == "correlation_id":
            cols.append(F.when(F.col("stage").isNotNull(), f[name]).alias(name))
        else:
            cols.append(F.when(F.col("stage").isin(*owners), f[name]).alias(name))
    return staged.select(
        "log_file", "line_no", L.log_time(F.col("_line")).alias("log_time"), "stage", *cols
    )


def parse_producer_logs(lines: DataFrame, col: str = "value") -> DataFrame:
    """The six trace messages as typed rows; every other line is skipped."""
    return tag_lines(lines, col).filter(F.col("stage").isNotNull()).select(*PARSED_COLUMNS)


def partial_traces(parsed: DataFrame, *more: Column) -> DataFrame:
    """What some of the log lines say about each request: one row per correlation id.

    All fields are maxima, so rows from other lines merge by :func:`merge_traces`.
    """
    s = F.col("stage")
    of = lambda name, *stages: F.max(F.when(s.isin(*stages), F.col(name)))
    return parsed.filter(F.col("correlation_id").isNotNull()).groupBy("correlation_id").agg(
        F.max("order_id").alias("order_id"),
        of("customer_id", "received").alias("customer_id"),
        of("partition", "sent").alias("partition"),
        of("offset", "sent").alias("offset"),
        of("size", "preparing").alias("size"),
        of("duration_ms", "created", "create_failed").alias("request_ms"),
        of("duration_ms", "sent", "send_failed").alias("send_ms"),
        *[F.max(s == F.lit(stage)).alias(f"_{stage}")
          for stage in ("created", "sent", "create_failed", "send_failed")],
        *more,
    )


def merge_traces(partial: DataFrame) -> DataFrame:
    """One row per correlation id from partial rows of any number of batches."""
    rest = [c for c in partial.columns if c not in ("correlation_id", "batch_id")]
    return partial.groupBy("correlation_id").agg(*[F.max(c).alias(c) for c in rest])


def finish_traces(merged: DataFrame, *more: str) -> DataFrame:
    """Merged rows with ``accepted`` and ``outcome``, as :func:`trace_requests` defines them."""
    outcome = (
        F.when(F.col("_sent"), F.lit("delivered"))
        .when(F.col("_create_failed"), F.lit("rejected"))
        .when(F.col("_send_failed"), F.lit("send_failed"))
        .otherwise(F.lit("pending"))
    )
    return merged.select(
        "correlation_id", "order_id", "customer_id", "partition", "offset", "size", "request_ms",
        "send_ms", F.coalesce("_created", F.lit(False)).alias("accepted"), outcome.alias("outcome"),
        *more,
    )


def trace_requests(parsed: DataFrame, with_first_time: bool = False,
                   with_first_error: bool = False) -> DataFrame:
    """One row per correlation id with ids, position, sizes, durations and outcome.

    Outcome, first match wins: a ``sent`` line gives ``delivered``,
    ``create_failed`` gives ``rejected``, ``send_failed`` gives
    ``send_failed``, otherwise ``pending``. ``accepted`` means a ``created``
    line exists; accepted and ``send_failed`` is an order the client was told
    exists but that never reached the topic.
    """
    more = {}
    if with_first_time:
        more["first_time"] = F.min("log_time")
    if with_first_error:
        failed = F.col("stage") == F.lit("send_failed")
        more["error"] = F.min_by(F.when(failed, F.col("error")),
                                 F.when(failed, F.struct("log_file", "line_no")))
    return finish_traces(partial_traces(parsed, *[c.alias(n) for n, c in more.items()]), *more)


def delivery_stats(traces: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per outcome and partition: requests, size, offset range and send-latency statistics."""
    by = by or ["outcome", "partition"]
    base = traces.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.avg("send_ms").cast("double").alias("mean_send_ms"),
        F.max("send_ms").alias("max_send_ms"),
    )
    pct = exact_percentiles(traces, by, "send_ms", {"p50_send_ms": 0.5, "p95_send_ms": 0.95})
    joined = base.join(pct, [base[k].eqNullSafe(pct[k]) for k in by], "left")
    return joined.select(
        *[base[k] for k in by], "requests", "total_size", "first_offset", "last_offset",
        "mean_send_ms", "p50_send_ms", "p95_send_ms", "max_send_ms",
    )


def lost_orders(traces_with_error: DataFrame, topic_keys: DataFrame) -> DataFrame:
    """Accepted requests whose send failed, with the error and whether the topic has the key.

    ``traces_with_error`` comes from ``trace_requests(..., with_first_error=True)``:
    the error is the text of the first ``send_failed`` line by file and line.
    The topic's keys are reduced to the lost orders' ids by a semi-join, so
    only matching keys are carried to the final join.
    """
    lost = traces_with_error.filter(F.col("accepted") & (F.col("outcome") == "send_failed"))
    keys = (topic_keys.select(F.col("key").alias("order_id"))
            .join(lost.select("order_id"), "order_id", "left_semi")
            .distinct().withColumn("in_topic", F.lit(True)))
    out = lost.join(keys, "order_id", "left")
    return out.select(
        "correlation_id", "order_id", "customer_id", "send_ms", "error",
        F.coalesce("in_topic", F.lit(False)).alias("in_topic"),
    )


def _records_at(records: DataFrame) -> DataFrame:
    """One row per (partition, offset) of the order-created topic."""
    return records.filter(F.col("topic") == "order-created").groupBy("partition", "offset").agg(
        F.first("key").alias("record_key"), F.first("record_time").alias("record_time"),
    )


def reconcile_traces_with_topic(traces: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered traces checked against the topic record at their partition and offset."""
    delivered = traces.filter(F.col("outcome") == "delivered")
    at = _records_at(records)
    j = delivered.join(at, ["partition", "offset"], "left")
    found = F.col("record_time").isNotNull() | F.col("record_key").isNotNull()
    return j.select(
        "correlation_id", "order_id", "partition", "offset",
        found.alias("record_found"),
        F.coalesce(F.col("record_key") == F.col("order_id"), F.lit(False)).alias("key_matches"),
        "record_time",
    )


def utf16_length(s) -> F.Column:
    """Length in UTF-16 code units: characters plus one per supplementary character."""
    chars = F.length(s)
    supplementary = chars - F.length(F.regexp_replace(s, r"[\x{10000}-\x{10FFFF}]", ""))
    return F.when(F.octet_length(s) == chars, chars).otherwise(chars + supplementary)


def payload_size_audit(traces: DataFrame, records: DataFrame) -> DataFrame:
    """Logged payload size against the stored record's UTF-16 and UTF-8 lengths.

    Lengths are taken before the join, so no payload is shuffled.
    """
    delivered = traces.filter((F.col("outcome") == "delivered") & F.col("size").isNotNull())
    stored = records.select(
        "partition", "offset", utf16_length(F.col("value")).cast("bigint").alias("value_chars"),
        F.octet_length("value").cast("bigint").alias("value_bytes"),
    ).groupBy("partition", "offset").agg(
        F.first("value_chars").alias("value_chars"), F.first("value_bytes").alias("value_bytes"))
    return delivered.join(stored, ["partition", "offset"]).select(
        "correlation_id", F.col("size").alias("logged_size"), "value_chars", "value_bytes",
        (F.col("size") == F.col("value_chars")).alias("matches"))


def request_outcomes_hourly(traces_with_time: DataFrame) -> DataFrame:
    """Requests per UTC hour of their first log line, by outcome, with the failure rate."""
    o = F.col("outcome")
    g = traces_with_time.groupBy(F.date_trunc("hour", "first_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(o == "delivered").alias("delivered"),
        F.count_if(o == "send_failed").alias("send_failed"),
        F.count_if(o == "rejected").alias("rejected"),
        F.count_if(o == "pending").alias("pending"),
    )
    return g.withColumn(
        "failure_rate", ((F.col("send_failed") + F.col("rejected")) / F.col("requests")).cast("double")
    )


def send_error_summary(parsed: DataFrame) -> DataFrame:
    """Failed sends grouped by exact error text."""
    failed = parsed.filter(F.col("stage") == "send_failed")
    return failed.groupBy("error").agg(
        F.count_distinct("correlation_id").alias("failures"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def log_coverage(tagged: DataFrame) -> DataFrame:
    """Per log file: lines, parsed lines and parsed lines per stage."""
    s = F.col("stage")
    return tagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("stage").alias("parsed"),
        *[F.count_if(s == F.lit(name)).alias(name) for name in L.STAGES],
    )


def approx_send_latency_quantiles(traces: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per outcome: exact sample count, min and max, and approximate p50/p90/p99 send latency.

    ``percentile_approx`` keeps a bounded-size summary per group and task;
    its rank error is at most ``1 / accuracy`` of the group's count.
    """
    q = F.percentile_approx("send_ms", [0.5, 0.9, 0.99], accuracy)
    g = traces.filter(F.col("send_ms").isNotNull()).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("samples"), q.alias("_q"),
        F.min("send_ms").alias("min_ms"), F.max("send_ms").alias("max_ms"),
    )
    return g.select(
        "outcome", "samples",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        "min_ms", "max_ms",
    )


def delivery_sla_daily(traces_with_time: DataFrame, target_ms: int = 200,
                       accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of a request's first log line: how delivery met a latency target.

    ``requests`` counts traces; ``delivered`` those with a sent line;
    ``within_target`` delivered sends taking at most ``target_ms``;
    ``lost`` accepted requests whose send failed (the client was told the
    order exists); ``p95_send_ms`` is an approximate 95th percentile of
    delivered send latency (rank error at most 1 / ``accuracy``).
    """
    o = F.col("outcome")
    delivered = o == F.lit("delivered")
    g = traces_with_time.groupBy(F.to_date("first_time").alias("log_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (F.col("send_ms") <= F.lit(target_ms))).alias("within_target"),
        F.count_if(F.col("accepted") & (o == F.lit("send_failed"))).alias("lost"),
        F.percentile_approx(F.when(delivered, F.col("send_ms")), 0.95, accuracy)
        .cast("bigint").alias("p95_send_ms"),
    )
    return g.withColumn(
        "sla_share",
        F.when(F.col("delivered") > 0, F.col("within_target") / F.col("delivered")).cast("double"),
    )


JOURNEY = ["in_log", "in_files", "in_topic", "in_facts", "accepted", "delivered", "in_valid_file"]


def order_journeys(traces: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """How far each order came on its way from the log through the files and the topic to the order facts.

    ``traces`` come from :func:`trace_requests`. ``lines`` hold ``order_id`` and
    ``is_valid`` of the event files' lines, ``records`` the same for the topic with
    the record's ``key``. Every order with a valid record is in the facts; one
    that only the files hold intact is ``recoverable``. Each source is read once, and
    all meet in a single grouping, which copies of an order shrink to one row for each task.
    """
    seen = lambda order_id, **flags: F.struct(
        F.col(order_id).alias("order_id"), *[F.coalesce(flags.get(name, F.lit(False)), F.lit(False)).alias(name) for name in JOURNEY])
    yes, valid = F.lit(True), F.col("is_valid")
    steps = traces.select(seen("order_id", in_log=yes, accepted=F.col("accepted"), delivered=F.col("outcome") == "delivered").alias("step"))
    steps = steps.union(lines.select(seen("order_id", in_files=yes, in_valid_file=valid)))
    steps = steps.union(records.select(F.explode(F.array(seen("key", in_topic=yes), seen("order_id", in_facts=valid)))))
    orders = steps.select("step.*").filter(F.col("order_id").isNotNull() & F.greatest(*JOURNEY)).groupBy("order_id").agg(
        *[F.max(name).alias(name) for name in JOURNEY])
    last = F.when(F.col("in_facts"), "facts").when(F.col("in_topic"), "topic").when(F.col("in_files"), "files").otherwise("log")
    return orders.select("order_id", *JOURNEY[:4], last.alias("last_stage"), "accepted", "delivered",
                         (F.col("in_valid_file") & ~F.col("in_facts")).alias("recoverable"))
