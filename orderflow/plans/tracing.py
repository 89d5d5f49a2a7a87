"""Tracing jobs over the producer log lines (and the topic, to reconcile)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import latency as LA
from orderflow.operators import tracing as T
from orderflow.operators import validate as V
from orderflow.plans import common
from orderflow.plans.loading import file_lines
from orderflow.session import configure, work_dir
from orderflow.sinks.tables import loaded
from orderflow.sources.tables import read_table, spread
from orderflow.sources.topic import decoded_columns


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, base_dir, "producer_logs", ["log_file", "line_no", "value"]))


def parse_producer_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.parse_producer_logs(log_lines(spark, base_dir))


def trace_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trace_requests(parse_producer_logs(spark, base_dir))


def delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.delivery_stats(trace_requests(spark, base_dir))


def approx_send_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.approx_send_latency_quantiles(trace_requests(spark, base_dir))


def lost_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    traces = T.trace_requests(parse_producer_logs(spark, base_dir), with_first_error=True)
    return T.lost_orders(traces, common.records(spark, base_dir))


def reconcile_traces_with_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.reconcile_traces_with_topic(trace_requests(spark, base_dir),
                                         common.records(spark, base_dir))


def payload_size_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.payload_size_audit(trace_requests(spark, base_dir), common.records(spark, base_dir))


def request_outcomes_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    traces = T.trace_requests(parse_producer_logs(spark, base_dir), with_first_time=True)
    return T.request_outcomes_hourly(traces)


def send_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.send_error_summary(parse_producer_logs(spark, base_dir))


def log_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.log_coverage(T.tag_lines(log_lines(spark, base_dir)))


def delivery_sla_daily(spark: SparkSession, base_dir: str, target_ms: int = 200) -> DataFrame:
    """Daily delivery against a send-latency target, with lost orders."""
    traces = T.trace_requests(parse_producer_logs(spark, base_dir), with_first_time=True)
    return T.delivery_sla_daily(traces, target_ms)


def latency_by_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send-latency quantiles for every day, week, month and the whole log, from stored daily summaries.

    Summaries are kept in ``<out>/days``. A later run adds the days that are new
    and answers from the table, whatever became of the old logs.
    """
    root = out_dir or work_dir(spark, "latency_by_period")
    traces = T.trace_requests(parse_producer_logs(spark, base_dir), with_first_time=True)
    LA.add_days(spark, LA.daily_summaries(traces), f"{root}/days", uuid.uuid4().hex)
    return LA.latency_by_period(loaded(spark, f"{root}/days"))


def node_latency_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each service node the hour at which its send latency shifted most."""
    return LA.latency_shifts(parse_producer_logs(spark, base_dir))


def request_stage_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, early and missing stages of requests, counted for each service node."""
    return LA.stage_faults(parse_producer_logs(spark, base_dir))


def order_journey_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order of the log, the event files and the topic, with the last stage that holds it."""
    order_id = decoded_columns()[0]
    return T.order_journeys(
        trace_requests(spark, base_dir), V.judge(file_lines(spark, base_dir)).select(order_id, "is_valid"),
        common.judged(spark, base_dir).select("key", order_id, "is_valid"))
