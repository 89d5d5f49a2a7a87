"""Requests followed through the service's log: any order of lines, repeats, timeouts and restarts.

All log lines are made up for the tests, in the service's layout.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderflow.operators import tracing as T
from orderflow.plans import tracing
from orderflow.sinks.tables import complete_loads
from orderflow.streaming import jobs
from orderflow.streaming.requests import RequestLog

START = dt.datetime(2025, 5, 6, 7, 0)


def line(seconds: float, message: str, request: str, *fields: str) -> str:
    time = (START + dt.timedelta(seconds=seconds)).isoformat(sep=" ", timespec="milliseconds")
    return f"{time}  INFO 1 --- [t] c.s.Orders : {message} - " + ", ".join([f"correlationId: {request}", *fields])


def stages(at: float, request: str, *wanted: str) -> list[str]:
    """Lines of one request, a tenth of a second apart."""
    order = f"orderId: ORD-{request}"
    every = {
        "received": ("Order request received", f"customerId: C-{request}"),
        "preparing": ("Preparing to send event", order, "size: 70 bytes"),
        "created": ("Order created successfully", order, "durationMs: 9"),
        "sent": ("Event sent to Kafka", order, "partition: 1", "offset: 5", "durationMs: 11"),
        "send_failed": ("Failed to send event", order, "durationMs: 30", f"error: broke, {request}"),
    }
    return [line(at + i / 10, every[s][0], request, *every[s][1:]) for i, s in enumerate(wanted)]


WHOLE = ("received", "preparing", "created", "sent")
BATCHES = [
    stages(0, "whole", *WHOLE) + stages(1, "split", "received", "preparing") + stages(2, "lost", "received", "preparing", "created")
    + stages(3, "failed", "received", "preparing", "created", "send_failed") + stages(4, "late", "received", "preparing", "created"),
    stages(1.3, "split", "sent") + stages(0, "whole", *WHOLE)[2:3] + ["\tat some.stack.Trace(Line.java:1)"],
    stages(1.2, "split", "created") + stages(200, "other", *WHOLE),
    stages(150, "late", "sent") + stages(0, "whole", *WHOLE)[2:3] + stages(201, "end", "received", "preparing", "created"),
]


def ship(spark, folder: str, batches, start: int = 0) -> str:
    """One file of log lines for each micro-batch, in order."""
    for i, lines in enumerate(batches, start):
        path = os.path.join(folder, "producer_logs.parquet", f"{i}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        rows = [("node.log", 100 * i + n, text) for n, text in enumerate(lines)]
        spark.createDataFrame(rows, "log_file string, line_no bigint, value string").toPandas().to_parquet(path)
        os.utime(path, (1_700_000_000 + 10 * i,) * 2)
    return folder


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    tables, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    ship(spark, tables, BATCHES[:2])
    first = jobs.stream_undelivered_orders(spark, tables, out, max_files=1)
    assert {r.correlation_id: r.reason for r in first.collect()} == {"lost": "timeout", "failed": "send_failed", "late": "timeout"}
    ship(spark, tables, BATCHES[2:], 2)
    got = {r.correlation_id: r for r in jobs.stream_undelivered_orders(spark, tables, out, max_files=1).collect()}
    assert {k: (r.order_id, r.customer_id, r.reason, r.error) for k, r in got.items()} == {
        "lost": ("ORD-lost", "C-lost", "timeout", None), "end": ("ORD-end", "C-end", "timeout", None),
        "failed": ("ORD-failed", "C-failed", "send_failed", "broke, failed")}
    assert got["lost"].created_at == START + dt.timedelta(seconds=2.2)
    raised = sorted(r.correlation_id for r in spark.read.option("recursiveFileLookup", True).parquet(f"{out}/alerts").collect())
    assert raised == ["end", "failed", "late", "lost"]
    again = jobs.stream_undelivered_orders(spark, tables, out, max_files=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.values()))


def test_a_trace_is_written_when_complete_and_only_once(spark, scratch):
    tables, out = ship(spark, os.path.join(scratch, "in"), BATCHES), os.path.join(scratch, "out")
    got = jobs.stream_request_traces(spark, tables, out, max_files=1)
    rows = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/requests").where("not open")
    written = sorted((r.correlation_id, r.batch_id) for r in rows.collect())
    # "late" closes without a confirmation after two minutes and is written again when that comes.
    assert written == [("failed", 0), ("late", 2), ("late", 3), ("lost", 2), ("other", 2), ("split", 2), ("whole", 0)]
    whole = spark.read.parquet(f"{tables}/producer_logs.parquet")
    assert sorted(map(str, got.collect())) == sorted(map(str, T.trace_requests(T.parse_producer_logs(whole)).collect()))


@pytest.mark.parametrize("files", [1, 5])
def test_undelivered_orders_equal_the_whole_log(spark, sf0001, scratch, files):
    lines = spark.read.parquet(f"{sf0001}/producer_logs.parquet")
    lines.repartition(files).write.parquet(os.path.join(scratch, "in", "producer_logs.parquet"))
    got = jobs.stream_undelivered_orders(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), max_files=1)
    parsed = tracing.parse_producer_logs(spark, sf0001)
    sent = parsed.where("stage = 'sent'").select("correlation_id")
    traces = T.trace_requests(parsed, with_first_error=True).where("accepted").join(sent, "correlation_id", "left_anti")
    want = {(r.correlation_id, r.order_id, r.customer_id, r.error) for r in traces.collect()}
    rows = got.collect()
    assert {(r.correlation_id, r.order_id, r.customer_id, r.error) for r in rows} == want and len(rows) == len(want) > 0
    assert all((r.reason == "send_failed") == (r.error is not None) for r in rows)


def test_joined_batches_give_the_same_requests(spark, scratch):
    """Small batches of the requests table are joined as the log goes on; a batch that comes again changes nothing."""
    log, seen = RequestLog(spark, scratch, merge_every=2), []
    for i, lines in enumerate(BATCHES + [stages(300 + i, f"more{i}", *WHOLE[:3 + i % 2]) for i in range(3)]):
        rows = [("node.log", 100 * i + n, text) for n, text in enumerate(lines)]
        batch = T.parse_producer_logs(spark.createDataFrame(rows, "log_file string, line_no bigint, value string"))
        seen += rows
        for _ in range(2 if i in (3, 6) else 1):
            log.add_and_alert(batch, i)
    whole = T.parse_producer_logs(spark.createDataFrame(seen, "log_file string, line_no bigint, value string"))
    assert sorted(map(str, T.finish_traces(log.requests()).collect())) == sorted(map(str, T.trace_requests(whole).collect()))
    assert any(name.startswith("merged-2") for name in complete_loads(spark, f"{scratch}/requests"))
