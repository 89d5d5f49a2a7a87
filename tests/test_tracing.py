"""Log parsing and trace assembly, against made-up log lines and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderflow.functions.stats import exact_percentiles
from orderflow.operators import tracing as T

PREFIX = "2024-01-01 10:00:00.123  INFO 1 --- [nio-8082-exec-1] c.e.orders.web.OrderController : "
STACK = ["java.lang.IllegalStateException: boom", "\tat c.e.orders.Service.call(Service.java:1)"]


def interleaved(seed: int, requests: int) -> tuple[list[str], dict]:
    """Log lines of several delivered requests in turn, and the traces they should give; made up for the test."""
    draw, queues, traces = random.Random(seed), [], {}
    for i in range(requests):
        order, size, part, offset, send, request = f"ORD-{i:x}", *(draw.randint(0, 10 ** k) for k in (4, 1, 9, 3, 4))
        customer = draw.choice(["a b, c: d", "orderId", "Łódź\u2028x", "\x85", "0"]) + str(i)
        queues.append([
            f"INFO  Order request received - correlationId: q{i}, customerId: {customer}",
            f"DEBUG Preparing to send event - correlationId: q{i}, orderId: {order}, size: {size} bytes",
            f"INFO  Event sent to Kafka - correlationId: q{i}, orderId: {order}, partition: {part}, offset: {offset}, durationMs: {send}",
            f"INFO  Order created successfully - correlationId: q{i}, orderId: {order}, durationMs: {request}"])
        traces[f"q{i}"] = (customer, order, part, offset, size, send, request, True, "delivered")
    lines = []
    while any(queues):
        lines.append(draw.choice([q for q in queues if q]).pop(0))
    return lines, traces


def _lines(spark, lines):
    rows = [("node-a.log", i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


@pytest.mark.parametrize("variant", ["as is", "shuffled", "prefixed", "no debug", "stack traces"])
def test_interleaved_traces(spark, variant):
    lines, want = interleaved(8, 12)
    if variant == "shuffled":
        random.Random(3).shuffle(lines)
    elif variant == "prefixed":
        lines = [PREFIX + line.split(" ", 1)[1].lstrip() for line in lines]
    elif variant == "no debug":
        lines = [line for line in lines if not line.startswith("DEBUG")]
        want = {k: (*w[:4], None, *w[5:]) for k, w in want.items()}
    elif variant == "stack traces":
        lines = lines[:9] + STACK + lines[9:] + STACK
    got = T.trace_requests(T.parse_producer_logs(_lines(spark, lines))).collect()
    assert {t.correlation_id: (t.customer_id, t.order_id, t.partition, t.offset, t.size, t.send_ms, t.request_ms, t.accepted, t.outcome)
            for t in got} == want and len(got) == len(want)


def test_an_error_may_quote_another_message(spark):
    error = "retry after: Order created successfully - correlationId: z,\u2028second part"
    lines = [f"ERROR Failed to send event - correlationId: e1, orderId: ORD-1, durationMs: 4, error: {error}"]
    (row,) = T.parse_producer_logs(_lines(spark, lines)).collect()
    assert (row.stage, row.correlation_id, row.error) == ("send_failed", "e1", error)


def test_outcomes(spark):
    lines = [
        "INFO  Order request received - correlationId: r1, customerId: null",
        "ERROR Failed to create order - correlationId: r1, durationMs: 7",
        "INFO  Order request received - correlationId: s1, customerId: C9",
        "INFO  Order created successfully - correlationId: s1, orderId: ORD-9, durationMs: 20",
        "ERROR Failed to send event - correlationId: s1, orderId: ORD-9, durationMs: 120001, "
        "error: Expiring 1 record(s), 120000 ms has passed",
        "INFO  Order request received - correlationId: p1, customerId: C8",
    ]
    traces = {t.correlation_id: t for t in
              T.trace_requests(T.parse_producer_logs(_lines(spark, lines))).collect()}
    assert traces["r1"].outcome == "rejected" and traces["r1"].customer_id is None
    assert traces["r1"].request_ms == 7 and traces["r1"].accepted is False
    assert traces["s1"].outcome == "send_failed" and traces["s1"].accepted is True
    assert traces["s1"].send_ms == 120001
    assert traces["p1"].outcome == "pending"
    parsed = T.parse_producer_logs(_lines(spark, lines))
    err = parsed.filter("stage = 'send_failed'").first().error
    assert err == "Expiring 1 record(s), 120000 ms has passed"


def test_log_time_layouts(spark):
    lines = ["2024-01-01 10:00:00.123  INFO 1 --- [x] y : Order request received - correlationId: a, customerId: C",
             "2024-01-01T10:00:00.456Z  INFO 1 --- [x] y : Order request received - correlationId: b, customerId: C",
             "INFO  Order request received - correlationId: c, customerId: C"]
    got = {r.correlation_id: r.log_time for r in T.parse_producer_logs(_lines(spark, lines)).collect()}
    assert got["a"].isoformat() == "2024-01-01T10:00:00.123000"
    assert got["b"].isoformat() == "2024-01-01T10:00:00.456000"
    assert got["c"] is None


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(g, int(v)) for g in ("a", "b", "c") for v in rng.integers(0, 50, size=rng.integers(1, 40))]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    assert "d" not in got
    for g in ("a", "b", "c"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].p50 == pytest.approx(np.percentile(values, 50))
        assert got[g].p95 == pytest.approx(np.percentile(values, 95))


def test_delivery_stats_against_brute_force(spark, sf001):
    from orderflow.plans import tracing as P
    traces = P.trace_requests(spark, sf001).toPandas()
    got = P.delivery_stats(spark, sf001).toPandas()
    for _, row in got.iterrows():
        part = traces[(traces.outcome == row.outcome)
                      & ((traces.partition == row.partition)
                         | (traces.partition.isna() & (row.partition is None or row.partition != row.partition)))]
        assert len(part) == row.requests
        sends = part.send_ms.dropna().astype(float)
        if len(sends):
            assert row.p50_send_ms == pytest.approx(np.percentile(sends, 50))
            assert row.p95_send_ms == pytest.approx(np.percentile(sends, 95))
            assert row.max_send_ms == sends.max()
        else:
            assert row.p50_send_ms is None or row.p50_send_ms != row.p50_send_ms
