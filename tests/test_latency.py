"""Latency summaries, shifts and stage faults against plain versions, on made-up and on given logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.operators import latency as L
from orderflow.operators import tracing as T
from orderflow.plans import tracing
from orderflow.sinks.tables import loaded


def periods_of(day):
    if day is None:
        return [("all", None)]
    return [("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1)), ("all", None)]


def check_ranks(rows, samples):
    groups = defaultdict(list)
    for time, ms in samples:
        if ms is not None:
            for period in periods_of(time and time.date()):
                groups[period].append(ms)
    assert {(r.period, r.period_start) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.period, r.period_start])
        assert (r.samples, r.min_ms, r.max_ms) == (len(values), values[0], values[-1])
        for p, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - p * len(values)) for rank in ranks) <= max(1, len(values) / 100)


def test_periods_of_the_given_log(spark, sf001, scratch):
    got = tracing.latency_by_period(spark, sf001, scratch).collect()
    traces = T.trace_requests(tracing.parse_producer_logs(spark, sf001), with_first_time=True)
    check_ranks(got, [(r.first_time, r.send_ms) for r in traces.collect()])


def test_a_new_day_leaves_other_periods_alone(spark, scratch):
    draw = random.Random(2)
    samples = [(dt.datetime(2025, 1, 27, 23, 0) + dt.timedelta(minutes=i), draw.choice([None, draw.randint(0, 5000)])) for i in range(12_000)]
    samples += [(None, 7), (None, None)]
    traces = spark.createDataFrame(samples, "first_time timestamp, send_ms long")
    last = F.coalesce(F.to_date("first_time"), F.lit(dt.date(2025, 1, 1))) > F.lit(dt.date(2025, 2, 3))
    L.add_days(spark, L.daily_summaries(traces.filter(~last)), scratch + "/days", "a")
    before = {(r.period, r.period_start): r for r in L.latency_by_period(loaded(spark, scratch + "/days")).collect()}
    for _ in range(2):
        L.add_days(spark, L.daily_summaries(traces), scratch + "/days", "b")
    rows = L.latency_by_period(loaded(spark, scratch + "/days")).collect()
    check_ranks(rows, samples)
    touched = {p for time, _ in samples if time and time.date() > dt.date(2025, 2, 3) for p in periods_of(time.date())}
    assert {k: r for k, r in before.items() if k not in touched} == {
        (r.period, r.period_start): r for r in rows if (r.period, r.period_start) not in touched}


def plain_shift(sends):
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    spread = lambda v: sum((x - sum(v) / len(v)) ** 2 for x in v)
    options = []
    for start in sorted({hour(t) for t, _ in sends})[1:]:
        first, second = [m for t, m in sends if t < start], [m for t, m in sends if t >= start]
        options.append((round(spread(first) + spread(second), 5), start, len(first), len(second), sum(first) / len(first), sum(second) / len(second)))
    least = min(options, default=None)
    total = spread([m for _, m in sends])
    return least and (*least[1:], 1 - least[0] / total if total else 0.0)


def test_shifts_match_a_plain_search(spark, sf001):
    draw, start = random.Random(4), dt.datetime(2025, 3, 1)
    rows = []
    for node, jump in (("shifts", 30), ("flat", None), ("noise", 10**6), ("one hour", None)):
        for i in range(300):
            time = start + dt.timedelta(minutes=(10 * i if node != "one hour" else 0))
            ms = 5 if node == "flat" else draw.randint(10, 40) + (100 if i >= 6 * jump else 0) if jump else 3
            rows.append((node, i + 1, time, "sent", f"c{i}", ms))
    rows += [("shifts", 999, start, "sent", "c299", 10**6), ("shifts", 1000, None, "sent", "x", 10**6), ("shifts", 1001, start, "sent", None, 10**6)]
    made = spark.createDataFrame(rows, "log_file string, line_no long, log_time timestamp, stage string, correlation_id string, duration_ms long")
    given = tracing.parse_producer_logs(spark, sf001).select(*made.columns)
    for parsed in (made, given):
        sends = defaultdict(dict)
        for r in parsed.filter("stage = 'sent'").orderBy("line_no").collect():
            if r.log_time and r.correlation_id and r.duration_ms is not None:
                sends[r.log_file].setdefault(r.correlation_id, (r.log_time, r.duration_ms))
        want = {f: shift for f, own in sends.items() if (shift := plain_shift(list(own.values())))}
        got = {r.log_file: tuple(r)[1:] for r in L.latency_shifts(parsed).collect()}
        assert {f: g[:3] for f, g in got.items()} == {f: w[:3] for f, w in want.items()}
        assert all(got[f][3:] == pytest.approx(want[f][3:], abs=1e-6) for f in got)
    assert L.latency_shifts(made).filter("log_file = 'shifts'").first().shift_at == start + dt.timedelta(hours=30)


def test_stage_faults_match_a_plain_check(spark, sf001):
    draw = random.Random(9)
    rows = [(f"f{draw.randint(0, 1)}", i, draw.choice(list(L.BEFORE)), draw.choice([None, *map(str, range(200))])) for i in range(900)]
    made = spark.createDataFrame(rows, "log_file string, line_no long, stage string, correlation_id string")
    given = tracing.parse_producer_logs(spark, sf001).select(*made.columns)
    for parsed in (made, given):
        requests = defaultdict(lambda: defaultdict(list))
        for r in parsed.orderBy("line_no").collect():
            if r.correlation_id is not None:
                requests[r.log_file, r.correlation_id][r.stage].append(r.line_no)
        want, total = Counter(), Counter(f for f, _ in requests)
        for (file, _), lines in requests.items():
            sent = "sent" in lines or "send_failed" in lines
            missing = {"received": True, "preparing": sent or "created" in lines, "created": sent,
                       "sent": "created" in lines and "send_failed" not in lines}
            want.update((file, s, "missing") for s, needed in missing.items() if needed and s not in lines)
            want.update((file, s, "repeated") for s, own in lines.items() if len(own) > 1)
            want.update((file, s, "early") for s, own in lines.items() if any(b in lines and own[0] < lines[b][0] for b in L.BEFORE[s]))
        got = {(r.log_file, r.stage, r.fault): (r.requests, r.share) for r in L.stage_faults(parsed).collect()}
        assert got == {k: (n, pytest.approx(n / total[k[0]])) for k, n in want.items()} and got
