"""Quality checks and log reconciliation against brute-force pandas versions."""

from __future__ import annotations

import pandas as pd
import pytest

from orderflow.plans import topic, tracing


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    df = topic._judged_decoded(spark, sf001).select(
        "partition", "offset", "key", "value", "record_time", "order_id", "is_valid", "timestamp",
        "customer_id", "items", "price")
    pdf = df.drop("items").toPandas()
    pdf["items_null"] = df.select(df["items"].isNull().alias("n")).toPandas()["n"]
    return pdf


def test_data_quality_daily(spark, sf001, decoded):
    got = topic.data_quality_daily(spark, sf001).toPandas().set_index("record_date")
    d = decoded.copy()
    d["day"] = d["record_time"].dt.date
    d = d.sort_values(["record_time", "offset"])
    valid = d[d.is_valid]
    redelivered = valid.duplicated(["key", "value"], keep="first")
    payloads = valid.groupby("order_id")["value"].nunique()
    first_day = valid.groupby("order_id")["day"].first()
    conflicts = first_day[payloads[payloads >= 2].index].value_counts()
    for day, g in d.groupby("day"):
        row = got.loc[day]
        assert row.records == len(g)
        assert row.invalid == (~g.is_valid).sum()
        assert row.valid_orders == g[g.is_valid]["order_id"].nunique()
        assert row.redeliveries == redelivered[valid.day == day].sum()
        assert row.conflicting_ids == conflicts.get(day, 0)


def test_null_and_duplicate_checks(spark, sf001, decoded):
    nulls = {r.column_name: r for r in topic.null_checks(spark, sf001).collect()}
    assert nulls["order_id"].null_count == decoded["order_id"].isna().sum()
    assert nulls["price"].null_count == decoded["price"].isna().sum()
    assert nulls["items"].null_count == decoded["items_null"].sum()
    assert all(r.row_count == len(decoded) for r in nulls.values())
    dups = topic.duplicate_checks(spark, sf001).toPandas().set_index("order_id")
    d = decoded.dropna(subset=["order_id"])
    g = d.groupby("order_id").agg(copies=("value", "size"), payloads=("value", "nunique"))
    g = g[g.copies > 1]
    assert set(dups.index) == set(g.index)
    for oid, r in g.iterrows():
        assert dups.loc[oid, "copies"] == r.copies
        assert dups.loc[oid, "kind"] == ("redelivery" if r.payloads == 1 else "conflict")


def test_late_records(spark, sf001, decoded):
    got = topic.late_record_report(spark, sf001).toPandas().set_index("event_date")
    v = decoded[decoded.is_valid].copy()
    v["lateness"] = (v["record_time"].astype("int64") // 1_000_000) - v["timestamp"]
    v["day"] = pd.to_datetime(v["timestamp"], unit="ms").dt.date
    for day, g in v.groupby("day"):
        assert got.loc[day, "records"] == len(g)
        assert got.loc[day, "late_records"] == (g.lateness > 600_000).sum()
        assert got.loc[day, "max_lateness_ms"] == g.lateness.max()


def test_lost_orders_and_reconcile(spark, sf001):
    parsed = tracing.parse_producer_logs(spark, sf001).toPandas()
    traces = tracing.trace_requests(spark, sf001).toPandas().set_index("correlation_id")
    lost = tracing.lost_orders(spark, sf001).toPandas().set_index("correlation_id")
    want = traces[(traces.accepted) & (traces.outcome == "send_failed")]
    assert set(lost.index) == set(want.index)
    failed = parsed[parsed.stage == "send_failed"].sort_values(["log_file", "line_no"])
    first_error = failed.groupby("correlation_id")["error"].first()
    keys = set(spark.read.parquet(f"{sf001}/order_records.parquet").select("key").toPandas()["key"])
    for cid, r in lost.iterrows():
        assert r.error == first_error[cid]
        assert r.in_topic == (want.loc[cid, "order_id"] in keys)
    rec = tracing.reconcile_traces_with_topic(spark, sf001).toPandas()
    assert len(rec) == (traces.outcome == "delivered").sum()
    assert rec["record_found"].all() and rec["key_matches"].mean() > 0.9


def test_log_coverage_counts(spark, sf001):
    cov = tracing.log_coverage(spark, sf001).toPandas()
    parsed = tracing.parse_producer_logs(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/producer_logs.parquet").toPandas()
    for r in cov.itertuples():
        assert r.lines == (raw.log_file == r.log_file).sum()
        p = parsed[parsed.log_file == r.log_file]
        assert r.parsed == len(p) and r.sent == (p.stage == "sent").sum()


def test_delivery_sla_daily(spark, sf001):
    traces = tracing.trace_requests(spark, sf001).toPandas()
    from orderflow.operators import tracing as T
    timed = T.trace_requests(tracing.parse_producer_logs(spark, sf001), with_first_time=True)
    got = T.delivery_sla_daily(timed, 200).toPandas().set_index("log_date")
    t = timed.toPandas()
    t["day"] = t["first_time"].dt.date
    assert got["requests"].sum() == len(traces)
    for day, g in t.groupby("day"):
        row = got.loc[day]
        d = g[g.outcome == "delivered"]
        assert row.requests == len(g) and row.delivered == len(d)
        assert row.within_target == (d.send_ms <= 200).sum()
        assert row.lost == ((g.accepted) & (g.outcome == "send_failed")).sum()
