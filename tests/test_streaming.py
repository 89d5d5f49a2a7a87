"""Streaming jobs over a folder fed file by file: watermarks, late rows and restarts."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.operators import reports as R
from orderflow.plans import common, topic
from orderflow.streaming import jobs
from orderflow.streaming.runtime import LateRows, late_rows, run

T0 = 1704067200000  # 2024-01-01T00:00:00Z in epoch milliseconds
DAY = 86_400_000


# Events are made up for the test.
def event(order_id, ts, price=10.0):
    return json.dumps({
        "order_id": order_id, "correlation_id": "c-" + order_id.lower(), "customer_id": "C1",
        "items": [{"product_id": "P1", "quantity": 1, "unit_price": price}],
        "price": price, "timestamp": ts,
    })


# Four micro-batches: a day opens, a redelivery plus a jump of three days,
# the first day closes, then a row far behind the watermark arrives.
BATCHES = [
    [("ORD-A", T0), ("ORD-B", T0 + 5)],
    [("ORD-A", T0), ("ORD-C", T0 + 3 * DAY)],
    [("ORD-D", T0 + 3 * DAY + 1)],
    [("ORD-L", T0 + 7)],
]


def write_batches(folder, batches, start=0):
    """Write one parquet file per batch into ``folder/order_records.parquet``."""
    target = os.path.join(folder, "order_records.parquet")
    os.makedirs(target, exist_ok=True)
    offset = sum(len(b) for b in BATCHES[:start])
    for i, batch in enumerate(batches, start):
        rows = []
        for oid, ts in batch:
            rows.append({"key": oid, "value": event(oid, ts), "topic": "order-created",
                         "partition": 0, "offset": offset, "timestamp": ts + 1000})
            offset += 1
        table = pa.table({
            "key": [r["key"] for r in rows], "value": [r["value"] for r in rows],
            "topic": [r["topic"] for r in rows],
            "partition": pa.array([r["partition"] for r in rows], pa.int32()),
            "offset": pa.array([r["offset"] for r in rows], pa.int64()),
            "timestamp": pa.array([r["timestamp"] for r in rows], pa.timestamp("ms", tz="UTC")),
        })
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


def test_dedupe_drops_late_rows(spark, scratch):
    tables = write_batches(os.path.join(scratch, "in"), BATCHES)
    out = os.path.join(scratch, "out")
    got = jobs.stream_order_dedupe(spark, tables, out, max_files=1, delay="1 hour")
    assert sorted(r.order_id for r in got.collect()) == ["ORD-A", "ORD-B", "ORD-C", "ORD-D"]
    late = late_rows(spark, f"{out}/late_rows").agg({"rows_dropped_by_watermark": "sum"})
    assert late.first()[0] == 1


def test_late_rows_of_other_queries_do_not_count(spark, scratch):
    """A second stream in the session drops its own late rows under the same batch numbers."""
    tables = write_batches(os.path.join(scratch, "in"), BATCHES)
    other = jobs._deduped(spark, tables, "1 hour", 1).writeStream.format("noop").option(
        "checkpointLocation", os.path.join(scratch, "other"))
    with LateRows(spark, os.path.join(scratch, "late"), "never started") as late:
        run(other, spark=spark)
        late.ended.set()
    assert not os.path.exists(os.path.join(scratch, "late"))


def test_daily_metrics_upsert(spark, scratch):
    tables = write_batches(os.path.join(scratch, "in"), BATCHES)
    got = jobs.stream_daily_metrics(spark, tables, os.path.join(scratch, "out"), max_files=1,
                                    delay="1 hour")
    rows = {str(r.order_date): (r.order_count, str(r.revenue)) for r in got.collect()}
    assert rows == {"2024-01-01": (2, "20.00"), "2024-01-04": (2, "20.00")}


def test_one_batch_equals_batch_report(spark, sf0001, scratch):
    got = jobs.stream_daily_metrics(spark, sf0001, os.path.join(scratch, "out"))
    want = R.daily_order_metrics(common.curated(spark, sf0001))
    assert sorted(got.collect()) == sorted(want.collect())


def test_fact_upsert_survives_restart_and_replay(spark, scratch):
    folder = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    write_batches(folder, BATCHES[:2])
    jobs.stream_fact_upsert(spark, folder, out, max_files=1)
    write_batches(folder, BATCHES[2:], start=2)
    first = sorted(jobs.stream_fact_upsert(spark, folder, out, max_files=1).collect())
    again = sorted(jobs.stream_fact_upsert(spark, folder, out, max_files=1).collect())
    assert first == again
    want = sorted(common.facts(spark, folder).collect())
    assert first == want


def test_landing_and_curation_exactly_once(spark, scratch):
    folder = os.path.join(scratch, "in")
    out = os.path.join(scratch, "land")
    write_batches(folder, BATCHES[:2])
    jobs.stream_topic_landing(spark, folder, out, max_files=1)
    write_batches(folder, BATCHES[2:], start=2)
    landed = jobs.stream_topic_landing(spark, folder, out, max_files=1)
    assert landed.count() == sum(len(b) for b in BATCHES)
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    cur_out = os.path.join(scratch, "cur")
    curated = jobs.stream_curate_orders(spark, folder, cur_out, max_files=1)
    rejected = topic.quarantine_table(spark, cur_out)
    assert curated.count() + rejected.count() == landed.count()


def test_request_traces_stream(spark, sf0001, scratch):
    from orderflow.plans import tracing
    lines = spark.read.parquet(f"{sf0001}/producer_logs.parquet").repartition(3)
    lines.write.parquet(os.path.join(scratch, "in", "producer_logs.parquet"))
    want = sorted(map(str, tracing.trace_requests(spark, sf0001).collect()))
    for files in (None, 1):
        got = jobs.stream_request_traces(spark, os.path.join(scratch, "in"), os.path.join(scratch, f"t{files}"), files)
        assert sorted(map(str, got.collect())) == want
