"""Incremental loads, event files, recovery of missing orders and the reports on repeated baskets.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.operators import quality, reports
from orderflow.plans import common, loading
from orderflow.sinks.tables import loaded
from orderflow.sources.files import lines_of_files
from tests.conftest import records_df


def test_weekly_load_ends_with_the_fact_table(spark, sf0001, scratch):
    first = loading.incremental_order_load(spark, sf0001, scratch).orderBy("week_start").collect()
    facts = sorted(common.facts(spark, sf0001).collect())
    assert sorted(loading.order_facts(spark, scratch).collect()) == facts
    assert all(r.week_start.weekday() == 0 for r in first)
    assert (first[-1].table_orders, first[-1].table_revenue) == (len(facts), sum(r.price for r in facts))
    assert sum(r.records for r in first) == common.records(spark, sf0001).count()
    assert sum(r.rejected for r in first) == loading.quarantine(spark, scratch).count()
    # A second run loads every week again and changes nothing.
    assert loading.incremental_order_load(spark, sf0001, scratch).orderBy("week_start").collect() == first
    assert sorted(loading.order_facts(spark, scratch).collect()) == facts


def test_metrics_after_each_load_equal_a_full_rebuild(spark, sf0001, scratch):
    staged, weeks = loading.stage_weeks(spark, sf0001, scratch)
    seen = []
    for week in weeks[:4]:
        loading.load_week(staged, scratch, week)
        loading.load_metrics(spark, scratch, week)
        metrics = loaded(spark, f"{scratch}/metrics")
        assert sorted(loading.current_metrics(metrics).collect()) == sorted(
            reports.daily_order_metrics(loading.order_facts(spark, scratch)).collect())
        seen.append(sorted(metrics.filter(F.col("week_start") == week).collect()))
    loading.load_metrics(spark, scratch, weeks[1])
    metrics = loaded(spark, f"{scratch}/metrics")
    assert [sorted(metrics.filter(F.col("week_start") == w).collect()) for w in weeks[:4]] == seen


def test_metrics_job_ends_with_the_daily_report(spark, sf0001, scratch):
    got = loading.incremental_daily_metrics(spark, sf0001, scratch)
    want = sorted(reports.daily_order_metrics(common.curated(spark, sf0001)).collect())
    assert sorted(loading.current_metrics(got).collect()) == want
    sums = got.groupBy("order_date").agg(F.sum("count_change").alias("n"), F.sum("revenue_change").alias("r")).filter("n <> 0 or r <> 0")
    assert sorted((r.order_date, r.n, r.r) for r in sums.collect()) == [tuple(r) for r in want]
    assert got.columns == ["week_start", "order_date", "order_count", "revenue", "count_change", "revenue_change"]


def test_only_orders_that_come_again_are_compared(spark, scratch, monkeypatch):
    compared, metric_changes = [], loading.metric_changes
    monkeypatch.setattr(loading, "metric_changes", lambda batch, earlier: compared.append(
        sorted(r.order_id for r in earlier.collect())) or metric_changes(batch, earlier))
    weeks = [dt.date(2026, 1, 5), dt.date(2026, 1, 12)]
    rows = [(weeks[0], True, order, 0, "v", 1) for order in "ABCD"] + [(weeks[1], order != "C", order, 0, "v", 1) for order in "BCE"]
    table = spark.createDataFrame(rows, "week_start date, is_valid boolean, order_id string, timestamp long, value string, price int")
    for week in weeks:
        loading.load_week(table.withColumn("price", F.col("price").cast("decimal(18,2)")), scratch, week)
        loading.load_metrics(spark, scratch, week)
    assert compared == [[], ["B"]]


def test_replaced_orders_move_between_days(spark, scratch):
    day = 86_400_000
    rows = [(1, "A", 5 * day, "v", 3), (1, "B", 5 * day, "v", 4), (1, "C", 6 * day, "v", 1), (2, "A", 4 * day, "v", 9), (2, "A", 4 * day, "v", 9),
            (2, "B", 5 * day, "u", 4), (2, "C", 7 * day, "v", 2), (3, "B", 3 * day, "v", 4), (None, "D", 0, "v", 5)]
    table = spark.createDataFrame([(w and dt.date(2026, 1, 5) + dt.timedelta(7 * w), True, o, t, v, p) for w, o, t, v, p in rows],
                                  "week_start date, is_valid boolean, order_id string, timestamp long, value string, p int")
    table = table.withColumn("price", F.col("p").cast("decimal(18,2)")).drop("p")
    got = []
    for week in [None, *(dt.date(2026, 1, 5) + dt.timedelta(7 * w) for w in (1, 2, 3))]:
        loading.load_week(table, scratch, week)
        loading.load_metrics(spark, scratch, week)
        got.append([(r.order_date.day, r.order_count, int(r.revenue), r.count_change, int(r.revenue_change)) for r in
                    loaded(spark, f"{scratch}/metrics").filter(F.col("week_start").eqNullSafe(F.lit(week).cast("date"))).orderBy("order_date").collect()])
    assert got == [[(1, 1, 5, 1, 5)], [(6, 2, 7, 2, 7), (7, 1, 1, 1, 1)], [(5, 1, 9, 1, 9), (6, 1, 4, -1, -3)], [(4, 1, 4, 1, 4), (6, 0, 0, -1, -4)]]


def test_load_report_counts_replaced_orders(spark):
    weeks = [dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)]
    rows = [(weeks[0], True, "A", 50, "v", 1.0), (weeks[0], True, "B", 50, "v", 2.0), (weeks[0], False, None, None, "x", None),
            (weeks[1], True, "A", 50, "v", 1.0), (weeks[1], True, "B", 40, "w", 5.0), (weeks[2], False, None, None, None, None)]
    table = spark.createDataFrame(rows, "week_start date, is_valid boolean, order_id string, timestamp long, value string, p double")
    got = loading.load_report(table.withColumn("price", F.col("p").cast("decimal(18,2)"))).orderBy("week_start").collect()
    assert [tuple(r)[1:7] for r in got] == [(3, 1, 2, 0, 0, 2), (2, 0, 0, 2, 1, 2), (1, 1, 0, 0, 0, 2)]
    assert [float(r.table_revenue) for r in got] == [3.0, 6.0, 6.0]


def test_lines_of_files(spark):
    files = [("a", '{"x": 1}\r\n\n \t\r{"x": 2}\u2028tail\n'), ("b", ""), ("c", None), ("d", "cut"), ("d", "cut")]
    got = lines_of_files(spark.createDataFrame(files, "file_name string, content string")).collect()
    assert Counter(map(tuple, got)) == Counter(
        [("a", '{"x": 1}'), ("a", '{"x": 2}\u2028tail'), ("d", "cut"), ("d", "cut")])


def test_recovery_publishes_each_missing_order_once(spark, sf0001, scratch):
    valid = lambda rows: rows.filter("is_valid").select(F.variant_get("_f_order_id", "$", "string").alias("k"))
    from orderflow.operators import validate as V
    lines = valid(V.judge(loading.file_lines(spark, sf0001)))
    want = {r.k for r in lines.collect()} - {r.k for r in valid(common.judged(spark, sf0001)).collect()}
    got = loading.recover_missing_orders(spark, sf0001, scratch).collect()
    assert want and sorted(r.key for r in got) == sorted(want)
    assert all(json.loads(r.value)["order_id"] == r.key for r in got)
    assert sorted(loading.recover_missing_orders(spark, sf0001, scratch).collect()) == sorted(got)
    rejected = loaded(spark, f"{scratch}/quarantine")
    assert rejected.count() > 0 and rejected.filter(F.size("violations") == 0).count() == 0


def test_repeated_orders(spark):
    a, b = ("P1", 1, 2.5), ("P2", 3, 1.0)
    rows = [("1", "c", [a, b], 0), ("2", "c", [b, a], 600), ("3", "c", [a, b], 1201), ("4", "c", [a, b, b], 1201),
            ("5", "d", [a, b], 1), ("6", "d", [a, b], 1)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, "
                                   "items array<struct<product_id string, quantity long, unit_price double>>, s long").select(
        "*", F.lit(5).cast("decimal(18,2)").alias("price"), F.timestamp_seconds("s").alias("event_time"))
    got = reports.repeated_order_suspects(orders)
    assert sorted((r.order_id, r.previous_order_id, r.gap_ms) for r in got.collect()) == [("2", "1", 600_000), ("6", "5", 0)]


def test_field_profile(spark):
    values = ['{"order_id": "a", "items": [{"quantity": 1, "x": null}, {"quantity": 2.5}, 5], "Price ": 1e3}',
              '{"order_id": 7, "items": {}, "price": true}', "[1]", "null", '{"cut": ', None, "{}"]
    got = quality.payload_field_profile(C.with_fields(records_df(spark, values)))
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted([
        ("event", "order_id", "string", 1, True), ("event", "order_id", "number", 1, True), ("event", "items", "array", 1, True),
        ("event", "items", "object", 1, True), ("event", "Price ", "number", 1, False), ("event", "price", "boolean", 1, True),
        ("item", "quantity", "number", 1, True), ("item", "x", "null", 1, False)])


def test_field_profile_skips_parsing_usual_events_only(spark):
    item = '{"product_id": "P", "quantity": 1, "unit_price": 2.5}'
    event = '{"order_id": "A", "correlation_id": %s, "customer_id": "correlation_id", "items": [%s], "price": 2, "timestamp": 3}'
    values = [event % ('"x"', item), event % ('"y"', f"{item}, {item}"), event % ("null", item), event % ("7", item),
              event % ('"x"', item.replace("}", ', "gift": true}')), event.replace('"correlation_id": %s, ', "") % item, "[]", None]
    fielded = C.with_unusual_fields(records_df(spark, values))
    assert [r["_usual"] for r in fielded.orderBy("offset").collect()] == [True] * 2 + [False] * 6
    profile = lambda df: sorted(tuple(r) for r in quality.payload_field_profile(df).collect())
    assert profile(fielded) == profile(C.with_fields(records_df(spark, values)))
    # Each record's fields are found once: no filter repeats the work where they are found.
    plan = quality.payload_field_profile(fielded)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan.split("Generate inline")[-1]


def test_recommendations_equal_brute_force(spark):
    baskets = {f"o{i}": {f"p{(i * k) % 11}" for k in range(1, 2 + i % 4)} for i in range(150)}
    buyer = {o: f"c{int(o[1:]) % 40}" for o in baskets}
    lines = [(o, buyer[o], p) for o, ps in baskets.items() for p in ps]
    holds, bought = defaultdict(set), defaultdict(set)
    for o, c, p in lines:
        holds[p].add(o)
        bought[c].add(p)
    near = defaultdict(list)
    for a, b in itertools.permutations(holds, 2):
        if len(holds[a] & holds[b]) >= 5:
            near[a].append((-len(holds[a] & holds[b]) / len(holds[a] | holds[b]), b))
    want = []
    for c, own in bought.items():
        score = Counter()
        for p in own:
            for s, q in sorted(near[p])[:3]:
                score[q] -= s
        best = sorted((-round(s, 6), q) for q, s in score.items() if q not in own and q != "p3")[:5]
        want += [(c, i, q, -s) for i, (s, q) in enumerate(best, 1)]
    catalog = spark.createDataFrame([(p, p != "p3") for p in holds], "product_id string, is_active boolean")
    table = spark.createDataFrame(lines, "order_id string, customer_id string, product_id string")
    got = reports.product_recommendations(table, catalog, neighbours=3).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)
