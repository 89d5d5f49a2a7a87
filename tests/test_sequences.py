"""Purchase sequences, column dependencies and order journeys against plain versions; all rows in the small cases are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path
from orderflow.operators import sequences as SQ
from orderflow.operators import tracing as T
from orderflow.plans import common, loading, reports, topic, tracing


def plain_sequences(orders, one_in, longest=99):
    """Followers of every frequent sequence, by trying each continuation on every customer's whole history."""
    histories = defaultdict(list)
    for customer, at, order_id, products in sorted(orders, key=lambda o: o[1:3]):
        histories[customer].append(set(products))

    def follows(history, sequence):
        orders = iter(history)
        return all(any(product in order for order in orders) for product in sequence)

    goods = sorted({p for h in histories.values() for order in h for p in order})
    found, last = {}, [()]
    while last and len(last[0]) < longest:
        tried = {(*s, p): sum(follows(h, (*s, p)) for h in histories.values()) for s in last for p in goods}
        last = [s for s, n in tried.items() if n * one_in >= len(histories)]
        found |= {s: tried[s] for s in last}
    return found, len(histories)


def check_sequences(spark, orders, path, one_in, **options):
    table = spark.createDataFrame(
        [(c, at, o, [(p,) for p in products]) for c, at, o, products in orders],
        "customer_id string, event_time timestamp, order_id string, items array<struct<product_id: string>>")
    found = SQ.purchase_sequences(SQ.purchases(table), path, one_in, **options)
    want, customers = plain_sequences(orders, one_in)
    assert {tuple(r.sequence): r.customers for r in found.collect()} == want
    got = {(*r.products, r.next_product): (r.customers, r.support, r.confidence) for r in SQ.next_purchase_patterns(found).collect()}
    assert got == {s: (n, n / customers, n / want[s[:-1]]) for s, n in want.items() if len(s) > 1}
    return got


def test_sequences_equal_a_plain_search(spark, scratch):
    draw = random.Random(4)
    start = datetime(2026, 3, 1, 20)
    # Few different times, so that orders of one customer share a moment and many share a day.
    orders = [(f"c{min(draw.randrange(40), 24)}", start + timedelta(hours=draw.randrange(30)), f"o{i}", draw.choices("abcdef", k=draw.randint(1, 4)))
              for i in range(110)]
    assert max(map(len, check_sequences(spark, orders, scratch, 4))) > 2
    same_order = [("c", start, "o1", ["a", "b"]), ("c", start, "o2", ["a"])]
    assert set(check_sequences(spark, same_order, f"{scratch}/same", 1)) == {("a", "a"), ("b", "a")}
    assert check_sequences(spark, [], f"{scratch}/none", 10) == {}


def test_only_long_histories_write_matches(spark, scratch):
    draw = random.Random(5)
    start = datetime(2026, 3, 1, 20)
    orders = [(f"c{min(draw.randrange(40), 24)}", start + timedelta(hours=draw.randrange(30)), f"o{i}", draw.choices("abcde", k=draw.randint(1, 3)))
              for i in range(110)]
    plain = check_sequences(spark, orders, f"{scratch}/all", 6)
    assert max(map(len, plain)) > 2 and not list(Path(scratch, "all").glob("matches-*"))
    # The last customer has a third of the orders and alone is over this limit.
    assert check_sequences(spark, orders, f"{scratch}/some", 6, longest_history=40) == plain
    assert list(Path(scratch, "some").glob("matches-*"))
    assert spark.read.parquet(str(next(Path(scratch, "some/large").glob("whole.*")))).count() == 1
    assert check_sequences(spark, orders, f"{scratch}/none", 6, longest_history=0) == plain


def plain_dependencies(rows, columns, one_in):
    found = {}
    for size in range(len(columns)):
        for kept in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - set(kept):
                if any(d == c and set(smaller) <= set(kept) for d, smaller in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in kept)][row[c]] += 1
                wrong = len(rows) - sum(max(g.values()) for g in groups.values())
                if wrong * one_in <= len(rows):
                    found[c, kept] = wrong
    return {(columns[c], ",".join(columns[i] for i in kept)): (n, n / len(rows)) for (c, kept), n in found.items()}


def test_journeys_follow_made_up_orders(spark):
    traces = spark.createDataFrame(
        [("a", True, "delivered"), ("a", True, "pending"), ("b", True, "send_failed"), ("c", None, "rejected"), (None, True, "pending")],
        "order_id string, accepted boolean, outcome string")
    lines = spark.createDataFrame([("b", True), ("b", True), ("d", False), ("a", True), (None, False)], "order_id string, is_valid boolean")
    records = spark.createDataFrame([("a", "a", True), ("a", "a", True), ("e", "e", False), ("f", "g", True), ("h", None, False)],
                                    "key string, order_id string, is_valid boolean")
    got = {r[0]: tuple(r[1:]) for r in T.order_journeys(traces, lines, records).collect()}
    assert got == {
        "a": (True, True, True, True, "facts", True, True, False),
        "b": (True, True, False, False, "files", True, False, True),
        "c": (True, False, False, False, "log", False, False, False),
        "d": (False, True, False, False, "files", False, False, False),
        "e": (False, False, True, False, "topic", False, False, False),
        "f": (False, False, True, False, "topic", False, False, False),
        "g": (False, False, False, True, "facts", False, False, False),
        "h": (False, False, True, False, "topic", False, False, False)}


def test_journeys_agree_with_the_other_jobs(spark, sf0001, scratch):
    got = tracing.order_journey_audit(spark, sf0001).toPandas().set_index("order_id")
    ids = lambda df, name="order_id": {v for (v,) in df.select(name).distinct().collect()} - {None}
    traces = tracing.trace_requests(spark, sf0001)
    assert set(got.index[got.in_log]) == ids(traces)
    assert set(got.index[got.accepted]) == ids(traces.filter("accepted"))
    assert set(got.index[got.in_files]) == ids(loading.read_order_files(spark, sf0001))
    assert set(got.index[got.in_topic]) == ids(topic.read_order_topic(spark, sf0001), "key")
    assert set(got.index[got.in_facts]) == ids(topic.fact_orders(spark, sf0001))
    assert set(got.index[got.recoverable]) == ids(loading.recover_missing_orders(spark, sf0001, scratch), "key")


def test_jobs_for_patterns_and_dependencies(spark, sf0001):
    found = {r.dependent: r.determinant for r in reports.order_line_dependencies(spark, sf0001).collect() if r.dependent == "customer_id"}
    assert found["customer_id"]
    curated = common.curated(spark, sf0001).select("customer_id", "event_time", "order_id", "items.product_id").collect()
    want, _ = plain_sequences([tuple(r) for r in curated], 10, longest=3)
    got = {(*r.products, r.next_product): r.customers for r in reports.next_purchase_patterns(spark, sf0001).collect() if len(r.products) < 3}
    assert got == {s: n for s, n in want.items() if len(s) > 1}
