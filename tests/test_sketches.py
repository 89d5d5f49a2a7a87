"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderflow.operators import curate as CU
from orderflow.operators import sketches as S
from orderflow.plans import common, tracing


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return common.curated(spark, sf001).cache()


def test_distinct_customers(curated):
    facts = CU.fact_orders(curated)
    got = S.approx_daily_distinct_customers(facts).toPandas().set_index("order_date")
    exact = facts.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n"),
                                            F.count(F.lit(1)).alias("orders")).toPandas()
    for r in exact.itertuples():
        est = got.loc[r.order_date, "customers_estimate"]
        assert got.loc[r.order_date, "orders"] == r.orders
        assert abs(est - r.n) <= (2 if r.n <= 100 else 0.05 * r.n)


def _rank_ok(values, estimate, p, tol=0.01):
    s = sorted(values)
    n = len(s)
    lo = sum(1 for v in s if v < estimate)
    hi = sum(1 for v in s if v <= estimate)
    target = p * n
    return lo - tol * n <= target <= hi + tol * n


def test_order_value_quantiles(curated):
    facts = CU.fact_orders(curated)
    got = S.approx_order_value_quantiles(facts).toPandas()
    f = facts.toPandas()
    f["y"] = pd.to_datetime(f["order_date"]).dt.year
    f["m"] = pd.to_datetime(f["order_date"]).dt.month
    for r in got.itertuples():
        prices = list(f[(f.y == r.year) & (f.m == r.month)]["price"])
        assert r.orders == len(prices) and r.max_price == max(prices)
        for p, est in ((0.5, r.p50_price), (0.9, r.p90_price), (0.99, r.p99_price)):
            assert _rank_ok(prices, est, p)


def test_send_latency_quantiles(spark, sf001):
    traces = tracing.trace_requests(spark, sf001).toPandas()
    got = tracing.approx_send_latency_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        values = list(traces[traces.outcome == r.outcome]["send_ms"].dropna())
        assert r.samples == len(values) and r.min_ms == min(values) and r.max_ms == max(values)
        for p, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(values, est, p)


@pytest.mark.parametrize("counters", [4096, 64])
def test_top_products_error_bound(curated, counters):
    lines = CU.explode_order_items(curated).repartition(6)
    got = S.approx_top_products(lines, k=20, counters=counters).toPandas()
    exact = lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).toPandas()
    total = exact["u"].sum()
    units = dict(zip(exact["product_id"], exact["u"]))
    bound = total / (counters + 1) * 1.0001
    assert list(got["rank"]) == list(range(1, 21))
    for r in got.itertuples():
        assert units[r.product_id] - bound <= r.units_estimate <= units[r.product_id]
    if counters >= 1000:
        twentieth = sorted(units.values(), reverse=True)[19]
        must = {p for p, u in units.items() if u > twentieth + 0.002 * total}
        assert must <= set(got["product_id"])
