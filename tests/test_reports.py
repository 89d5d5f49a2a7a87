"""Reports and curation against brute-force pandas versions over the same curated orders."""

from __future__ import annotations

import itertools
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderflow.operators import curate as CU
from orderflow.operators import reports as R
from orderflow.plans import common, topic


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return common.curated(spark, sf001).cache()


@pytest.fixture(scope="module")
def facts_pd(curated):
    return CU.fact_orders(curated).toPandas()


@pytest.fixture(scope="module")
def lines_pd(curated):
    return CU.explode_order_items(curated).toPandas()


def test_dedupe_matches_brute_force(spark, sf001):
    judged = common.judged(spark, sf001).filter("is_valid")
    typed = CU.typed_event(judged).select("order_id", "timestamp", "value", "offset", "partition")
    pdf = typed.toPandas()
    want = (pdf.sort_values(["order_id", "timestamp", "value", "offset", "partition"])
            .groupby("order_id").head(1).set_index("order_id"))
    got = topic.dedupe_orders(spark, sf001).toPandas().set_index("order_id")
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got.sort_index()[["partition", "offset", "value", "timestamp"]],
                                  want.sort_index()[["partition", "offset", "value", "timestamp"]],
                                  check_dtype=False)


def test_dedupe_is_idempotent_and_order_free(spark, sf001):
    judged = common.judged(spark, sf001).filter("is_valid")
    typed = CU.typed_event(judged)
    once = CU.dedupe_orders(typed)
    shuffled = CU.dedupe_orders(typed.orderBy(F.rand(11)))
    assert sorted(once.collect()) == sorted(shuffled.collect())
    again = CU.dedupe_orders(typed.join(once.select("order_id", "offset", "partition"),
                                        ["order_id", "offset", "partition"]))
    assert sorted(again.collect()) == sorted(once.collect())


def test_items_total_and_lines_reconcile(facts_pd, lines_pd):
    per_order = lines_pd.groupby("order_id")["line_amount"].sum()
    joined = facts_pd.set_index("order_id").join(per_order)
    assert (joined["items_total"] == joined["line_amount"]).all()
    assert len(lines_pd) == facts_pd["item_count"].sum()


def test_daily_revenue_equals_fact_total(curated, facts_pd):
    daily = R.daily_order_metrics(curated).toPandas()
    assert daily["revenue"].sum() == facts_pd["price"].sum()
    assert daily["order_count"].sum() == len(facts_pd)


def test_monthly_and_customer_reports(curated, facts_pd):
    f = facts_pd.copy()
    f["ym"] = pd.to_datetime(f["order_date"]).dt.to_period("M")
    want = f.groupby("ym").agg(orders=("order_id", "size"), customers=("customer_id", "nunique"))
    got = R.monthly_sales(CU.fact_orders(curated)).toPandas()
    got["ym"] = pd.PeriodIndex.from_fields(year=got["year"], month=got["month"], freq="M")
    got = got.set_index("ym").sort_index()
    assert list(got["orders"]) == list(want.sort_index()["orders"])
    assert list(got["customers"]) == list(want.sort_index()["customers"])
    top = R.top_customers(R.revenue_by_customer(CU.fact_orders(curated))).toPandas()
    per = f.groupby("customer_id")["price"].sum().reset_index()
    per = per.sort_values(["price", "customer_id"], ascending=[False, True]).head(10)
    assert list(top["customer_id"]) == list(per["customer_id"])
    assert list(top["rank"]) == list(range(1, 11))


def test_new_vs_returning(curated, facts_pd):
    got = R.new_vs_returning_daily(CU.fact_orders(curated)).toPandas().set_index("order_date")
    f = facts_pd.copy()
    first = f.groupby("customer_id")["order_date"].transform("min")
    f["new"] = f["order_date"] == first
    for day, g in f.groupby("order_date"):
        row = got.loc[day]
        assert row.new_customers == g[g.new]["customer_id"].nunique()
        assert row.new_orders == g.new.sum()
        assert row.returning_orders == (~g.new).sum()
        assert row.new_revenue + row.returning_revenue == g["price"].sum()


def test_cohort_retention(curated, facts_pd):
    got = R.customer_cohort_retention(CU.fact_orders(curated)).toPandas()
    f = facts_pd.copy()
    f["month"] = pd.to_datetime(f["order_date"]).dt.to_period("M")
    f["cohort"] = f.groupby("customer_id")["month"].transform("min")
    f["since"] = (f["month"] - f["cohort"]).apply(lambda d: d.n)
    want = f.groupby(["cohort", "since"])["customer_id"].nunique()
    size = f.groupby("cohort")["customer_id"].nunique()
    assert len(got) == len(want)
    for _, r in got.iterrows():
        key = (pd.Period(r.cohort_month, "M"), r.months_since)
        assert r.active_customers == want[key]
        assert r.cohort_size == size[key[0]]


def test_customer_order_intervals(curated, facts_pd):
    got = R.customer_order_intervals(CU.fact_orders(curated)).toPandas().set_index("customer_id")
    f = facts_pd.sort_values(["customer_id", "event_time", "order_id"])
    for cid, g in f.groupby("customer_id"):
        if len(g) < 2:
            assert cid not in got.index
            continue
        gaps = g["event_time"].diff().dropna().dt.total_seconds() / 86400
        row = got.loc[cid]
        assert row.repeat_orders == len(g) - 1
        assert row.min_gap_days == pytest.approx(gaps.min(), abs=1e-6)
        assert row.max_gap_days == pytest.approx(gaps.max(), abs=1e-6)
        assert row.mean_gap_days == pytest.approx(gaps.mean(), abs=1e-6)


def test_product_pairs(curated, lines_pd):
    got = R.product_pairs(CU.explode_order_items(curated)).toPandas()
    baskets = lines_pd.groupby("order_id")["product_id"].apply(lambda s: sorted(set(s)))
    counts = Counter(p for b in baskets for p in itertools.combinations(b, 2))
    want = {k: v for k, v in counts.items() if v >= 5}
    assert {(r.product_a, r.product_b): r.orders for r in got.itertuples()} == want


def test_daily_trend(curated):
    daily = R.daily_order_metrics(curated)
    got = R.daily_revenue_trend(daily).toPandas().sort_values("order_date")
    d = daily.toPandas().set_index("order_date")["revenue"]
    days = pd.date_range(d.index.min(), d.index.max()).date
    rev = [d.get(x, Decimal("0.00")) for x in days]
    assert list(got["order_date"]) == list(days)
    running = list(itertools.accumulate(rev))
    assert list(got["running_revenue"]) == running
    for i, row in enumerate(got.itertuples()):
        window = sum(rev[max(0, i - 6): i + 1], Decimal("0"))
        assert row.avg7_revenue == (window / 7).quantize(Decimal("0.01"), "ROUND_HALF_UP")


def test_histogram_and_mismatch(curated, facts_pd):
    hist = R.order_size_histogram(CU.fact_orders(curated)).toPandas()
    assert hist["orders"].sum() == len(facts_pd)
    assert hist["share"].sum() == pytest.approx(1.0)
    mismatch = R.price_mismatch_report(curated).toPandas()
    cur = curated.select("price_delta").toPandas()
    assert mismatch["mismatched"].sum() == (cur["price_delta"] != 0).sum()
    assert mismatch["delta_sum"].sum() == cur["price_delta"].sum()


def test_product_daily_prices(spark, sf001):
    from orderflow.plans import reports as P
    got = P.product_daily_prices(spark, sf001).toPandas().set_index(["product_id", "order_date"])
    lines = P._lines_with_time(common.curated(spark, sf001)).toPandas()
    lines = lines.sort_values(["event_time", "order_id", "item_pos"])
    for key, g in lines.groupby(["product_id", "order_date"]):
        row = got.loc[key]
        assert row.last_price == g["unit_price"].iloc[-1]
        assert row.lines == len(g) and row.distinct_prices == g["unit_price"].nunique()
