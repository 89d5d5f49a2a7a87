"""Jobs without a fixed output: consistency with exact reports, held-out accuracy, brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from orderflow.operators import curate as CU
from orderflow.operators import reports as R
from orderflow.plans import common


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return common.curated(spark, sf001).cache()


def test_sales_report_matches_fixed_reports(spark, sf001, curated):
    facts, lines = CU.fact_orders(curated), CU.explode_order_items(curated)
    catalog, profiles = common.catalog(spark, sf001), common.profiles(spark, sf001)
    by_cat = {r.group_value: r.revenue for r in R.sales_report(
        facts, lines, "category", products=catalog).collect()}
    want = {}
    for r in R.revenue_by_category_month(lines, catalog).collect():
        want[r.category] = want.get(r.category, 0) + r.revenue
    assert by_cat == want
    by_month = {r.group_value: r.orders for r in R.sales_report(facts, lines, "month").collect()}
    monthly = {f"{r.year}-{r.month:02d}": r.orders for r in R.monthly_sales(facts).collect()}
    assert by_month == monthly
    seg = R.sales_report(facts, lines, "segment", customers=profiles).collect()
    assert sum(r.orders for r in seg) == facts.count()
    top = R.sales_report(facts, lines, "customer_id", 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    revenues = [r.revenue for r in top]
    assert revenues == sorted(revenues, reverse=True)
