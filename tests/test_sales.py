"""The sales cube and price periods against plain versions in pandas; all lines in the small cases are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from orderflow.operators import sales as S
from orderflow.plans import common, reports


def test_cube_equals_separate_reports(spark, sf0001):
    lines = common.lines(spark, sf0001).toPandas()
    people = {r.customer_id: (r.country_code, r.segment) for r in common.profiles(spark, sf0001).collect()}
    goods = {r.product_id: r.category for r in common.catalog(spark, sf0001).collect()}
    want = defaultdict(lambda: [0, Decimal(0), set(), set()])
    for r in lines.itertuples():
        country, segment = people.get(r.customer_id, (None, None))
        own = dict(zip(S.DIMENSIONS, (r.order_date.replace(day=1), country, segment, goods.get(r.product_id))))
        for size in range(5):
            for kept in combinations(S.DIMENSIONS, size):
                cell = want[",".join(kept), *(own[d] if d in kept else None for d in S.DIMENSIONS)]
                cell[0] += r.quantity
                cell[1] += r.line_amount
                cell[2].add(r.order_id)
                cell[3].add(r.customer_id)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in reports.sales_cube(spark, sf0001).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: tuple(v[:2]) for k, v in want.items()}
    for key, (_, _, orders, customers) in got.items():
        for estimate, exact in ((orders, len(want[key][2])), (customers, len(want[key][3]))):
            assert abs(estimate - exact) <= max(2 if exact <= 100 else 0, exact / 20)


def plain_periods(lines):
    days = defaultdict(lambda: defaultdict(list))
    for product, day, price, quantity in lines:
        days[product][day].append((price, quantity))
    found = []
    for product, own in days.items():
        current = None
        for day in sorted(own):
            prices = [p for p, _ in own[day]]
            price = max(prices, key=lambda p: (prices.count(p), p))
            if not current or current[3] != price:
                if current:
                    current[2] = day - dt.timedelta(1)
                current = [product, day, None, price, 0, 0, Decimal(0)]
                found.append(current)
            current[4] += len(prices)
            current[5] += sum(p != price for p in prices)
            current[6] += sum(q * (p - price) for p, q in own[day])
    return sorted(map(str, map(tuple, found)))


def test_price_periods_match_a_plain_walk(spark, sf0001):
    draw = random.Random(8)
    made = [(draw.choice("ab "), dt.date(2025, 1, 1) + dt.timedelta(draw.randint(0, 40)), Decimal(draw.choice(["1.00", "1.10", "0.00"])), draw.randint(1, 4))
            for _ in range(300)]
    table = spark.createDataFrame(made, "product_id string, order_date date, unit_price decimal(18,2), quantity long")
    given = common.lines(spark, sf0001).select(*table.columns)
    for lines in (table, given):
        rows = [tuple(r) for r in lines.collect()]
        assert sorted(str(tuple(r)) for r in S.product_price_periods(lines).collect()) == plain_periods(rows)
        matched = S.match_periods(lines, S.price_periods(S.price_counts(lines)))
        assert matched.count() == len(rows) and sorted(map(tuple, matched.select(*table.columns).collect())) == sorted(rows)
