"""Random event documents: Spark's contract checks against a direct Python reading of the rules."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators import validate as V
from tests.conftest import records_df

# Documents are generated at random for the test.
MISSING = object()
MIN_MS, MAX_MS = -62135596800000, 253402300799999

scalars = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)),
    st.sampled_from(["", "ORD-1", "ord-1", "X9", "2", "21.0", "ORD-A\n", "Ü"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.just({}))
maybe = lambda s: st.one_of(st.just(MISSING), s)

item = st.one_of(
    scalars,
    st.fixed_dictionaries({}, optional={
        "product_id": st.one_of(st.sampled_from(["P1", "SKU-1"]), values),
        "quantity": st.one_of(st.integers(0, 5), st.sampled_from([2.0, 2.5, 10**20]), values),
        "unit_price": st.one_of(st.floats(0, 100).map(lambda x: round(x, 2)),
                                st.sampled_from([-0.01, 1e30]), values),
        "extra": values,
    }),
)
doc = st.fixed_dictionaries({}, optional={
    "order_id": st.one_of(st.sampled_from(["ORD-1", "ORD-AB-9"]), values),
    "customer_id": st.one_of(st.just("C1"), values),
    "items": st.one_of(st.lists(item, max_size=3), values),
    "price": st.one_of(st.floats(0, 1000).map(lambda x: round(x, 2)),
                       st.sampled_from([-1, 1e30]), values),
    "timestamp": st.one_of(st.integers(MIN_MS - 5, MAX_MS + 5),
                           st.sampled_from([2.0, 2.5, 2**63 - 1]), values),
    "coupon": values,
})


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integer(v):
    return is_number(v) and (isinstance(v, int) or float(v).is_integer())


def fits_money(v):
    return abs(round(v, 2)) < 1e16


def expected(d):
    codes = set()
    for f in ["order_id", "customer_id", "items", "price", "timestamp"]:
        if f not in d:
            codes.add(f"{f}.required")
    if "order_id" in d:
        v = d["order_id"]
        if not isinstance(v, str):
            codes.add("order_id.type")
        elif not re.fullmatch(r"[A-Z0-9-]+", v) or v.endswith("\n"):
            codes.add("order_id.pattern")
    if "customer_id" in d and not isinstance(d["customer_id"], str):
        codes.add("customer_id.type")
    if "items" in d:
        items = d["items"]
        if not isinstance(items, list):
            codes.add("items.type")
        elif not items:
            codes.add("items.min_items")
        else:
            for x in items:
                if not isinstance(x, dict):
                    codes.add("item.type")
                    continue
                for f in ["product_id", "quantity", "unit_price"]:
                    if f not in x:
                        codes.add(f"item.{f}.required")
                if "product_id" in x and not isinstance(x["product_id"], str):
                    codes.add("item.product_id.type")
                if "quantity" in x:
                    q = x["quantity"]
                    if not is_integer(q):
                        codes.add("item.quantity.type")
                    elif q < 1:
                        codes.add("item.quantity.minimum")
                    elif q >= 2**63:
                        codes.add("item.quantity.range")
                if "unit_price" in x:
                    u = x["unit_price"]
                    if not is_number(u):
                        codes.add("item.unit_price.type")
                    else:
                        if u < 0:
                            codes.add("item.unit_price.minimum")
                        if not fits_money(u):
                            codes.add("item.unit_price.range")
    if "price" in d:
        p = d["price"]
        if not is_number(p):
            codes.add("price.type")
        else:
            if p < 0:
                codes.add("price.minimum")
            if not fits_money(p):
                codes.add("price.range")
    if "timestamp" in d:
        t = d["timestamp"]
        if not is_integer(t):
            codes.add("timestamp.type")
        elif not MIN_MS <= t <= MAX_MS:
            codes.add("timestamp.range")
    return sorted(codes)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(doc, min_size=20, max_size=40))
def test_random_documents(spark, docs):
    texts = [json.dumps(d) for d in docs]
    got = V.validate_orders(records_df(spark, texts)).orderBy("offset").collect()
    for d, text, row in zip(docs, texts, got):
        assert row.violations == expected(d), text
        assert row.is_valid == (not expected(d))
