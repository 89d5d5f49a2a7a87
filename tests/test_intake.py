"""Intake: binding request bodies, stamping ids, encoding records and answering requests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from orderflow.functions import contract as C

WHEN = dt.datetime(2024, 1, 1, 12, 0, 0)


def body(customer='"  Ångström & Co. "', items='[{"unit_price": 0.7, "quantity": 3, "product_id": "lamp"}]', price="2.1", more=""):
    """A request body; made up for the test, and malformed where a part given is."""
    return f'{{"price": {price}, "items": {items}, "customer_id": {customer}{more}}}'


BODIES = {
    "web:1": body(),
    "pretty": body(customer='"tab\\t and \\u00e9"', more=" ").replace(", ", " ,\n\t"),
    "own-ids": body(more=', "order_id": "X", "correlation_id": "Y", "timestamp": 5'),
    "empty-object": "{}",
    "price-off": body(price="50"),
    "price-twice": body(more=', "price": 9'),
    "extra-keys": body(items='[{"product_id": "lamp", "quantity": 1, "unit_price": 2, "gift": true}]', more=', "coupon": "A"'),
    "again": body(),
    "price-text": body(price='"2.1"'),
    "customer-number": body(customer="123"),
    "customer-boolean": body(customer="true"),
    "null-item": body(items="[null]"),
    "bad": "{bad",
    "cut": body()[:-1],
    "trailing": body() + " {}",
    "end-mark": body() + ',"~end"] more',
    "array": "[]",
    "customer-object": body(customer='{"id": 1}'),
    "items-scalar": body(items="5"),
    "items-number": body(items="[5]"),
    "price-word": body(price='"cheap"'),
    "empty": "",
    "null": "null",
}
FAIL = ["bad", "cut", "trailing", "end-mark", "array", "customer-object", "items-scalar", "items-number", "price-word", "empty", "null"]


def test_read_order_files(spark, scratch):
    from orderflow.operators import validate as V2
    from orderflow.sources.files import read_order_files
    path = f"{scratch}/events.jsonl"
    with open(path, "w") as fh:
        fh.write(json.dumps({"order_id": "ORD-1", "customer_id": "C", "items": [
            {"product_id": "P", "quantity": 1, "unit_price": 1.0}], "price": 1.0,
            "timestamp": 1}) + "\n")
        fh.write("{bad\n")
        fh.write('{"order_id": "ORD-2"} and more\n')
    got = V2.validate_orders(read_order_files(spark, path)).orderBy("is_valid").collect()
    assert [r.violations for r in got] == [["root.json"], ["root.json"], []]
    assert sorted(str(r.key) for r in read_order_files(spark, path).collect()) == ["None", "None", "ORD-1"]
