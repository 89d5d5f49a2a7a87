"""The order contract: each single change to a valid event breaks exactly the expected rule."""

from __future__ import annotations

import copy
import json

import pytest
from pyspark.sql import functions as F

from orderflow.functions import contract as C
from orderflow.operators import validate as V
from tests.conftest import records_df

# All documents below are made up for the test, including the broken ones.
VALID = {
    "order_id": "ORD-T35T", "customer_id": "Zoë & sons",
    "items": [{"product_id": "rope 5 m", "quantity": 7, "unit_price": 0.35}, {"product_id": "", "quantity": 1, "unit_price": 0}],
    "price": 2.45, "timestamp": 1234567890123,
}
REMOVE = object()

# (path, new value, expected codes); a path "item.<f>" reaches into the first item.
CASES = [
    ("order_id", "X9", []),
    ("order_id", "ord-1", ["order_id.pattern"]),
    ("order_id", "", ["order_id.pattern"]),
    ("order_id", "ORD-1\n", ["order_id.pattern"]),
    ("order_id", 7, ["order_id.type"]),
    ("customer_id", "", []),
    ("customer_id", None, ["customer_id.type"]),
    ("customer_id", 123, ["customer_id.type"]),
    ("customer_id", REMOVE, ["customer_id.required"]),
    ("items", [], ["items.min_items"]),
    ("items", {}, ["items.type"]),
    ("items", [5], ["item.type"]),
    ("items", [None], ["item.type"]),
    ("item.product_id", REMOVE, ["item.product_id.required"]),
    ("item.product_id", 1, ["item.product_id.type"]),
    ("item.quantity", 2.0, []),
    ("item.quantity", 2.5, ["item.quantity.type"]),
    ("item.quantity", "2", ["item.quantity.type"]),
    ("item.quantity", 0, ["item.quantity.minimum"]),
    ("item.unit_price", 0, []),
    ("item.unit_price", True, ["item.unit_price.type"]),
    ("item.unit_price", -0.01, ["item.unit_price.minimum"]),
    ("item.unit_price", None, ["item.unit_price.type"]),
    ("price", "2.45", ["price.type"]),
    ("price", -1, ["price.minimum"]),
    ("price", 1e30, ["price.range"]),
    ("timestamp", -1, []),
    ("timestamp", "2024-01-01", ["timestamp.type"]),
    ("timestamp", 9223372036854775807, ["timestamp.range"]),
    ("timestamp", 2.0, []),
    ("coupon", "A", []),
    ("coupon", 'x","~end"]', []),
]


def _doc(path, value):
    doc = copy.deepcopy(VALID)
    target, key = (doc["items"][0], path[5:]) if path.startswith("item.") else (doc, path)
    if value is REMOVE:
        del target[key]
    else:
        target[key] = value
    return json.dumps(doc)


WHOLE = [
    ("{bad", ["root.json"]),
    # Text after the document is no JSON, even if it looks like the parser's own end mark.
    ('{"a":1},"~end"] garbage', ["root.json"]),
    ('{"a":1} {}', ["root.json"]),
    (None, ["root.json"]),
    ("[]", ["root.type"]),
    ('"ORD-1"', ["root.type"]),
    ("{}", sorted(f"{f}.required" for f in
                  ["order_id", "customer_id", "items", "price", "timestamp"])),
    # Two broken items report each code once.
    (json.dumps({**VALID, "items": [{"product_id": "P1", "quantity": 0, "unit_price": 1},
                                    {"product_id": "P2", "quantity": 0, "unit_price": 1}]}),
     ["item.quantity.minimum"]),
    # A repeated key keeps its last occurrence.
    (json.dumps(VALID)[:-1] + ', "price": -5}', ["price.minimum"]),
]


@pytest.fixture(scope="module")
def judged(spark):
    values = [_doc(p, v) for p, v, _ in CASES] + [v for v, _ in WHOLE]
    rows = V.validate_orders(records_df(spark, values)).orderBy("offset").collect()
    return rows


def test_single_changes(judged):
    for (path, value, expected), row in zip(CASES, judged):
        assert row.violations == sorted(expected), (path, value, row.violations)
        assert row.is_valid == (not expected)


def test_whole_documents(judged):
    for (value, expected), row in zip(WHOLE, judged[len(CASES):]):
        assert row.violations == expected, (value, row.violations)
        assert row.is_valid is False


def test_sound_items_are_told_without_checking_each(spark):
    sound = {"product_id": "P1", "quantity": 2, "unit_price": 0.35}
    other = [{"unit_price": -0.001}, {"unit_price": -1}, {"unit_price": None}, {"unit_price": "1"}, {"unit_price": 1e30}, {"quantity": 0},
             {"quantity": 1.5}, {"quantity": None}, {"quantity": "2"}, {"quantity": 2 ** 70}, {"product_id": None}, {"product_id": 5}]
    items = [[sound, {**sound, "quantity": 3.0, "unit_price": 4}], [sound]]
    items += [[sound, {**sound, **change}] for change in other]
    items += [[sound, {k: v for k, v in sound.items() if k != name}] for name in sound] + [[sound, None], [sound, 1], [sound, []], [], None]
    judged = V.judge(records_df(spark, [json.dumps({**VALID, "items": i}) for i in items]))
    rows = judged.orderBy("offset").select(C.plain_items(F.col("_t_items"), F.col("_lines")), "is_valid").collect()
    assert [(plain or False, valid) for plain, valid in rows] == [(True, True)] * 2 + [(False, False)] * (len(items) - 2)


def test_plain_events_are_told_and_typed_by_their_text(spark):
    # Made-up events: the first ones are plain, the others have to be checked field by field.
    line = {"product_id": "P1", "quantity": 2, "unit_price": 0.35}
    event = {**VALID, "items": [line, {**line, "unit_price": 4}]}
    plain = [event, {**event, "correlation_id": "c"}, {**event, "correlation_id": None}, dict(reversed(event.items()))]
    texts = [json.dumps(e, ensure_ascii=False) for e in plain] + [json.dumps(event, ensure_ascii=False, indent=2)]
    texts.append(texts[0][:-1] + ', "price": 7}')
    other = [{"order_id": "x"}, {"order_id": 1}, {"customer_id": None}, {"customer_id": 'a"b'}, {"price": -1}, {"price": 1.005}, {"price": "1"},
             {"timestamp": -1}, {"timestamp": 2.0}, {"timestamp": 10 ** 15}, {"items": []}, {"items": [None]}, {"correlation_id": 5}, {"note": 1}]
    other += [{"items": [line, {**line, **change}]} for change in ({"quantity": 0}, {"quantity": "2"}, {"unit_price": -1}, {"product_id": 5}, {"a": 1})]
    rest = [json.dumps({**event, **change}) for change in other]
    rest += [json.dumps({k: v for k, v in event.items() if k != name}) for name in event]
    rest += [json.dumps({**event, "items": [line, {k: v for k, v in line.items() if k != name}]}) for name in line]
    rest += [texts[0] + end for end in ("}", " {}", ",")] + [texts[0].replace('"quantity": 2', '"quantity": 02'), "", None]
    records = records_df(spark, texts + rest)
    told = C.with_plain_event(records).orderBy("offset").collect()
    assert [r["_plain"] for r in told] == [True] * len(texts) + [False] * len(rest)
    # Plain events are valid and typed as the checks field by field type them.
    full = C.with_fields(records).select("offset", C.violations_col().alias("v"), C.typed_fields().alias("e")).orderBy("offset").collect()
    judged = V.judge(records).orderBy("offset").select("violations", "_event").collect()
    assert [(r.v, r.e) for r in full] == [(r.violations, r["_event"]) for r in judged]
    assert all(r.v == [] for r in full[:len(texts)])


def test_quarantine_is_complementary(spark, judged):
    values = [_doc(p, v) for p, v, _ in CASES] + [v for v, _ in WHOLE]
    valid, rejected = V.quarantine_orders(V.judge(records_df(spark, values)))
    assert valid.count() + rejected.count() == len(values)
    assert rejected.count() == sum(1 for r in judged if not r.is_valid)
