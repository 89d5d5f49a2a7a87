"""The order-created event contract as Spark column expressions.

Every rule of the contract gets a violation code. A record is judged whole:
all broken rules are reported, sorted and distinct, and nothing is dropped.

Codes:

* ``root.json``: the value is null or not JSON; ``root.type``: not an
  object. Either one suppresses all other codes.
* ``<field>.required`` for order_id, customer_id, items, price, timestamp:
  the key is absent (an explicit JSON null breaks ``.type`` instead).
* ``order_id.type``, ``order_id.pattern`` (non-empty, only ``A-Z``, ``0-9``
  and ``-``); ``customer_id.type`` (a string, possibly empty).
* ``items.type`` (an array), ``items.min_items`` (at least one element).
* Per element, each code at most once per record: ``item.type`` (an
  object), ``item.<f>.required`` for product_id, quantity and unit_price,
  ``item.product_id.type``, ``item.quantity.type`` (an integer; 2.0
  counts), ``item.quantity.minimum`` (at least 1), ``item.unit_price.type``
  (a number), ``item.unit_price.minimum`` (0 or more).
* ``price.type``, ``price.minimum`` (0 or more), ``price.range`` (does not
  fit decimal(18,2)); ``timestamp.type`` (an integer), ``timestamp.range``
  (outside the years 1 to 9999).
* ``item.quantity.range`` and ``item.unit_price.range``: a line value that
  does not fit its typed column (bigint, decimal(18,2)), so that every valid
  record can be typed without loss.

Value rules apply only when the type is right. Extra keys pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.schemas import EVENT_FIELDS, REQUIRED_FIELDS

# Valid order ids: non-empty, upper-case letters, digits and dashes only.
# \A and \z anchor the whole text, so a trailing newline fails.
ORDER_ID_PATTERN = r"\A[A-Z0-9-]+\z"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MONEY_TYPE = "decimal(18,2)"
LINES_TYPE = f"array<struct<product_id:string,quantity:bigint,unit_price:{MONEY_TYPE}>>"

EVENT_TYPE = (f"struct<order_id:string,correlation_id:string,customer_id:string,items:{LINES_TYPE},"
              f"price:{MONEY_TYPE},timestamp:bigint>")

# The JSON type of an ``items`` array whose elements have no other fields and none of a wrong type. Prices have
# two decimals at most, so that typing doesn't round them.
PLAIN_ITEMS = (r"\AARRAY<OBJECT<product_id: STRING, quantity: (?:BIGINT|DECIMAL\(\d+,0\)), "
               r"unit_price: (?:BIGINT|DECIMAL\(\d+,[0-2]\))>>\z")


def _members(mark: str, member: str) -> str:
    """One or more members between two marks, such as ``[]``, with the white space that JSON allows."""
    blank = r"[ \t\r\n]*+"
    return rf"\{mark[0]}{blank}{member}{blank}(?:,{blank}{member}{blank})*+\{mark[1]}"


def _object(**fields: str) -> str:
    return _members("{}", "(?:" + "|".join(rf'"{name}"[ \t\r\n]*+:[ \t\r\n]*+{value}' for name, value in fields.items()) + ")")


# The text of an event that has the contract's fields only, in any order, each within its rules. No part gives back
# what it matched, so a text is read once. Escapes, exponents and very large numbers are left to the full checks.
_TEXT = r'"[^"\\\x00-\x1F]*+"'
_MONEY = r"(?:0|[1-9]\d{0,14}+)(?:\.\d{1,2}+)?+"
PLAIN_EVENT = r"\A[ \t\r\n]*+" + _object(
    order_id='"[A-Z0-9-]++"', correlation_id=f"(?:{_TEXT}|null)", customer_id=_TEXT,
    items=_members("[]", _object(product_id=_TEXT, quantity=r"[1-9]\d{0,17}+", unit_price=_MONEY)),
    price=_MONEY, timestamp=r"(?:0|[1-9]\d{0,13}+)") + r"[ \t\r\n]*+\z"


def _code(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def _type_is_number(t: Column) -> Column:
    return t.isin(*J.INTEGRAL_TYPES) | t.isin(*J.FLOAT_TYPES) | t.startswith("DECIMAL")


def _type_is_integer(t: Column, v: Column | None = None, as_double: Column | None = None) -> Column:
    """Whole JSON numbers: integer types, scale-0 decimals, or integral doubles."""
    if as_double is None:
        as_double = F.try_variant_get(v, "$", "double")
    return (
        t.isin(*J.INTEGRAL_TYPES)
        | (t.startswith("DECIMAL") & t.endswith(",0)"))
        | (t.isin(*J.FLOAT_TYPES) & ((as_double % F.lit(1.0)) == F.lit(0.0)))
    )


def _item_fields(x: Column) -> Column:
    return F.struct(
        J.vtype(x).alias("t"),
        J.field(x, "product_id").alias("pid"),
        J.field(x, "quantity").alias("q"),
        J.field(x, "unit_price").alias("u"),
    )


def _item_probe(e: Column) -> Column:
    return F.struct(
        F.coalesce(e["t"].startswith("OBJECT"), F.lit(False)).alias("obj"),
        e["pid"].isNull().alias("pid_missing"),
        J.vtype(e["pid"]).alias("pid_t"),
        e["q"].isNull().alias("q_missing"),
        J.vtype(e["q"]).alias("q_t"),
        F.try_variant_get(e["q"], "$", "double").alias("q_d"),
        F.try_variant_get(e["q"], "$", "bigint").alias("q_l"),
        e["u"].isNull().alias("u_missing"),
        J.vtype(e["u"]).alias("u_t"),
        F.try_variant_get(e["u"], "$", "double").alias("u_d"),
        F.try_variant_get(e["u"], "$", MONEY_TYPE).alias("u_dec"),
    )


def _item_codes_of_probe(p: Column) -> Column:
    q_int = _type_is_integer(p["q_t"], as_double=p["q_d"])
    u_num = _type_is_number(p["u_t"])
    codes = F.array(
        _code(p["pid_missing"], "item.product_id.required"),
        _code(~p["pid_missing"] & (p["pid_t"] != F.lit("STRING")), "item.product_id.type"),
        _code(p["q_missing"], "item.quantity.required"),
        _code(~p["q_missing"] & ~q_int, "item.quantity.type"),
        _code(q_int & (p["q_d"] < F.lit(1.0)), "item.quantity.minimum"),
        _code(q_int & (p["q_d"] >= F.lit(1.0)) & p["q_l"].isNull(), "item.quantity.range"),
        _code(p["u_missing"], "item.unit_price.required"),
        _code(~p["u_missing"] & ~u_num, "item.unit_price.type"),
        _code(u_num & (p["u_d"] < F.lit(0.0)), "item.unit_price.minimum"),
        _code(u_num & p["u_dec"].isNull(), "item.unit_price.range"),
    )
    return F.when(p["obj"], codes).otherwise(F.array(F.lit("item.type")))


def item_codes(x: Column) -> Column:
    """Violation codes of one element of ``items`` (an array of nulls allowed)."""
    return _item_codes_of_probe(_item_probe(_item_fields(x)))


def items_codes(items: Column) -> Column:
    """Violation codes of all elements, each code once.

    Three passes over the array, each computing its values once per element:
    the element's fields, their JSON types and numbers, then the codes.
    Lambdas are evaluated without common-subexpression elimination, so this
    is several times cheaper than one lambda repeating the lookups.
    """
    probes = F.transform(F.transform(items, _item_fields), _item_probe)
    return F.array_distinct(F.flatten(F.transform(probes, _item_codes_of_probe)))


def plain_items(item_type: Column, lines: Column) -> Column:
    """True only if no element of ``items`` breaks a rule; false or null if they have to be checked one by one.

    Looks at the array's JSON type and at the typed ``lines`` as a whole, which takes a small part of the time
    that the checks of each element take. ``array_contains`` is null for an array with a null in it.
    """
    return (
        item_type.rlike(PLAIN_ITEMS)
        & ~F.array_contains(lines["product_id"], "")
        & ~F.array_contains(lines["quantity"], F.lit(0).cast("bigint")) & (F.array_min(lines["quantity"]) > 0)
        & ~F.array_contains(lines["unit_price"], F.lit(-1).cast(MONEY_TYPE)) & (F.array_min(lines["unit_price"]) >= 0)
    )


def with_plain_event(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Tell the records that break no rule by their text as a whole, and type them.

    Adds ``_event`` (the typed event) and ``_plain``, which is true only for a valid record with the contract's
    fields and no others. All other records have to be checked field by field. ``PLAIN_EVENT`` settles all rules
    but that each field is there: a missing one is null in the typed event.
    """
    typed = df.select("*", F.when(F.col(value_col).rlike(PLAIN_EVENT), F.from_json(value_col, EVENT_TYPE)).alias("_event"))
    e = F.col("_event")
    whole = (
        e["order_id"].isNotNull() & e["customer_id"].isNotNull() & e["price"].isNotNull() & e["timestamp"].isNotNull()
        & ~F.array_contains(e["items"]["product_id"], "")
        & ~F.array_contains(e["items"]["quantity"], F.lit(0).cast("bigint"))
        & ~F.array_contains(e["items"]["unit_price"], F.lit(-1).cast(MONEY_TYPE))
    )
    return typed.select("*", F.coalesce(whole, F.lit(False)).alias("_plain"))


def with_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``value`` once and add each event field's variant and JSON type.

    Adds ``_v`` (the document), ``_obj`` (the document is an object) and the
    columns of :func:`add_fields`.
    """
    return add_fields(df.select("*", J.parse(F.col(value_col)).alias("_v")), value_col)


def add_fields(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_obj``, and each event field's variant and JSON type, to documents parsed as ``_v``.

    Adds ``_f_<field>`` (the field's variant, SQL NULL when absent) and
    ``_t_<field>`` (its type name). Each is a separate column so the type
    probes run once per row.
    """
    base = parsed.select(
        "*",
        (F.col("_v").isNotNull()
         & F.coalesce(J.starts_object(F.col(value_col)), F.lit(False))).alias("_obj"),
    )
    with_f = base.select(
        "*",
        *[
            F.when(F.col("_obj"), J.field(F.col("_v"), f)).alias(f"_f_{f}")
            for f in EVENT_FIELDS
        ],
    )
    return with_f.select(
        "*", *[J.vtype(F.col(f"_f_{f}")).alias(f"_t_{f}") for f in EVENT_FIELDS]
    ).withColumn("_items", F.try_variant_get(F.col("_f_items"), "$", "array<variant>")).withColumn(
        "_lines", F.try_variant_get("_f_items", "$", LINES_TYPE))


def with_unusual_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Like :func:`with_fields`, but events that have just the contract's fields are not parsed.

    They are marked by ``_usual`` and each have all fields, a correlation id among them, with the types that the
    contract names. Their helper columns are null.
    """
    read = with_plain_event(df, value_col)
    usual = F.col("_plain") & F.col("_event.correlation_id").isNotNull()
    marked = read.withColumn("_usual", usual).withColumn("_v", F.when(~F.col("_usual"), J.parse(F.col(value_col))))
    return add_fields(marked, value_col)


def violations_col(col=F.col) -> Column:
    """Sorted distinct violation codes over the columns of :func:`add_fields`, each looked up by ``col``."""
    v = col("_v")
    f = {name: col(f"_f_{name}") for name in EVENT_FIELDS}
    t = {name: col(f"_t_{name}") for name in EVENT_FIELDS}
    items = col("_items")

    price_num = _type_is_number(t["price"])
    ts_int = _type_is_integer(t["timestamp"], f["timestamp"])
    ts_dec = F.try_variant_get(f["timestamp"], "$", "decimal(38,0)")

    top = [
        *[_code(f[name].isNull(), f"{name}.required") for name in REQUIRED_FIELDS],
        _code(f["order_id"].isNotNull() & (t["order_id"] != F.lit("STRING")), "order_id.type"),
        _code((t["order_id"] == F.lit("STRING"))
              & ~F.variant_get(f["order_id"], "$", "string").rlike(ORDER_ID_PATTERN),
              "order_id.pattern"),
        _code(f["customer_id"].isNotNull() & (t["customer_id"] != F.lit("STRING")),
              "customer_id.type"),
        _code(f["items"].isNotNull() & items.isNull(), "items.type"),
        _code(F.size(items) == F.lit(0), "items.min_items"),
        _code(f["price"].isNotNull() & ~price_num, "price.type"),
        _code(price_num & (F.try_variant_get(f["price"], "$", "double") < F.lit(0.0)),
              "price.minimum"),
        _code(price_num & F.try_variant_get(f["price"], "$", MONEY_TYPE).isNull(),
              "price.range"),
        _code(f["timestamp"].isNotNull() & ~ts_int, "timestamp.type"),
        _code(ts_int & (ts_dec.isNull() | (ts_dec < F.lit(MIN_EPOCH_MS))
                        | (ts_dec > F.lit(MAX_EPOCH_MS))), "timestamp.range"),
    ]
    per_item = items_codes(items)
    body = F.array_sort(F.array_distinct(F.array_compact(
        F.concat(F.array(*top), F.coalesce(per_item, F.array().cast("array<string>")))
    )))
    return (
        F.when(v.isNull(), F.array(F.lit("root.json")))
        .when(~col("_obj"), F.array(F.lit("root.type")))
        .when((F.concat_ws("", *top) == "") & plain_items(t["items"], col("_lines")), F.array().cast("array<string>"))
        .otherwise(body)
    )


def typed_fields() -> Column:
    """The typed event from the columns of :func:`add_fields`; a correlation id that is no string is NULL."""
    f = lambda name, kind: F.try_variant_get(f"_f_{name}", "$", kind).alias(name)
    correlation_id = F.when(F.col("_t_correlation_id") == "STRING", f("correlation_id", "string"))
    return F.struct(
        f("order_id", "string"), correlation_id.alias("correlation_id"), f("customer_id", "string"),
        F.col("_lines").alias("items"), f("price", MONEY_TYPE), f("timestamp", "bigint"))


def is_valid_col(violations: Column) -> Column:
    """True exactly when there is no violation; never NULL."""
    return F.coalesce(F.size(violations) == F.lit(0), F.lit(False))


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from moving filters below this point.

    Filters are normally pushed below projections by substituting each
    projected column with its definition. Over parsed JSON that would copy
    the parse and the contract checks into the filter many times per row.
    Columns coming out of a generator cannot be substituted, so passing the
    row through a one-element ``inline`` keeps every filter above it and
    each expression below it runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def drop_hidden(df: DataFrame) -> DataFrame:
    """Drop the helper columns of fielded or judged records."""
    keep = [c for c in df.columns if not (c in ("_v", "_obj", "_items", "_lines", "_event") or c.startswith(("_f_", "_t_")))]
    return df.select(*keep)
