"""Typing of JSON values held as Spark VARIANT.

``try_parse_json`` keeps each JSON value's own type, which lets the contract
be checked exactly: a missing key is SQL NULL, an explicit JSON ``null`` is a
variant of type VOID, ``2.0`` is a whole DECIMAL, ``"2"`` is a STRING.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one JSON document.

    Spark's parser stops at the end of the first document. Inside an array with
    an end mark, anything after it breaks the array or comes before the mark.
    The mark is a digest of the text, so no text can hold its own.
    """
    def document(pair: Column) -> Column:
        whole = (F.try_variant_get(pair["json"], "$[1]", "string") == pair["mark"]) & F.try_variant_get(pair["json"], "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(pair["json"], "$[0]", "variant"))

    # A lambda's argument is computed once, however often it is used.
    marked = F.transform(F.array(F.when(text.contains("~end"), F.md5(text)).otherwise("~end")), lambda mark: F.struct(
        mark.alias("mark"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))).alias("json")))
    return F.element_at(F.transform(marked, document), 1)


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` of an object; SQL NULL when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def vtype(v: Column) -> Column:
    """The JSON value's type name, such as STRING, BIGINT or DECIMAL(4,2)."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin(*INTEGRAL_TYPES) | t.isin(*FLOAT_TYPES) | t.startswith("DECIMAL")


def is_integer(v: Column) -> Column:
    """A JSON number with no fractional part; ``2.0`` counts, ``2.5`` does not.

    The JSON parser stores ``2.0`` as ``DECIMAL(1,0)``, so whole decimals have
    scale 0; exponent forms such as ``1e30`` arrive as DOUBLE.
    """
    t = vtype(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        t.isin(*INTEGRAL_TYPES)
        | t.rlike(r"^DECIMAL\(\d+,0\)$")
        | (t.isin(*FLOAT_TYPES) & ((as_double % F.lit(1.0)) == F.lit(0.0)))
    )


def as_string(v: Column) -> Column:
    """The string when the value is a JSON string, else NULL."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The number as a double when the value is a JSON number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_long(v: Column) -> Column:
    """The integer as a long when it is a whole JSON number in range, else NULL."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_array(v: Column) -> Column:
    """The elements when the value is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_decimal(v: Column, precision: int = 18, scale: int = 2) -> Column:
    """The number rounded half up to ``decimal(precision, scale)``; NULL if it does not fit."""
    return F.when(is_number(v), F.try_variant_get(v, "$", f"decimal({precision},{scale})"))


def starts_object(text: Column) -> Column:
    """True when JSON text is an object: its first non-blank character is ``{``."""
    return text.rlike(r"^[ \t\r\n]*\{")
