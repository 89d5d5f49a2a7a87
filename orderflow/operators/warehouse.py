"""Star-schema warehouse built from curated orders.

Facts keep every curated order and line; dimension members come from the
facts themselves with natural keys, and attribute tables (profiles,
catalog) are left-joined after the facts are reduced to one row per member,
so no fact is lost and the joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators import curate as CU
from orderflow.operators.reports import calendar


def dim_customer(facts: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Every customer of the facts with first and last order dates and profile attributes."""
    members = facts.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    if profiles is None:
        return members.select(
            "customer_id", "first_order_date", "last_order_date",
            *[F.lit(None).cast(t).alias(c) for c, t in
              [("segment", "string"), ("country_code", "string"), ("signup_date", "date")]],
        )
    attrs = profiles.select("customer_id", "segment", "country_code", "signup_date")
    return members.join(attrs, "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "segment", "country_code",
        "signup_date",
    )


def dim_product(lines: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Every product of the order lines with first and last order dates and catalog attributes."""
    members = lines.groupBy("product_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    if catalog is None:
        return members.select(
            "product_id", "first_order_date", "last_order_date",
            *[F.lit(None).cast("string").alias(c) for c in ("product_name", "category", "brand")],
        )
    attrs = catalog.select("product_id", "product_name", "category", "brand")
    return members.join(attrs, "product_id", "left").select(
        "product_id", "first_order_date", "last_order_date", "product_name", "category", "brand"
    )


def dim_date(facts: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, with its parts."""
    days = calendar(facts.select("order_date"))
    return days.select(
        "order_date",
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


def build_star_schema(curated: DataFrame, customers: DataFrame | None = None,
                      products: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five warehouse tables, keyed by table name."""
    facts = CU.fact_orders(curated)
    lines = CU.explode_order_items(curated)
    return {
        "fact_orders": facts,
        "fact_order_items": lines,
        "dim_customer": dim_customer(facts, customers),
        "dim_product": dim_product(lines, products),
        "dim_date": dim_date(facts),
    }


# Natural keys of the warehouse tables.
TABLE_KEYS = {
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "item_pos"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_date": ["order_date"],
}
