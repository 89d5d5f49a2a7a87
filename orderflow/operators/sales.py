"""Sales by any combination of dimensions, and the price history of products."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(38,2)"
DIMENSIONS = ["month", "country_code", "segment", "category"]
#: Size of the distinct-count sketches as a power of two; their standard error is about 0.8%.
SKETCH_SIZE = 14


def sales_cube(lines: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units, revenue and estimated orders and customers for every subset of the dimensions.

    Order lines are summed up once, for all dimensions together. Every subtotal is
    then made from these sums and merged sketches, so lines aren't repeated for
    each of the subsets. ``grouped_by`` names the dimensions of a row; the
    others are null. A missing attribute is a group of its own.
    """
    known = lines.join(profiles.select("customer_id", "country_code", "segment"), "customer_id", "left").join(
        catalog.select("product_id", "category"), "product_id", "left")
    finest = known.groupBy(F.trunc("order_date", "month").alias("month"), *DIMENSIONS[1:]).agg(
        F.sum("quantity").alias("units"), F.sum("line_amount").cast(AMOUNT).alias("revenue"),
        F.hll_sketch_agg("order_id", SKETCH_SIZE).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))
    subsets = [kept for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)]
    row = lambda kept: F.struct(F.lit(",".join(kept)).alias("grouped_by"), *[
        (F.col(d) if d in kept else F.lit(None).cast(finest.schema[d].dataType)).alias(d) for d in DIMENSIONS])
    keys = ["grouped_by", *DIMENSIONS]
    every = finest.select(F.explode(F.array(*map(row, subsets))).alias("key"), "units", "revenue", "orders", "customers")
    return every.groupBy(*[F.col(f"key.{k}").alias(k) for k in keys]).agg(
        F.sum("units").alias("units"), F.sum("revenue").cast(AMOUNT).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"))


def price_counts(lines: DataFrame) -> DataFrame:
    """Lines and quantity of each product by day and unit price."""
    return lines.groupBy("product_id", "order_date", "unit_price").agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))


def price_periods(counts: DataFrame) -> DataFrame:
    """Periods of equal price of each product: ``product_id``, ``valid_from``, ``valid_to`` and ``price``.

    A day's price is that of most of its lines, the higher one in a tie. A period
    lasts until the day before the next one; the last has no end.
    """
    days = counts.groupBy("product_id", "order_date").agg(F.max(F.struct("lines", "unit_price"))["unit_price"].alias("price"))
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    starts = days.withColumn("earlier", F.lag("price").over(by_day)).filter("earlier is null or earlier <> price")
    return starts.select("product_id", F.col("order_date").alias("valid_from"),
                         F.date_sub(F.lead("order_date").over(by_day), 1).alias("valid_to"), "price")


def match_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add to each row with ``product_id`` and ``order_date`` the price period it falls into."""
    within = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    return rows.join(periods.withColumnRenamed("product_id", "own_product"), (F.col("product_id") == F.col("own_product")) & within).drop("own_product")


def product_price_periods(lines: DataFrame) -> DataFrame:
    """Price periods with the order lines in each, and how many of them had another price and by how much in all."""
    counts = price_counts(lines)
    other = F.col("unit_price") != F.col("price")
    gap = F.col("quantity") * (F.col("unit_price") - F.col("price"))
    return match_periods(counts, price_periods(counts)).groupBy("product_id", "valid_from", "valid_to", "price").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(other, F.col("lines")).otherwise(0)).alias("off_price_lines"),
        F.sum(gap.cast(AMOUNT)).cast(AMOUNT).alias("price_gap"))
