"""Report jobs over curated orders built from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import curate as CU
from orderflow.operators import reports as R
from orderflow.operators import sales as S
from orderflow.operators import sequences as SQ
from orderflow.operators.dependencies import column_dependencies
from orderflow.plans import common
from orderflow.session import work_dir
from orderflow.sinks.tables import replace_table


def daily_order_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and revenue per UTC day over valid, deduplicated orders.

    Writes the metrics table (a full replace, so a rerun leaves the same
    rows) and returns it as read back from the table.
    """
    daily = R.daily_order_metrics(common.curated(spark, base_dir))
    path = out_dir or work_dir(spark, "daily_order_metrics")
    return spark.read.parquet(replace_table(daily, path))


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.monthly_sales(common.facts(spark, base_dir))


def revenue_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.revenue_by_customer(common.facts(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_customers(R.revenue_by_customer(common.facts(spark, base_dir)))


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.revenue_by_product(common.lines(spark, base_dir), common.catalog(spark, base_dir))


def top_products_by_units(spark: SparkSession, base_dir: str) -> DataFrame:
    by_product = R.revenue_by_product(common.lines(spark, base_dir), common.catalog(spark, base_dir))
    return R.top_products_by_units(by_product)


def revenue_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.revenue_by_category_month(common.lines(spark, base_dir), common.catalog(spark, base_dir))


def revenue_by_segment_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.revenue_by_segment_country(common.facts(spark, base_dir), common.profiles(spark, base_dir))


def new_vs_returning_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.new_vs_returning_daily(common.facts(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.customer_cohort_retention(common.facts(spark, base_dir))


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    # Every curated order has at least one line, so the lines give the order count.
    return R.product_pairs(common.lines(spark, base_dir))


def hourly_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hourly_order_profile(common.facts(spark, base_dir))


def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_revenue_trend(R.daily_order_metrics(common.curated(spark, base_dir)))


def order_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.order_size_histogram(common.facts(spark, base_dir))


def price_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_mismatch_report(common.curated(spark, base_dir))


def customer_order_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.customer_order_intervals(common.facts(spark, base_dir))


def product_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.product_daily_prices(_lines_with_time(common.curated(spark, base_dir)))


def _lines_with_time(curated_orders: DataFrame) -> DataFrame:
    exploded = curated_orders.select(
        "order_id", "order_date", "event_time", F.posexplode("items").alias("item_pos", "item")
    )
    return exploded.select(
        "order_id", "order_date", "event_time", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.product_id").alias("product_id"), F.col("item.unit_price").alias("unit_price"),
    )


def orders_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.orders_without_profile(common.facts(spark, base_dir), common.profiles(spark, base_dir))


def unknown_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.unknown_products(common.lines(spark, base_dir), common.catalog(spark, base_dir))


def inactive_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.inactive_product_sales(common.lines(spark, base_dir), common.catalog(spark, base_dir))


def sales_report(spark: SparkSession, base_dir: str, by: str = "category",
                 top_k: int | None = None) -> DataFrame:
    """Orders, units and revenue by one dimension column; product groupings sum line amounts."""
    cur = common.curated(spark, base_dir)
    return R.sales_report(
        CU.fact_orders(cur), CU.explode_order_items(cur), by, top_k,
        customers=common.profiles(spark, base_dir), products=common.catalog(spark, base_dir),
    )


def repeated_order_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that were probably submitted twice, each with the order it repeats."""
    return R.repeated_order_suspects(common.curated(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five products for each customer, from what is bought together.

    The order lines feed several joins, so they are written once and read back.
    """
    path = work_dir(spark, "product_recommendations")
    lines = replace_table(common.lines(spark, base_dir).select("order_id", "customer_id", "product_id"), path)
    return R.product_recommendations(spark.read.parquet(lines), common.catalog(spark, base_dir))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by month, country, segment and category, with subtotals for every combination."""
    return S.sales_cube(common.lines(spark, base_dir), common.profiles(spark, base_dir), common.catalog(spark, base_dir))


def product_price_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of equal price of each product, with the order lines that fall into each.

    The lines feed both sides of a join, so they are written once and read back.
    """
    path = work_dir(spark, "product_price_periods")
    lines = replace_table(common.lines(spark, base_dir).select("product_id", "order_date", "unit_price", "quantity"), path)
    return S.product_price_periods(spark.read.parquet(lines))


def next_purchase_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of products that at least a tenth of the customers buy one after the other."""
    bought = SQ.purchases(common.curated(spark, base_dir))
    return SQ.next_purchase_patterns(SQ.purchase_sequences(bought, work_dir(spark, "next_purchase_patterns")))


def order_line_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the order lines determine others, but for 1% of the lines at most.

    The search reads the lines many times, so they are written once.
    """
    path = work_dir(spark, "order_line_dependencies")
    return column_dependencies(spark.read.parquet(replace_table(common.lines(spark, base_dir), path)))
