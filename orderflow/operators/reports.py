"""Sales reports over curated orders and order lines.

All reports are grouped aggregations: Spark computes partial aggregates in
each task before the shuffle, so a customer or product holding a large share
of the rows does not overload one task. Money is summed as decimal, never as
double, so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(38,2)"


def _money_sum(c) -> Column:
    return F.sum(c).cast(AMOUNT)


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(AMOUNT))


def daily_order_metrics(orders: DataFrame) -> DataFrame:
    """Orders and revenue per UTC day; revenue sums each order's stated price."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), _money_sum("price").alias("revenue")
    )


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Orders, units, revenue, distinct customers and average order value per month."""
    g = facts.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("units"),
        _money_sum("price").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # Whole cents are divided without a fraction, so the mean is rounded once.
    mean = F.expr("sign(revenue) * ((abs(revenue) * 200 + orders) div (2 * orders))")
    return g.withColumn("avg_order_value", (mean.cast("decimal(20,0)") / 100).cast(AMOUNT))


def revenue_by_customer(facts: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, first and last order dates."""
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("units"),
        _money_sum("price").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so only ``k`` rows ever meet in one place.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_customers(by_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties to the lower id."""
    return top_k(by_customer, k, [F.col("revenue").desc(), F.col("customer_id").asc()],
                 ["customer_id", "orders", "revenue"])


def revenue_by_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders, units and line revenue, with catalog names.

    Lines are aggregated first, so the catalog join sees one row per product.
    """
    g = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum("line_amount").alias("revenue"),
    )
    attrs = catalog.select("product_id", "product_name", "category")
    return g.join(attrs, "product_id", "left").select(
        "product_id", "product_name", "category", "lines", "orders", "units", "revenue"
    )


def top_products_by_units(by_product: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units; ties to higher revenue, then lower id."""
    return top_k(
        by_product, k,
        [F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()],
        ["product_id", "units", "revenue"],
    )


def revenue_by_category_month(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Line revenue, units and distinct orders per catalog category and month.

    Unknown products and products without a category form the NULL category.
    """
    attrs = catalog.select("product_id", "category")
    joined = lines.join(attrs, "product_id", "left")
    return joined.groupBy(
        "category", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum("line_amount").alias("revenue"),
    )


def revenue_by_segment_country(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Orders, customers and revenue per profile segment and country.

    Orders are reduced to one row per customer before the profile join, so
    the join is one-to-one and a hot customer cannot skew it.
    """
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")
    )
    attrs = profiles.select("customer_id", "segment", "country_code")
    joined = per_customer.join(attrs, "customer_id", "left")
    return joined.groupBy("segment", "country_code").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        _money_sum("r").alias("revenue"),
    )


def _customer_days(facts: DataFrame) -> DataFrame:
    """Orders and revenue per customer and day, with the customer's first order date.

    The window runs over one row per customer and active day, so its size
    per customer is bounded by the calendar, not by the order count.
    """
    per_day = facts.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")
    )
    w = Window.partitionBy("customer_id")
    return per_day.withColumn("first_date", F.min("order_date").over(w))


def new_vs_returning_daily(facts: DataFrame) -> DataFrame:
    """Per day: new customers with their orders and revenue, and returning orders and revenue."""
    cd = _customer_days(facts)
    is_new = F.col("order_date") == F.col("first_date")
    return cd.groupBy("order_date").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).cast("bigint").alias("new_orders"),
        _zero_if_null(F.sum(F.when(is_new, F.col("r"))).cast(AMOUNT)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("returning_orders"),
        _zero_if_null(F.sum(F.when(~is_new, F.col("r"))).cast(AMOUNT)).alias("returning_revenue"),
    )


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month."""
    months = facts.select(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = with_cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    wc = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(wc)
    return active.select(
        "cohort_month", "months_since", size.cast("bigint").alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).cast("double").alias("retention"),
    )


def hourly_order_profile(facts: DataFrame) -> DataFrame:
    """Orders, revenue and contributing days by weekday (1 = Monday) and UTC hour."""
    return facts.groupBy(
        (F.weekday("event_time") + 1).cast("int").alias("day_of_week"),
        F.hour("event_time").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("price").alias("revenue"),
        F.count_distinct("order_date").alias("days"),
    )


def calendar(spark_df_with_dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every date from the least to the greatest ``date_col``, inclusive.

    The bounds are one aggregate row; the dates are generated with
    ``sequence``/``explode``, so the calendar is bounded by the time span.
    """
    bounds = spark_df_with_dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(date_col))


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Daily metrics on a gap-free calendar with running revenue and a 7-day average.

    The windows run over one row per calendar day, a table bounded by the
    time span rather than by the order count.
    """
    days = calendar(daily).join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        _zero_if_null(F.col("revenue")).alias("revenue"),
    )
    w_all = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    w7 = Window.orderBy("order_date").rowsBetween(-6, 0)
    return days.select(
        "order_date", "order_count", "revenue",
        F.sum("revenue").over(w_all).cast(AMOUNT).alias("running_revenue"),
        F.round(F.sum("revenue").over(w7) / F.lit(7), 2).cast(AMOUNT).alias("avg7_revenue"),
    )


def order_size_histogram(facts: DataFrame) -> DataFrame:
    """Orders, units, revenue and share of orders per item-count bucket."""
    n = F.col("item_count")
    bucket = (
        F.when(n < 10, n.cast("string"))
        .when(n < 20, F.lit("10-19"))
        .when(n < 50, F.lit("20-49"))
        .otherwise(F.lit("50+"))
    )
    g = facts.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("units"),
        _money_sum("price").alias("revenue"),
    )
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return g.select("bucket", "orders", "units", "revenue",
                    (F.col("orders") / total).cast("double").alias("share"))


def price_mismatch_report(curated: DataFrame) -> DataFrame:
    """Per day: orders whose price differs from the sum of their lines, and the gap."""
    d = F.col("price_delta")
    return curated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(d != 0, F.lit(1))).alias("mismatched"),
        F.count(F.when(d > 0, F.lit(1))).alias("over"),
        F.count(F.when(d < 0, F.lit(1))).alias("under"),
        _money_sum(d).alias("delta_sum"),
        _zero_if_null(F.max(F.abs(d)).cast(AMOUNT)).alias("max_abs_delta"),
    )


def customer_order_intervals(facts: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per customer with two or more orders: repeat orders and mean, min and max gap in days.

    A customer's orders are split into time buckets (one minute by default),
    so a customer with a large share of all orders is spread over many tasks
    and each window sorts at most one customer-minute of orders.
    Gaps inside a bucket come from a window over that bucket; gaps that cross
    buckets come from a window over one summary row per bucket. The mean gap
    is (last - first) / (orders - 1), which needs no ordering at all.
    """
    ms = F.unix_millis("event_time")
    t = facts.select("customer_id", ms.alias("t"), F.floor(ms / F.lit(bucket_ms)).alias("b"))
    wb = Window.partitionBy("customer_id", "b").orderBy("t")
    inner = t.withColumn("gap", F.col("t") - F.lag("t").over(wb))
    per_bucket = inner.groupBy("customer_id", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"),
    )
    wc = Window.partitionBy("customer_id").orderBy("b")
    cross = per_bucket.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(wc))
    day = F.lit(86_400_000.0)
    per_customer = cross.groupBy("customer_id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.least(F.min("min_gap"), F.min("cross_gap")).alias("min_gap"),
        F.greatest(F.max("max_gap"), F.max("cross_gap")).alias("max_gap"),
    ).filter(F.col("n") >= 2)
    return per_customer.select(
        "customer_id",
        (F.col("n") - 1).cast("bigint").alias("repeat_orders"),
        ((F.col("hi") - F.col("lo")) / (F.col("n") - 1) / day).cast("double").alias("mean_gap_days"),
        (F.col("min_gap") / day).cast("double").alias("min_gap_days"),
        (F.col("max_gap") / day).cast("double").alias("max_gap_days"),
    )


def product_daily_prices(lines_with_time: DataFrame) -> DataFrame:
    """Per product and day: least, greatest and latest unit price, distinct prices, lines."""
    latest = F.max_by("unit_price", F.struct("event_time", "order_id", "item_pos"))
    return lines_with_time.groupBy("product_id", "order_date").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        latest.alias("last_price"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.count(F.lit(1)).alias("lines"),
    )


def orders_without_profile(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ordering customers with no profile of exactly the same id."""
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("price").alias("revenue")
    )
    return per_customer.join(profiles.select("customer_id"), "customer_id", "left_anti")


def unknown_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products sold on order lines that the catalog does not list."""
    g = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum("line_amount").alias("amount"),
    )
    return g.join(catalog.select("product_id"), "product_id", "left_anti")


def inactive_product_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products marked inactive that still appear on order lines."""
    g = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.max("order_date").alias("last_order_date"),
    )
    inactive = catalog.filter(~F.col("is_active")).select("product_id")
    return g.join(inactive, "product_id", "left_semi")


def product_pairs(lines: DataFrame, total_orders: DataFrame | None = None,
                  min_orders: int = 5) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` orders.

    A pair can only be that frequent if both of its products are (the
    a-priori property), so each order contributes pairs of its frequent
    products only. Pairs come from each order's own sorted product set, and
    are counted with partial aggregation. Without ``total_orders`` the
    support denominator is the number of distinct orders among the lines,
    read from the same shuffle as the pairs.
    """
    distinct_lines = lines.select("order_id", "product_id").distinct()
    if total_orders is None:
        total_orders = distinct_lines.agg(F.count_distinct("order_id").alias("n"))
    frequent = (
        distinct_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_orders).select("product_id")
    )
    kept = distinct_lines.join(frequent, "product_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("p")
    ).filter(F.size("p") >= 2)
    # Two generators: pairs leave row by row, and no row holds all pairs of an order.
    counted = (
        baskets.select("p", F.posexplode("p").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("p", F.col("at") + 2, F.size("p"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    return counted.crossJoin(F.broadcast(total_orders.select(F.col("n").alias("_total")))).select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.col("_total")).cast("double").alias("support"),
    )


def sales_report(orders: DataFrame, lines: DataFrame, by: str, top_k_groups: int | None = None,
                 customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Orders, units and revenue by one dimension column, optionally the top ``k`` by revenue.

    ``by`` is ``month``, ``order_date``, ``customer_id``, a customer profile
    column (``segment``, ``country_code``), ``product_id`` or a catalog
    column (``category``, ``brand``). Product groupings sum line amounts; all
    others sum the order price.
    """
    product_cols = {"product_id", "category", "brand", "product_name"}
    if by in product_cols:
        src = lines
        if by != "product_id":
            src = src.join(products.select("product_id", by), "product_id", "left")
        g = src.groupBy(F.col(by).cast("string").alias("group_value")).agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            _money_sum("line_amount").alias("revenue"),
        )
    else:
        src = orders
        if by == "month":
            key = F.date_format(F.trunc("order_date", "month"), "yyyy-MM")
        elif by in ("segment", "country_code"):
            per_customer = orders.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("n"), F.sum("total_quantity").alias("u"),
                F.sum("price").alias("r"))
            joined = per_customer.join(customers.select("customer_id", by), "customer_id", "left")
            g = joined.groupBy(F.col(by).cast("string").alias("group_value")).agg(
                F.sum("n").cast("bigint").alias("orders"),
                F.sum("u").cast("bigint").alias("units"),
                _money_sum("r").alias("revenue"),
            )
            key = None
        else:
            key = F.col(by).cast("string")
        if key is not None:
            g = src.groupBy(key.alias("group_value")).agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum("total_quantity").cast("bigint").alias("units"),
                _money_sum("price").alias("revenue"),
            )
    g = g.select(F.lit(by).alias("dimension"), "group_value", "orders", "units", "revenue")
    if top_k_groups is None:
        return g
    ranked = top_k(g, top_k_groups,
                   [F.col("revenue").desc(), F.col("group_value").asc_nulls_last()],
                   ["dimension", "group_value", "orders", "units", "revenue"])
    return ranked


def repeated_order_suspects(orders: DataFrame, within_ms: int = 600_000) -> DataFrame:
    """Orders that repeat an earlier one of the same customer, price and basket within ten minutes.

    Baskets are equal when they hold the same lines equally often, in any
    order. Each order is compared with the one right before it among its
    equals. The basket is part of the shuffle key, as a digest, so a customer
    with very many orders is spread over the tasks.
    """
    basket = F.sha2(F.to_json(F.sort_array("items")), 256)
    alike = Window.partitionBy("customer_id", "price", "basket").orderBy("event_time", "order_id")
    ranked = orders.select("order_id", "customer_id", "price", "event_time", basket.alias("basket")).select(
        "order_id", F.lag("order_id").over(alike).alias("previous_order_id"), "customer_id", "price",
        (F.unix_millis("event_time") - F.unix_millis(F.lag("event_time").over(alike))).alias("gap_ms"))
    return ranked.filter(F.col("gap_ms") <= within_ms)


def product_recommendations(lines: DataFrame, catalog: DataFrame, neighbours: int = 20,
                            per_customer: int = 5) -> DataFrame:
    """Active products a customer has not bought yet, by what is bought together with theirs.

    Two products found in at least five common orders have a similarity: the
    orders with both divided by the orders with either. A candidate's score
    sums its similarity to each product of the customer that has it among its
    most similar ones. Customers without candidates have no rows.
    """
    held = lines.groupBy("product_id").agg(F.count_distinct("order_id").alias("n"))
    pairs = product_pairs(lines).select("product_a", "product_b", "orders")
    sized = (pairs.join(held.toDF("product_a", "n_a"), "product_a")
             .join(held.toDF("product_b", "n_b"), "product_b")
             .withColumn("similarity", F.col("orders") / (F.col("n_a") + F.col("n_b") - F.col("orders"))))
    both = sized.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), "similarity").union(
        sized.select("product_b", "product_a", "similarity"))
    nearest = Window.partitionBy("bought").orderBy(F.desc("similarity"), "product_id")
    near = both.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= neighbours).drop("_n")
    bought = lines.select("customer_id", F.col("product_id").alias("bought")).distinct()
    scored = bought.join(near, "bought").groupBy("customer_id", "product_id").agg(
        F.round(F.sum("similarity"), 6).alias("score"))
    active = catalog.filter("is_active").select("product_id")
    fresh = scored.join(active, "product_id", "left_semi").join(
        bought.toDF("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return fresh.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_customer).select(
        "customer_id", "rank", "product_id", "score")
