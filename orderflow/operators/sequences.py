"""Products that customers buy one after the other."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sinks.tables import replace_table

#: The part of a purchase's number that holds its order's place in time.
PLACE = 2 ** 32 - 1
#: Histories that are matched together, few enough for a processor's cache.
CUSTOMERS_AT_ONCE = 64


def purchases(orders: DataFrame) -> DataFrame:
    """Each product of each curated order once: ``customer_id, product_id`` and ``at``, the order's place in time."""
    return orders.select(
        "customer_id", F.explode(F.array_distinct("items.product_id")).alias("product_id"),
        F.struct("event_time", "order_id").alias("at"))


def next_purchases(wanted: DataFrame, bought: DataFrame) -> DataFrame:
    """Move ``at`` of each wanted row to the customer's next purchase of the product; rows without one are dropped.

    ``wanted`` holds ``customer_id, product_id, at, sequence``. The purchase is
    looked for on the same day first, then among the first purchases of later
    days, so no window holds more than one day or one row a day of a customer's
    purchases of a product.
    """
    day = F.to_date("at.event_time").alias("day")
    columns = ["customer_id", "product_id", "day", "at", "sequence"]
    purchase = F.col("sequence").isNull()
    found = F.last(F.when(purchase, F.col("at")), ignorenulls=True)
    none = F.lit(None).cast(wanted.schema["sequence"].dataType).alias("sequence")
    # Latest rows come first. At the same place a wanted row precedes the purchase, which doesn't count for it.
    backwards = lambda keys, by: Window.partitionBy(*keys).orderBy(F.desc(by), purchase).rowsBetween(Window.unboundedPreceding, 0)
    today = wanted.select("*", day).select(columns).union(bought.select("*", day, none).select(columns)).withColumn(
        "next", found.over(backwards(["customer_id", "product_id", "day"], "at"))).filter(~purchase)
    firsts = bought.groupBy("customer_id", "product_id", day).agg(F.min("at").alias("at")).select("*", none)
    later = today.select(*columns, "next").unionByName(firsts, allowMissingColumns=True).withColumn(
        "next", F.coalesce("next", found.over(backwards(["customer_id", "product_id"], "day"))))
    return later.filter(~purchase & F.col("next").isNotNull()).select("customer_id", "sequence", F.col("next").alias("at"))


def longer_sequences(found: list[tuple[int, ...]]) -> list[tuple[int, int]]:
    """What may follow each sequence of one length: its number and a product, in the order of ``found``.

    A longer sequence can only be frequent if it is so without its first and without its last product.
    """
    ends = defaultdict(list)
    for sequence in found:
        ends[sequence[:-1]].append(sequence[-1])
    return [(number, product) for number, sequence in enumerate(found) for product in ends[sequence[1:]]]


def count_followers(histories: DataFrame, products: int, lengths: list[list[tuple[int, int]]]) -> DataFrame:
    """How many customers follow each of the longest sequences: ``sequence, customers``.

    A history is a customer's purchases in ascending order, each as its product's
    number and, in the lower 32 bits, the order's place in time. ``lengths``
    has the sequences of every length, each as the number of the sequence
    before its last product and that product; the first ones follow number 0.
    """
    tree = [np.array(steps, dtype=np.int64).reshape(-1, 2).T for steps in lengths]

    def count(batches):
        total = np.zeros(len(lengths[-1]), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), CUSTOMERS_AT_ONCE):
                part = batch.column(0).slice(start, CUSTOMERS_AT_ONCE)
                bought, sizes = part.flatten().to_numpy(), part.value_lengths().to_numpy()
                span = (bought & PLACE).max() + 1
                keys = (np.repeat(np.arange(len(part)), sizes) * products + (bought >> 32)) * span + (bought & PLACE)
                # Of each customer and sequence only the earliest end is kept, since any continuation can start there.
                customer, sequence, place = np.arange(len(part)), np.zeros(len(part), dtype=np.int64), np.full(len(part), -1)
                for before, product in tree:
                    first = np.searchsorted(before, sequence)
                    tried = np.searchsorted(before, sequence, "right") - first
                    of = np.repeat(np.arange(len(sequence)), tried)
                    sequence = np.arange(len(of)) + (first - np.cumsum(tried) + tried)[of]
                    wanted = (customer[of] * products + product[sequence]) * span
                    ends = keys[np.minimum(np.searchsorted(keys, wanted + place[of], "right"), len(keys) - 1)] - wanted
                    follows = (ends > place[of]) & (ends < span)
                    customer, sequence, place = customer[of][follows], sequence[follows], ends[follows]
                total += np.bincount(sequence, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["sequence", "customers"])

    return histories.mapInArrow(count, "sequence long, customers long")


def purchase_sequences(bought: DataFrame, path: str, one_in: int = 10, longest_history: int = 10_000) -> DataFrame:
    """Sequences of products that at least one in ``one_in`` customers buy in successive orders.

    Grows sequences by one product at a time. Each customer's history is written
    once as one compact row, and each length is counted where the rows are, so
    only counts are shuffled. Customers with over ``longest_history`` purchases
    are few; their purchases stay rows of their own, matched by
    :func:`next_purchases`. Frequent sequences pass through Spark's driver: their number
    depends on how much a customer buys, not on how many customers there are.
    ``path`` takes the working tables.
    """
    spark = bought.sparkSession

    def write(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(replace_table(rows, f"{path}/{name}"))

    bought = write(bought, "purchases")
    customers = bought.select("customer_id").distinct().count()
    frequent = F.col("customers") * one_in >= customers
    singles = bought.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("customers"))
    goods = singles.filter(frequent & F.col("product_id").isNotNull()).orderBy("product_id").collect()
    names = [row.product_id for row in goods]
    found = {(number,): row.customers for number, row in enumerate(goods)}
    numbers = spark.createDataFrame(list(enumerate(names)), "product long, product_id string")
    bought = bought.join(F.broadcast(numbers), "product_id").drop("product_id")

    large = write(bought.groupBy("customer_id").count().filter(F.col("count") > longest_history).select("customer_id"), "large")
    place = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("at"))
    histories = write(bought.join(large, "customer_id", "left_anti").select("customer_id", (F.shiftleft("product", 32) + place).alias("purchase"))
                      .groupBy("customer_id").agg(F.sort_array(F.collect_list("purchase")).alias("purchases")).select("purchases")
                      .repartition(4 * spark.sparkContext.defaultParallelism), "histories")
    matches = None
    if not large.isEmpty():
        rows = write(bought.join(large, "customer_id", "left_semi").withColumnRenamed("product", "product_id"), "large-purchases")
        matches = rows.groupBy("customer_id", F.col("product_id").alias("sequence")).agg(F.min("at").alias("at"))

    last, lengths = list(found), [[(0, product) for product in range(len(names))]]
    while last:
        steps = longer_sequences(last)
        counts = count_followers(histories, len(names), [*lengths, steps])
        if matches is not None:
            tried = spark.createDataFrame([(*step, number) for number, step in enumerate(steps)], "sequence long, product_id long, longer long")
            wanted = matches.join(F.broadcast(tried), "sequence").select("customer_id", "product_id", "at", F.col("longer").alias("sequence"))
            matches = write(next_purchases(wanted, rows), f"matches-{len(lengths) + 1}")
            counts = counts.union(matches.groupBy("sequence").agg(F.count("*").alias("customers")))
        kept = counts.groupBy("sequence").agg(F.sum("customers").alias("customers")).filter(frequent).orderBy("sequence").collect()
        lengths.append([steps[row.sequence] for row in kept])
        last = [(*last[before], product) for before, product in lengths[-1]]
        found |= {sequence: row.customers for sequence, row in zip(last, kept)}
        if matches is not None:
            renumbered = spark.createDataFrame([(row.sequence, number) for number, row in enumerate(kept)], "sequence long, number long")
            matches = matches.join(F.broadcast(renumbered), "sequence").select("customer_id", F.col("number").alias("sequence"), "at")
    return spark.createDataFrame([([names[product] for product in sequence], count) for sequence, count in found.items()],
                                 "sequence array<string>, customers long").withColumn("support", F.col("customers") / F.lit(max(customers, 1)))


def next_purchase_patterns(sequences: DataFrame) -> DataFrame:
    """What customers buy after ``products``, with the share of those customers who do (``confidence``)."""
    before = sequences.select(F.col("sequence").alias("products"), F.col("customers").alias("followers"))
    longer = sequences.filter(F.size("sequence") > 1).select(
        F.slice("sequence", F.lit(1), F.size("sequence") - 1).alias("products"),
        F.element_at("sequence", -1).alias("next_product"), "customers", "support")
    return longer.join(before, "products").select(
        "products", "next_product", "customers", "support", (F.col("customers") / F.col("followers")).alias("confidence"))
