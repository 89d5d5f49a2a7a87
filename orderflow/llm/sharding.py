"""Uniform shuffle of rows into shards of exact size, by a hypergeometric communication matrix."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_PI = 2 * math.pi


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it occurs in there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _log_factorial(n: Column) -> Column:
    """log(n!), by Stirling's series above 20."""
    return _once(n.cast("double"), lambda x: F.when(
        x <= 20, F.log(F.factorial(x.cast("int")).cast("double"))).otherwise(
        x * F.log(x) - x + F.log(x * TWO_PI) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows are marked, if ``marked`` of ``total`` are.

    Inverts the distribution at ``chance``: starts from the likeliest count and
    takes the counts above and below it by turns until their probabilities
    exceed ``chance``.
    """
    first = F.floor((drawn + 1) * (marked + 1) / (total + 2))
    return _once(first, lambda mode: _once(
        F.exp(_log_p(total, marked, drawn, mode)), lambda p: _invert(total, marked, drawn, mode, p, chance)))


def _log_p(total: Column, marked: Column, drawn: Column, mode: Column) -> Column:
    """Log of the probability that exactly ``mode`` are marked."""
    other = total - marked
    return (_log_factorial(marked) - _log_factorial(mode) - _log_factorial(marked - mode)
            + _log_factorial(other) - _log_factorial(drawn - mode) - _log_factorial(other - drawn + mode)
            - _log_factorial(total) + _log_factorial(drawn) + _log_factorial(total - drawn))


def _invert(total: Column, marked: Column, drawn: Column, mode: Column, p: Column, chance: Column) -> Column:
    """The count at which the probabilities, summed outward from ``mode``, pass ``chance``."""
    other = total - marked
    spread = F.sqrt(drawn * (marked / F.greatest(total, F.lit(1))) + 1)
    start = F.struct(
        (chance - p).alias("left"), F.when(chance < p, mode).alias("found"),
        mode.alias("low"), p.alias("p_low"), mode.alias("high"), p.alias("p_high"))

    def step(s: Column, i: Column) -> Column:
        up = i % 2 == 1
        high, low = s["high"], s["low"]
        above = s["p_high"] * (marked - high) * (drawn - high) / ((high + 1) * (other - drawn + high + 1))
        below = s["p_low"] * low * (other - drawn + low) / ((marked - low + 1) * (drawn - low + 1))
        now = F.when(up, above).otherwise(below)
        at = F.when(up, high + 1).otherwise(low - 1)
        return F.struct(
            (s["left"] - now).alias("left"), F.coalesce(s["found"], F.when(s["left"] < now, at)).alias("found"),
            F.when(up, low).otherwise(low - 1).alias("low"), F.when(up, s["p_low"]).otherwise(below).alias("p_low"),
            F.when(up, high + 1).otherwise(high).alias("high"), F.when(up, above).otherwise(s["p_high"]).alias("p_high"))

    steps = F.sequence(F.lit(1), F.least(2 * F.greatest(marked, drawn) + 2, F.ceil(24 * spread) + 24).cast("int"))
    return F.aggregate(steps, start, step, lambda s: F.coalesce(s["found"], mode))


def _split(seed: int) -> Column:
    """Draw how a node's quotas divide between the first half of its blocks and the rest."""
    half = F.ceil(F.size("counts") / 2).cast("int")
    drawn = F.aggregate(F.slice("counts", 1, half), F.lit(0).cast("long"), lambda a, n: a + n)
    start = F.struct(F.aggregate("quotas", F.lit(0).cast("long"), lambda a, n: a + n).alias("total"),
                     drawn.alias("open"), F.array().cast("array<bigint>").alias("taken"))

    def take(s: Column, quota: Column) -> Column:
        chance = _uniform(F.lit(seed), F.col("first"), F.size("counts"), F.size(s["taken"]))
        return _once(hypergeometric(s["total"], quota, s["open"], chance), lambda k: F.struct(
            (s["total"] - quota).alias("total"), (s["open"] - k).alias("open"),
            F.concat(s["taken"], F.array(k)).alias("taken")))

    return F.aggregate("quotas", start, take, lambda s: s["taken"])


def communication_matrix(blocks: DataFrame, quotas: list[int], seed: int) -> DataFrame:
    """How many rows each block sends to each target, as for a uniform shuffle.

    ``blocks`` has ``block`` (0, 1, ...) and ``n``, its rows; ``quotas`` sum to
    the same total. Returns ``block`` and ``sent``, an array by target. The
    blocks are halved again and again, and each half's share of every quota is
    a hypergeometric draw given the draws before it.
    """
    one = blocks.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "n"))), lambda x: x["n"]).alias("counts"))
    nodes = one.select(F.lit(0).alias("first"), "counts", F.array(*map(F.lit, quotas)).cast("array<bigint>").alias("quotas"))
    depth = max(0, math.ceil(math.log2(max(1, blocks.count()))))
    for level in range(depth):
        if level == depth // 2:
            nodes = nodes.repartition("first")
        half = F.ceil(F.size("counts") / 2).cast("int")
        left = F.struct("first", F.slice("counts", 1, half).alias("counts"), F.col("taken").alias("quotas"))
        right = F.struct((F.col("first") + half).alias("first"),
                         F.slice("counts", half + 1, F.greatest(F.size("counts") - half, F.lit(0))).alias("counts"),
                         F.zip_with("quotas", "taken", lambda q, t: q - t).alias("quotas"))
        # The generator keeps the draw in one projection instead of copying it into both halves.
        drawn = nodes.select("*", F.explode(F.array(_split(seed))).alias("taken"))
        nodes = drawn.select(F.explode(F.array(left, right)).alias("n")).select("n.*").where(F.size("counts") > 0)
    return nodes.select(F.col("first").alias("block"), F.col("quotas").alias("sent"))


def shard_rows(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly into ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` and ``slot``, the row's place in it from 0 without gaps;
    columns of these names are replaced. Rows are dealt to source blocks by a
    hash of ``doc_id``. A communication matrix drawn beforehand says how many
    rows of each block go to each piece of each shard, so every place is known
    without counting again: rows are permuted in their block, sent, and permuted
    in their piece. Blocks and pieces grow with the square root of the rows, and
    no task gets a whole shard. Reruns give the same places. Null texts, null
    ids and repeated rows are placed like any other; an empty table stays empty.
    """
    rows = docs.drop("shard", "slot")
    total = rows.count()
    many = max(1, math.ceil(math.sqrt(total) / 8))
    pieces = math.ceil(many / shards)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    quotas = [n // pieces + (p < n % pieces) for n in sizes for p in range(pieces)]
    bases = [sum(quotas[s * pieces : s * pieces + p]) for s in range(shards) for p in range(pieces)]

    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(many)).cast("int")
    counts = docs.sparkSession.range(many).select(F.col("id").cast("int").alias("block")).join(
        rows.groupBy(block.alias("block")).count(), "block", "left").select("block", F.coalesce("count", F.lit(0)).alias("n"))
    ends = communication_matrix(counts, quotas, seed).select(F.col("block").alias("__block"), F.aggregate(
        "sent", F.array().cast("array<bigint>"),
        lambda done, n: F.concat(done, F.array(n + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))).alias("__ends"))

    key = F.xxhash64(F.lit(seed + 1), *rows.columns)
    local = Window.partitionBy("__block").orderBy("__key")
    sent = rows.withColumns({"__block": block, "__key": key}).withColumn("__rank", F.row_number().over(local) - 1)
    placed = sent.join(ends, "__block").withColumn("__piece", F.size(F.filter("__ends", lambda end: end <= F.col("__rank"))))
    again = Window.partitionBy("__piece").orderBy(F.xxhash64(F.lit(seed + 2), "__key", "__rank"), "__rank", "__block")
    base = F.element_at(F.array(*map(F.lit, bases)).cast("array<bigint>"), F.col("__piece") + 1)
    return placed.drop("__ends").withColumn("slot", base + F.row_number().over(again) - 1).select(
        *rows.columns, F.floor(F.col("__piece") / pieces).cast("int").alias("shard"), "slot")
