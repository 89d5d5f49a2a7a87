"""Mixing sources to target weights by pivotal rounding of copy probabilities."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import ROW_HASH, ROW_ID, keyed, stored

BLOCK = 20_000
FAN = 2_000


def source_targets(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Size and target size of each source.

    Sources in code-point order, null last, have the ``weights`` by turns and
    split ``share`` times the total size accordingly. No target exceeds ``most``
    times its source's size; what is above goes to the others by weight, until
    none is above. That fixes one level: a target is the weight times the level,
    or the cap if that is lower. The level is the highest of those found when
    sources are capped one after another in order of cap per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", turn).withColumn("cap", F.col("source_size") * float(most))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    wanted = F.sum("source_size").over(everything) * float(share)
    levels = sources.withColumns({"before": before, "open": open_weight, "wanted": wanted})
    level = F.max((F.col("wanted") - F.col("before")) / F.col("open")).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def pivot(part: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round fractions to 0 or 1, all but one, keeping the weighted sum.

    Holds one open fraction and pairs it with the next: weight moves from one to
    the other until one of them is 0 or 1. The direction is random, such that
    each fraction keeps its expected value.
    """
    part, held = part.copy(), -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if held < 0:
            held = i
            continue
        p, q, v, w = part[held], part[i], weight[held], weight[i]
        up, down = min((1 - p) * v, q * w), min(p * v, (1 - q) * w)
        rise = chance[i] * (up + down) < down
        moved = up if rise else -down
        # The side that set the limit becomes whole exactly, not by arithmetic.
        first = (1 - p) * v <= q * w if rise else p * v <= (1 - q) * w
        if first:
            part[held], part[i] = float(rise), min(1.0, max(0.0, q - moved / w))
            held = i if 0 < part[i] < 1 else -1
        else:
            part[i], part[held] = float(not rise), min(1.0, max(0.0, p + moved / v))
            held = held if 0 < part[held] < 1 else -1
    return part


def copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``source`` and ``size``; its rows keep their columns and get
    ``source_size``, ``target`` (of the source, see ``source_targets``) and
    ``copies``. Every document of a source has the same expected number of
    copies, and the words taken from a source miss its target by less than one
    document. Fractions are rounded in blocks of a source; each block leaves one
    open fraction at most, and these go up a tree until one per source is left,
    which goes to the nearer whole number. So a source of any size is spread over many
    tasks. The draws depend on the rows alone, so reruns agree. Documents of
    size 0 count as size 1 here; an empty table stays empty.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    docs = docs.select(*own)
    targets = source_targets(docs, weights, share, most)
    counts = docs.groupBy("source").agg(F.count("*").alias("__n"))
    sources = stored(targets.join(counts, targets["source"].eqNullSafe(counts["source"])).drop(counts["source"]), "mix-targets")
    largest = sources.agg(F.max("__n")).first()[0] or 0

    key = F.xxhash64(F.lit(seed), *own)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = docs.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    open_rows = rows.withColumns({"__key": key, "__part": expected % 1, "__whole": F.floor(expected).cast("long")}).withColumn(
        "__block", F.pmod("__key", F.ceil(F.col("__n") / BLOCK)))

    def settle(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "__key"], ascending=[False, True], ignore_index=True)
            chance = (group["__key"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2.0**53
            part = pivot(group["__part"].to_numpy(), np.maximum(group["size"].to_numpy(float), 1), chance)
            if last:
                still = (part > 0) & (part < 1)
                part[still] = part[still] >= 0.5
            return group.assign(__part=part)
        return run

    blocks, done = math.ceil(largest / BLOCK), []
    while True:
        settled = stored(open_rows.groupBy("source", "__block").applyInPandas(settle(blocks <= 1), open_rows.schema), "mix")
        is_open = (F.col("__part") > 0) & (F.col("__part") < 1)
        done.append(settled.where(~is_open))
        if blocks <= 1:
            break
        open_rows, blocks = settled.where(is_open).withColumn("__block", F.floor(F.col("__block") / FAN)), math.ceil(blocks / FAN)
    every = done[0]
    for more in done[1:]:
        every = every.union(more)
    return every.select(*own, "source_size", "target", (F.col("__whole") + F.col("__part")).cast("long").alias("copies"))


def word_count(text: str = "text"):
    """Number of words between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: each document as often as ``copies`` says, with the columns of ``docs``."""
    rows = keyed(docs).withColumn("size", word_count())
    taken = copies(rows.select("source", "size", ROW_ID, ROW_HASH), **how).groupBy(ROW_ID, ROW_HASH).agg(F.sum("copies").alias("__copies"))
    once = keyed(docs).dropDuplicates([ROW_ID, ROW_HASH]).join(taken.where("__copies > 0"), [ROW_ID, ROW_HASH])
    return once.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*docs.columns)
