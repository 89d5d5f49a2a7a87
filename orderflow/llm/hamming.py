"""Exact nearest neighbours of binary codes by incremental multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import stored
from orderflow.llm.simhash import flips

SEGMENTS, BITS = 4, 16
GROUP = 4096


def binary_codes(vectors: DataFrame, seed: int = 3) -> DataFrame:
    """``vec_id`` and ``code``: on which side of 64 random planes each ``embedding`` lies.

    Null and empty vectors, and those with a null in them, have no code and are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = [], []
            for doc, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                if vector and None not in vector:
                    if len(vector) not in planes:
                        planes[len(vector)] = np.random.default_rng(seed).standard_normal((64, len(vector)))
                    ids.append(doc)
                    codes.append(np.packbits(planes[len(vector)] @ np.array(vector) > 0, bitorder="little").view("<i8")[0])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.int64())], ["vec_id", "code"])

    planes: dict[int, np.ndarray] = {}
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null").mapInArrow(run, "vec_id long, code long")


def probe(queries: pa.Table, index: pa.Table, radius: int, prefix: int, prefix_bits: int, most: int) -> dict[str, np.ndarray]:
    """For each query, the best codes among those whose segment differs in exactly ``radius`` bits.

    All codes of the group have segments that begin with ``prefix``. They lie in
    buckets by the rest of the segment; only buckets at the radius are read.
    """
    low = BITS - prefix_bits
    values = index["value"].to_numpy() & (1 << low) - 1
    order = np.argsort(values, kind="stable")
    codes, first = index["code"].to_numpy()[order].view(np.uint64), index["first_id"].to_numpy()[order]
    ends = np.searchsorted(values[order], np.arange((1 << low) + 1))
    out = []
    for query, code, value in zip(*(queries[c].to_numpy() for c in ("query_id", "code", "value"))):
        left = radius - int(value >> low ^ prefix).bit_count()
        buckets = flips(low, left).astype(np.int64) ^ int(value & (1 << low) - 1)
        sizes = ends[buckets + 1] - ends[buckets]
        at = np.arange(sizes.sum()) + np.repeat(ends[buckets] - np.cumsum(sizes) + sizes, sizes)
        apart = np.bitwise_count(codes[at] ^ np.int64(code).view(np.uint64)).astype(np.int64)
        if len(at) > most:
            near = np.flatnonzero(apart <= np.partition(apart, most - 1)[most - 1])
            at, apart = at[near], apart[near]
        best = np.lexsort((first[at], apart))[:most]
        out.append((np.full(len(best), query), codes[at[best]].view(np.int64), apart[best]))
    return dict(zip(("query_id", "code", "distance"), map(np.concatenate, zip(*out))))


def nearest(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query, by Hamming distance and then by id.

    Both tables have ``vec_id`` and ``code``; a query is never its own
    neighbour. Codes are cut into four segments. Two codes at distance d differ
    in at most d / 4 bits in some segment, so once all codes within r bits in any
    segment are known, none at distance 4 r + 3 or less is missing. The radius
    grows until that covers the k-th neighbour; each round goes on with the
    queries that are still open. Equal codes are searched once, with their k + 1
    smallest ids, which is all that can be in a result. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``distance``; fewer than ``k`` rows only if
    there are no more codes.
    """
    most = k + 1
    by_code = Window.partitionBy("code").orderBy("vec_id")
    few = codes.withColumn("__rank", F.row_number().over(by_code)).where(F.col("__rank") <= most)
    index = stored(few.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "hamming-index")
    distinct, ids = index.agg(F.count("*"), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    prefix_bits = max(2, min(BITS, math.ceil(math.log2(max(distinct, 1) / GROUP + 1))))
    low = BITS - prefix_bits

    def cut(table: DataFrame) -> DataFrame:
        segment = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
        cut_ = table.withColumn("segment", segment)
        return cut_.withColumn("value", F.expr(f"shiftrightunsigned(code, segment * {BITS}) & {(1 << BITS) - 1}"))

    def search(radius: int):
        def run(group: pa.Table, held: pa.Table) -> pa.Table:
            if not group.num_rows or not held.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "code", "distance")})
            return pa.table(probe(group, held, radius, held["prefix"][0].as_py(), prefix_bits, most))
        return run

    buckets = cut(index.select("code", F.col("ids")[0].alias("first_id"))).withColumn("prefix", F.shiftright("value", low))
    open_queries = stored(queries.select(F.col("vec_id").alias("query_id"), "code").distinct(), "hamming-queries")
    best, done = None, []
    for radius in range(BITS + 1):
        masks = [int(m) for n in range(min(radius, prefix_bits) + 1) if radius - n <= low for m in flips(prefix_bits, n)]
        asked = cut(open_queries).withColumn("mask", F.explode(F.array(*map(F.lit, masks)))).select(
            "query_id", "code", "value", "segment", F.shiftright("value", low).bitwiseXOR(F.col("mask").cast("long")).alias("prefix"))

        found = asked.groupBy("segment", "prefix").cogroup(buckets.groupBy("segment", "prefix")).applyInArrow(
            search(radius), "query_id long, code long, distance long").distinct().join(index, "code")
        every = found if best is None else found.unionByName(best.join(open_queries.select("query_id"), "query_id", "left_semi")).distinct()
        order = Window.partitionBy("query_id").orderBy("distance", F.col("ids")[0])
        best = stored(every.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= most).drop("__rank"), "hamming-best")
        sure = F.sum(F.when(F.col("distance") <= SEGMENTS * radius + SEGMENTS - 1, F.size("ids")).otherwise(0))
        closed = best.groupBy("query_id").agg(sure.alias("n")).where(F.col("n") >= min(most, ids)).select("query_id")
        done.append(best.join(closed, "query_id", "left_semi"))
        open_queries = stored(open_queries.join(closed, "query_id", "left_anti"), "hamming-queries")
        if open_queries.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    listed = result.select("query_id", "distance", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
