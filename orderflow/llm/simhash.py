"""SimHash near-duplicates by meeting in the middle of two fingerprints."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import ROW_HASH, ROW_ID, keyed, shingle_hashes, stored, words
from orderflow.llm.components import components

BLOCK = 1 << 16
GROUP = 4096


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint of a text: bit i is set if over half its shingle hashes have it.

    Shingles are runs of ``shingle`` words with repeats. A shorter text is one
    shingle, and a text without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    size = min(shingle, len(tokens))
    hashes = shingle_hashes(tokens, size)
    votes = np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), "<u8")):
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(tokens) - size + 1, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, the SimHash as a signed long; other columns stay."""
    rest = [c for c in docs.columns if c not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(found.view(np.int64))], [*rest, "fingerprint"])

    schema = docs.select(*rest).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.select(*rest, "text").mapInArrow(run, schema)


@functools.cache
def flips(bits: int, count: int) -> np.ndarray:
    """Every mask that flips ``count`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), count)], np.uint64)


def meet(found: np.ndarray, prefix: int, prefix_bits: int, distance: int) -> np.ndarray:
    """Links among fingerprints that share a variant beginning with ``prefix``.

    Each fingerprint has the variants within half the distance, rounded down.
    All that share one are within the distance of each other, so each is linked
    to the smallest alone. An odd distance leaves pairs whose numbers of set bits
    differ in parity; for these, fingerprints with an odd number also look up
    the variants one step further away, and link to the smallest that is near
    there. So links grow with the variants, never with the pairs of a group.
    """
    low, near = 64 - prefix_bits, distance // 2
    moved = found ^ ((found >> np.uint64(low) ^ np.uint64(prefix)) << np.uint64(low))
    steps = np.bitwise_count(found ^ moved)
    at, of = [], []
    for used in range(near + 1):
        for more in range(near - used + 1):
            rows = steps == used
            at.append((moved[rows, None] ^ flips(low, more)).ravel())
            of.append(np.repeat(found[rows], math.comb(low, more)))
    at, of = np.concatenate(at), np.concatenate(of)
    order = np.lexsort((of, at))
    at, of = at[order], of[order]
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][: len(at)])
    variants, least = at[starts], of[starts]
    pairs = [np.stack([of, np.repeat(least, np.diff(np.r_[starts, len(at)]))], axis=1)]
    if distance % 2 and len(variants):
        for used in range(near + 2):
            rows = np.flatnonzero((steps == used) & (np.bitwise_count(found) % 2 == 1))
            masks = flips(low, near + 1 - used)
            for some in np.array_split(rows, len(rows) * len(masks) // (1 << 20) + 1):
                wanted = (moved[some, None] ^ masks).ravel()
                place = np.minimum(np.searchsorted(variants, wanted), len(variants) - 1)
                hits = np.flatnonzero(variants[place] == wanted)
                pairs.append(np.stack([found[some][hits // len(masks)], least[place[hits]]], axis=1))
    links = np.concatenate(pairs)
    apart = np.bitwise_count(links[:, 0] ^ links[:, 1])
    return np.unique(links[(apart > 0) & (apart <= distance)], axis=0)


def near_links(found: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``found`` holds distinct fingerprints in one column. Variants travel in
    groups with a common prefix: one row stands for all variants of a fingerprint
    that begin with it, and the task that receives the group writes them out.
    The prefix is as long as it takes to keep groups at about ``GROUP``
    fingerprints however many there are.
    """
    (name,) = found.columns
    bits = max(1, min(32, math.ceil(math.log2(max(found.count(), 1) / GROUP + 1))))
    reach = distance // 2
    masks = [(int(m), n) for n in range(min(bits, distance - reach) + 1) for m in flips(bits, n)]
    near = [m for m, n in masks if n <= reach]
    odd = F.bit_count(name) % 2 == 1
    spread = F.explode(F.when(odd, F.array(*map(F.lit, [m for m, _ in masks]))).otherwise(F.array(*map(F.lit, near))))
    groups = found.select(name, spread.alias("mask")).select(
        F.col(name).alias("fingerprint"),
        F.shiftrightunsigned(F.col(name), 64 - bits).bitwiseXOR(F.col("mask")).cast("long").alias("prefix"))

    def run(group: pa.Table) -> pa.Table:
        links = meet(group["fingerprint"].to_numpy().view(np.uint64), group["prefix"][0].as_py(), bits, distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return groups.groupBy("prefix").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; a group is all that links reach. Returns the columns of
    ``docs`` without ``text``, and ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` of the group. Null and empty texts
    have fingerprint 0 and are linked like any other. A null id never is the
    smallest, unless a group has no other. An empty table gives an empty table.
    """
    marked = stored(fingerprints(docs.drop("component_id"), shingle), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = components(near_links(distinct.select("fingerprint"), distance)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(*marked.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows that share that id, the one with the smallest hash stays. The
    columns are those of ``docs``.
    """
    groups = near_duplicates(keyed(docs).select("doc_id", "text", ROW_ID, ROW_HASH), shingle, distance)
    # Groups without any id have no smallest one; they differ by fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    order = F.struct(F.col("doc_id").isNull(), ROW_ID, ROW_HASH)
    best = groups.groupBy(*(g.alias(f"group_{i}") for i, g in enumerate(group))).agg(F.min(order).alias("best"))
    best = best.select(f"best.{ROW_ID}", f"best.{ROW_HASH}")
    return keyed(docs).join(best, [ROW_ID, ROW_HASH], "left_semi").dropDuplicates([ROW_ID, ROW_HASH]).select(*docs.columns)
