"""Finding short texts inside long documents by size-partitioned MinHash."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import ROW_HASH, ROW_ID, keyed, shingle_hashes, stored, words

SHINGLE = 5
HASHES = 48
FILTER_BITS = 24
CHUNK = 1 << 19

_draw = np.random.default_rng(5)
FACTORS = _draw.integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**63, HASHES, np.uint64)


def windows(lengths: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs that lie one after another into blocks of ``step`` and pair neighbours to windows.

    Returns the blocks' starts; each window's first and last block; its run;
    and its place in that run. Anything up to a block long lies in one window.
    """
    blocks = -(-lengths // step)
    run = np.repeat(np.arange(len(lengths)), blocks)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + inside * step
    first = np.flatnonzero((inside < blocks[run] - 1) | (blocks[run] == 1))
    return starts, first, first + (blocks[run[first]] > 1), run[first], inside[first] * step


def signatures(hashes: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> np.ndarray:
    """One key for each window and hash function: its least hash, mixed with the function and the size class."""
    keys = np.empty((len(first), HASHES), np.uint64)
    for i in range(HASHES):
        least = np.minimum.reduceat(hashes * FACTORS[i] + SHIFTS[i], starts)
        keys[:, i] = np.minimum(least[first], least[last]) ^ np.uint64(i * 1_000_003 + step * 7919)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(29)


def size_class(count: int) -> int:
    """The least power of two that is not below the number of shingles."""
    return 1 << max(0, count - 1).bit_length()


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words; a shorter text is one run, a text without words has none."""
    own = words(text)
    size = min(SHINGLE, len(own))
    return np.fromiter(shingle_hashes(own, size), np.uint64, len(own) - size + 1) if own else np.zeros(0, np.uint64)


def item_keys(items: DataFrame) -> DataFrame:
    """``item_id``, ``step`` (size class), ``item`` (distinct shingle hashes) and ``keys`` of every item with a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"]):
                if len(hashes := shingles(text.as_py())):
                    step, zero = size_class(len(hashes)), np.zeros(1, int)
                    keys = signatures(hashes, zero, zero, zero, step)[0]
                    rows.append({"item_id": item, "step": step, "item": np.unique(hashes).view(np.int64).tolist(), "keys": keys.view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"item_id": pa.int64(), "step": pa.int64(), "item": pa.list_(pa.int64()), "keys": pa.list_(pa.int64())})
    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, step long, item array<long>, keys array<long>")


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size with a bit set for every key in column ``key``."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    found = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a map of ``key_filter``."""
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it contains at least ``least``.

    Containment is the share of the item's distinct five-word shingles that occur
    anywhere in the document, in one piece or in several. Items fall into classes by size; for each
    class the whole document is cut into overlapping windows of two to four times
    an item, so that MinHash compares texts of like size, however long the
    document. A document is a candidate if one of the least hashes of any window
    is that of an item; candidates are verified by the shingles of the whole
    document, as 64-bit hashes.

    ``items`` has ``item_id`` and ``text`` and may be of any size: tasks get only
    two bit maps of fixed size that tell which windows can match and which
    shingles occur in items, and what passes is then joined to the items. Returns the columns of ``docs`` without ``text``,
    ``item_id`` and ``containment``. A text under five words is one shingle, so
    it matches only a text of the same words. Null texts and texts without words match nothing. Empty tables give no pairs.
    """
    rest = [c for c in docs.columns if c not in ("text", "item_id", "containment")]
    known = stored(item_keys(items), "items")
    wanted = known.select("item_id", "step", F.explode("keys").alias("key"))
    context = docs.sparkSession.sparkContext
    bits = context.broadcast(key_filter(wanted))
    parts = context.broadcast(key_filter(known.select(F.explode("item").alias("key"))))
    steps = sorted(r["step"] for r in known.select("step").distinct().collect())

    def candidates(batch: pa.RecordBatch, rows: list[int], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        every, lengths = np.concatenate(hashes), np.array([len(h) for h in hashes])
        hits = defaultdict(list)
        for step in steps:
            starts, first, last, run, _ = windows(lengths, step)
            keys = signatures(every, starts, first, last, step)
            hit = passes(bits.value, keys)
            for w in np.flatnonzero(hit.any(axis=1)):
                hits[run[w]].append(keys[w][hit[w]])
        if hits:
            part = batch.take(pa.array([rows[r] for r in hits]))
            found = [np.unique(np.concatenate(k)).view(np.int64) for k in hits.values()]
            own = [np.unique(hashes[r][passes(parts.value, hashes[r])]).view(np.int64) for r in hits]
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in rest), pa.array(own, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))], [*rest, "__shingles", "__keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, size = [], [], 0
            for row, text in enumerate(batch["text"]):
                if len(own := shingles(text.as_py())):
                    rows.append(row)
                    hashes.append(own)
                    size += len(own)
                if size > CHUNK:
                    yield from candidates(batch, rows, hashes)
                    rows, hashes, size = [], [], 0
            if rows:
                yield from candidates(batch, rows, hashes)

    schema = docs.select(*rest, *(F.array(F.lit(0).cast("long")).alias(c) for c in ("__shingles", "__keys"))).schema
    found = docs.select(*rest, "text").mapInArrow(run, schema).withColumn("__at", F.monotonically_increasing_id())
    found = stored(found, "candidates")
    pairs = found.select("__at", F.explode("__keys").alias("key")).join(wanted, "key").select("__at", "item_id").distinct()
    texts = pairs.join(found.drop("__keys"), "__at").join(known.select("item_id", F.col("item").alias("__item")), "item_id")
    share = F.size(F.array_intersect("__item", "__shingles")) / F.size("__item")
    checked = texts.select(*rest, "item_id", share.alias("containment")).where(F.col("containment") >= least)
    return checked.groupBy(*rest, "item_id").agg(F.max("containment").alias("containment"))


def drop_containing(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that contain none of the items, with all their columns."""
    rows = keyed(docs)
    found = contained_items(rows.select(ROW_ID, ROW_HASH, "text"), items, least).select(ROW_ID, ROW_HASH).distinct()
    return rows.join(found, [ROW_ID, ROW_HASH], "left_anti").select(*docs.columns)
