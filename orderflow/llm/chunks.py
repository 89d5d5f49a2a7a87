"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text. A chunk ends where the hash at the end of a word
is the least within ``REACH`` bytes to either side. Where no space is within
``GAP`` bytes, as in Chinese, Japanese or Thai, each character counts as a word. That depends on the bytes
around it alone, so chunks fall into step again after any insertion, and a
shared passage gives the same chunks wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderflow.llm.common import ROW_HASH, ROW_ID, keyed, stored
from orderflow.llm.containment import FILTER_BITS, key_filter

#: Chunks are longer than this, but for text that repeats itself, and about twice as long on average.
REACH = 16
GAP = 32
BATCH = 4 << 20
GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)
GEAR[0] = 0


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after spaces, or characters far from any, whose hash of the last 16 bytes is the least nearby."""
    rolled = GEAR[data]
    for span in (1, 2, 4, 8):
        rolled[span:] += rolled[:-span] << np.uint32(span)
    ends = np.flatnonzero(data == 32)
    before = np.r_[-GAP - 1, ends[:-1]]
    far = np.flatnonzero(ends - before > 2 * GAP + 1)
    if len(far):
        inner = np.concatenate([np.arange(before[i] + GAP + 1, ends[i] - GAP) for i in far])
        ends = np.sort(np.r_[ends, inner[data[inner + 1] & 0xC0 != 0x80]])
    value, least = rolled[ends], np.ones(len(ends), bool)
    for step in range(1, REACH + 1):
        near = ends[step:] - ends[:-step] <= REACH
        if not near.any():
            break
        lower, higher = value[:-step] < value[step:], value[:-step] > value[step:]
        least[step:] &= ~(near & lower)
        least[:-step] &= ~(near & higher)
    return ends[least] + 1


def chunk_texts(texts: list[str | None]) -> Iterator[tuple[int, list[int], list[int], list[int]]]:
    """For each text with words: its place in the list, the bounds of its chunks, and the digests.

    A digest covers a chunk and the next one, so that a match is longer than a
    common phrase. A text of a single chunk has its digest. Bounds count bytes of
    the text with single spaces between words.
    """
    def run(rows: list[int], parts: list[bytes]) -> Iterator[tuple[int, list[int], list[int], list[int]]]:
        text = (b"\0" * GAP).join(parts)
        found, begin = cuts(np.frombuffer(text, np.uint8)), 0
        for row, part in zip(rows, parts):
            inner = found[np.searchsorted(found, begin, "right") : np.searchsorted(found, begin + len(part))] - begin
            bounds = [0, *inner.tolist(), len(part)]
            ends = bounds[2:] or bounds[1:]
            yield row, bounds[: len(ends)], ends, [xxh3_64_intdigest(part[a:b]) for a, b in zip(bounds, ends)]
            begin += len(part) + GAP

    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        if text and (part := b" ".join(text.encode().split())):
            rows.append(row)
            parts.append(part + b" ")
            size += len(part)
        if size > BATCH:
            yield from run(rows, parts)
            rows, parts, size = [], [], 0
    if rows:
        yield from run(rows, parts)


def repeated_passages(docs: DataFrame, least_bytes: int = 64) -> DataFrame:
    """Passages that also occur in another document.

    Returns one row for each passage: the columns of ``docs`` without ``text``;
    ``start`` and ``end``, in bytes of the text with white space as single
    spaces; and ``first_id``, the smallest ``doc_id`` with the passage's first
    repeated chunk. A passage is a run of repeated chunks of at least
    ``least_bytes``; shorter ones are phrases, or chance. At its ends it can lack
    the parts of a chunk that were cut off by different neighbours. Null and
    empty texts have no passages. Repeats within one document don't count. Rows are
    one document only if they are equal in id and text, so texts without an id, or
    under one id, are compared too; ``first_id`` is null if no such document has one.

    Digests are counted first. A bit map of fixed size, with the repeated ones,
    then lets tasks drop most chunks before they are joined, so a line that a
    third of the documents share costs a row for each and no pairs.
    """
    rest = [c for c in docs.columns if c not in ("text", "start", "end", "first_id")]
    rows = keyed(docs.select(*rest, "text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, np.unique(np.array(keys, np.uint64))) for row, _, _, keys in chunk_texts(batch["text"].to_pylist())]
            if found:
                at = pa.array(np.repeat([row for row, _ in found], [len(keys) for _, keys in found]))
                keys = pa.array(np.concatenate([k for _, k in found]).view(np.int64))
                yield pa.RecordBatch.from_arrays([keys, batch["doc_id"].take(at), batch[ROW_HASH].take(at)], ["key", "id", "row"])

    texts = rows.select(F.col("doc_id").cast("long"), ROW_HASH, "text")
    seen = texts.mapInArrow(digests, "key long, id long, row long").groupBy("key").agg(
        F.min("id").alias("first_id"), F.min("row").alias("low"), F.max("row").alias("high"))
    repeated = stored(seen.where("low < high").select("key", "first_id"), "chunks")
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(repeated))
    own = [*rest, ROW_ID, ROW_HASH]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, starts, ends, found in chunk_texts(batch["text"].to_pylist()):
                keys = np.array(found, np.uint64)
                slots = keys >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(bits.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
                if len(hit):
                    # A text that repeats one chunk without end sends it once.
                    new = np.r_[True, (np.diff(hit) > 1) | (keys[hit[1:]] != keys[hit[:-1]])]
                    last = hit[np.r_[new[1:], True]]
                    parts.append((np.full(len(last), row), np.array(starts)[hit[new]], np.array(ends)[last], keys[last].view(np.int64)))
            if parts:
                at, *columns = map(np.concatenate, zip(*parts))
                some = batch.select(own).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, columns)], [*own, "start", "end", "__key"])

    schema = rows.select(*own, F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("__key")).schema
    found = rows.mapInArrow(places, schema).join(repeated.withColumnRenamed("key", "__key"), "__key").drop("__key").distinct()
    order = Window.partitionBy(ROW_ID, ROW_HASH).orderBy("start")
    broken = F.coalesce((F.col("start") > F.lag("end").over(order)).cast("int"), F.lit(1))
    runs = found.withColumn("__new", broken).withColumn("__run", F.sum("__new").over(order))
    passages = runs.groupBy(*own, "__run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_id", "start").alias("first_id"))
    return passages.where(F.col("end") - F.col("start") >= least_bytes).select(*rest, "start", "end", "first_id")
