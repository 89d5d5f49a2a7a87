"""Collocations of a corpus, counted in a dictionary of repeated chunks.

Prefix-free parsing: word sequences are cut where the hash of the last few words
says so. The same passage is therefore cut alike wherever it stands, and the
distinct chunks form a dictionary with the number of times each was parsed.
Neighbouring chunks overlap by one word less than the longest phrase, so every
phrase lies in a chunk; phrases inside the overlap belong to the earlier one.
Phrases are then counted once for each distinct chunk, weighted by its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderflow.llm.common import stored

LONGEST = 5
OVERLAP = LONGEST - 1
#: One window of words in so many ends a chunk.
SPACING = 16
#: Chunks end after this many words at the latest.
CHUNK = 256
#: The marks that part a text into pieces, as one byte that never occurs in UTF-8.
PIECE_END = b"\xff"
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", PIECE_END * 10)
#: Size of the filters in bits.
FILTER = 1 << 27
CACHE = 500_000


class Hashes(dict):
    """XXH64 of words, remembered; emptied by ``trim`` when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word, 42)
        return found

    def trim(self) -> None:
        if len(self) > CACHE:
            self.clear()

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def chunk_text(text: str | None, hashes: Hashes) -> Iterator[tuple[bool, bytes]]:
    """The chunks of a text, and whether each begins with an overlap."""
    words = text.encode().lower().translate(MARKS).replace(PIECE_END, b" \xff ").split() if text else []
    if not words:
        return
    codes = hashes.of(words)
    window = codes.copy()
    for back in range(1, OVERLAP):
        window[back:] ^= codes[:-back] << np.uint64(back)
    ends = np.flatnonzero((window >> np.uint64(20)) % np.uint64(SPACING) == 0).tolist()
    ends.append(len(words) + OVERLAP)
    start, next_end = 0, 0
    while start < len(words):
        try:
            stop = words.index(PIECE_END, start)
        except ValueError:
            stop = len(words)
        own, joined = start, False
        while own < stop:
            # An end must leave the chunk at least one word more than its overlap.
            while ends[next_end] < own + OVERLAP:
                next_end += 1
            end = min(ends[next_end] + 1, own + CHUNK, stop)
            yield joined, b" ".join(words[own:end])
            own, joined = (end - OVERLAP, True) if end < stop else (stop, True)
        start = stop + 1


def dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of all texts by language: ``lang``, ``joined``, ``chunk`` and ``n``, how often each was parsed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            row, joined, chunk = [], [], []
            for i, text in enumerate(batch["text"]):
                hashes.trim()
                for overlaps, words in chunk_text(text.as_py(), hashes):
                    row.append(i)
                    joined.append(overlaps)
                    chunk.append(words)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(row, pa.int64())), pa.array(joined, pa.bool_()), pa.array(chunk, pa.binary()).cast(pa.string())],
                ["lang", "joined", "chunk"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInArrow(run, "lang string, joined boolean, chunk string")
    return parsed.groupBy("lang", "joined", "chunk").agg(F.count("*").alias("n"))


def filter_bits(slots: DataFrame) -> np.ndarray:
    """A filter whose bits are set at the places in column ``slot``.

    Its size is fixed, whatever the number of phrases. It only spares work: a
    phrase that passes by chance is counted, found rare and dropped.
    """
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def word_slot() -> Column:
    """Place of the word ``phrase`` of a ``lang`` in a filter, as ``Chunks`` finds it."""
    return F.xxhash64("lang").bitwiseXOR(F.xxhash64("phrase")).bitwiseAND(F.lit(FILTER - 1))


def passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


class Chunks:
    """Words of a batch of chunks, and the pairs of neighbours that are both frequent."""

    def __init__(self, batch: pa.RecordBatch, hashes: Hashes, word_bits: np.ndarray):
        self.text = b"\n".join(batch["chunk"].cast(pa.binary()).to_pylist())
        data = np.frombuffer(self.text, np.uint8)
        stops = np.flatnonzero((data == 32) | (data == 10))
        self.begins, self.ends = np.r_[0, stops + 1], np.r_[stops, len(data)]
        self.row = np.r_[0, np.cumsum(data[stops] == 10)]
        # How many words an overlap still has from here on; phrases that lie in it were counted before.
        place = np.arange(len(self.row)) - np.searchsorted(self.row, self.row)
        self.seen = np.where(batch["joined"].to_numpy(zero_copy_only=False)[self.row], OVERLAP - place, 0)
        codes, lang = hashes.of(self.text.split()), batch["code"].to_numpy().view(np.uint64)[self.row]
        low = np.uint64(FILTER - 1)
        common = passes(word_bits, (lang ^ codes) & low)
        self.pair = common[:-1] & common[1:] & (self.row[:-1] == self.row[1:])
        self.slots = (lang[:-1] ^ codes[:-1] >> np.uint64(9) ^ codes[1:] >> np.uint64(23)) & low

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Chunk and filter place of every pair."""
        at = np.flatnonzero(self.pair & (self.seen[:-1] < 2))
        return self.row[at], self.slots[at]

    def phrases(self, pair_bits: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Chunk and words of every phrase all of whose pairs pass the filter, by length."""
        run = pair = self.pair & passes(pair_bits, self.slots)
        for length in range(2, LONGEST + 1):
            first = np.flatnonzero(run)
            first = first[self.seen[first] < length]
            bounds = zip(self.begins[first].tolist(), self.ends[first + length - 1].tolist())
            yield self.row[first], [self.text[b:e] for b, e in bounds]
            run = run[:-1] & pair[length - 1 :]


def frequent_phrases(chunks: DataFrame, common: DataFrame, least: int) -> DataFrame:
    """Phrases of two words and more that occur ``least`` times: ``lang``, ``phrase``, ``f``.

    ``common`` holds the words that do. All pairs of these are counted by their
    place in a filter first. What is left are the pairs that may be frequent, and
    only phrases made of such pairs are counted as text.
    """
    context = chunks.sparkSession.sparkContext
    word_bits = context.broadcast(filter_bits(common.select(word_slot().alias("slot"))))
    coded = chunks.select("lang", F.xxhash64("lang").alias("code"), "joined", "chunk", "n")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            if batch.num_rows:
                hashes.trim()
                row, slots = Chunks(batch, hashes, word_bits.value).pairs()
                yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), batch["n"].take(pa.array(row))], ["slot", "n"])

    slots = coded.mapInArrow(pairs, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    pair_bits = context.broadcast(filter_bits(slots))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            if batch.num_rows:
                hashes.trim()
                for row, found in Chunks(batch, hashes, word_bits.value).phrases(pair_bits.value):
                    at = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [batch["lang"].take(at), pa.array(found, pa.binary()).cast(pa.string()), batch["n"].take(at)], ["lang", "phrase", "n"])

    counted = coded.mapInArrow(phrases, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    return counted.where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """Phrases of two to five words that occur together more often than their parts suggest.

    ``docs`` has ``text`` and ``lang``; null languages count as ``und``, null
    texts as empty. A-Z are lower-cased, and no phrase crosses one of ``.,;:!?``
    or a line end. A phrase counts from ``least`` occurrences on. For each way to
    cut it in two, the score is 1000 times the number of occurrences over those
    to be expected if the parts were independent, rounded down; the lowest counts, ties going
    to the shorter first part. Phrases that only occur within a longer one are
    dropped. Returns the ``best`` of each language: ``lang``, ``rank``,
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its parts),
    ``n`` (all words of the language) and ``score``. An empty table gives no rows.
    """
    chunks = stored(dictionary(docs), "phrase-chunks")
    own = F.split("chunk", " ")
    new = F.when(F.col("joined"), F.slice(own, OVERLAP + 1, CHUNK)).otherwise(own)
    words = stored(chunks.select("lang", "n", F.explode(new).alias("phrase")).groupBy("lang", "phrase").agg(F.sum("n").alias("f")), "phrase-words")
    common = words.where(F.col("f") >= least)
    longer = stored(frequent_phrases(chunks, common, least), "phrase-counts")
    counts = common.union(longer)

    whole = longer.withColumn("words", F.size(F.split("phrase", " ")))
    cut = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", F.col("f").alias("a"), "words", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    cuts = stored(cut.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]), "phrase-cuts")

    # A longer phrase with as many occurrences covers all in between, so looking one word further is enough.
    inside = cuts.where("words > 2 and k = words - 1 and l = a").select("lang", F.col("first").alias("phrase")).union(
        cuts.where("words > 2 and k = 1 and r = a").select("lang", F.col("rest").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    score = F.call_function("div", (wide["a"] * wide["n"]).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = weakest.join(inside.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
