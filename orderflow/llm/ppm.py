"""Language-model scores by prediction by partial matching over bytes.

The model predicts each byte of a text from up to ``ORDER`` bytes before it, across
words, back to the start of the text. Where a context never saw the byte, an
escape leads to the next shorter one, without the symbols that the longer one has
already ruled out. Texts are handled in packs. Each pack sends the distinct
contexts and words it needs to the parts of the trie that own them, and every
part sends back their prices and counts in the same order.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored, words

ORDER = 6
#: The end of a text, as a word that no text contains.
END = b"\n"
#: Bytes that can follow: all but white space, a single space, and the end of the text.
ALPHABET = 252
PACK_BYTES = 16 << 20
#: Bytes whose events are sorted at once; so few fit into a core's cache.
SLICE = 1 << 18
PAIRS = 1 << 16


def squeeze(values: np.ndarray) -> bytes:
    """Numbers in little space: their bytes by rank."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packs(docs: DataFrame) -> DataFrame:
    """Documents in packs of about 16 MB: their words as numbers, the pack's word list, and how often each byte follows each."""
    schema = "doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, words binary, pairs binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack() -> pa.RecordBatch:
            tokens, listed = np.concatenate(parts), list(known)
            text, lengths = running(tokens, listed)
            learnt = np.repeat(~np.array(held, bool), lengths)
            before, pairs = np.concatenate([np.frombuffer(END, np.uint8), text[:-1]]), np.zeros(PAIRS, np.int64)
            for at in range(0, len(text), SLICE):
                own = learnt[at : at + SLICE]
                pairs += np.bincount(before[at : at + SLICE][own] * np.int64(256) + text[at : at + SLICE][own], minlength=PAIRS)
            row = [ids, held, sizes, squeeze(tokens), zstandard.compress(b" ".join(listed), 3), squeeze(pairs)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        names = ["doc_ids", "held_out", "sizes", "tokens", "words", "pairs"]
        types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        known, parts, ids, held, sizes, size = defaultdict(count().__next__), [], [], [], [], 0
        for batch in batches:
            for doc, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                own = [*words(text.as_py()), END]
                parts.append(np.fromiter(map(known.__getitem__, own), np.uint32, len(own)))
                ids.append(doc)
                held.append(out)
                sizes.append(len(own))
                size += len(text.as_py() or "")
                if size > PACK_BYTES:
                    yield pack()
                    known, parts, ids, held, sizes, size = defaultdict(count().__next__), [], [], [], [], 0
        if ids:
            yield pack()

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, schema)


def running(token: np.ndarray, known: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a pack one after another, each with its end, and their lengths."""
    text = np.frombuffer(b" ".join(map(known.__getitem__, token.tolist())), np.uint8)
    end = text == END[0]
    beside = np.zeros(len(text), bool)
    beside[1:] |= end[:-1]
    beside[:-1] |= end[1:]
    text = text[~(beside & (text == 32))]
    return text, np.diff(np.flatnonzero(text == END[0]), prepend=-1)


def events(text: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What a model of order ``ORDER`` has to predict, for each slice of the texts.

    An event is a context and the byte after it, as one number. Gives the distinct
    events in ascending order, the place of every byte's event among them, and
    each byte's text. Before a text stands the end of another.
    """
    doc = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
    place_of = lambda a: np.arange(a, min(a + SLICE, len(text))) + (doc[a : a + SLICE].astype(np.int64) + 1) * ORDER
    led = np.zeros(len(text) + ORDER * len(lengths), np.uint8)
    for a in range(0, len(text), SLICE):
        led[place_of(a)] = text[a : a + SLICE]
    led[np.cumsum(lengths) - lengths + np.arange(1, len(lengths) + 1) * ORDER - 1] = END[0]
    slices = []
    for a in range(0, len(text), SLICE):
        at = place_of(a)
        key = led[at].astype(np.uint64)
        for back in range(1, ORDER + 1):
            key |= led[at - back].astype(np.uint64) << np.uint64(8 * back)
        found, place = np.unique(key, return_inverse=True)
        slices.append((found, place.astype(np.uint32), doc[a : a + SLICE]))
    return slices


def event_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that owns each event: contexts with the same last two bytes share one."""
    return ((keys >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(2654435761) >> np.uint64(16)) % np.uint64(parts)


def word_parts(listed: list[bytes], parts: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, listed), np.uint32, len(listed)) % np.uint32(parts)


def dealt(owner: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts rows of one part together, and where each part begins in it."""
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(parts + 1))


def prices(keys: np.ndarray, seen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each distinct event of a shard.

    ``seen`` counts the events; ``pairs`` counts each byte after each byte in the
    whole corpus. A symbol seen n times among T has probability (n - 1/2) / T,
    and the escape has half a count for each distinct symbol. All symbols of a
    context also occur in the shorter one, so what an escape excludes there is
    the shorter context's count of the longer one's symbols: one sum for each
    context.
    """
    result, still = np.zeros(len(keys)), np.ones(len(keys), bool)
    used_mass = used_kinds = np.zeros(len(keys))
    longer = None
    for order in range(ORDER, -1, -1):
        entries = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        if order > 1:
            known, entry = np.unique(entries, return_inverse=True)
            n = np.bincount(entry, seen, len(known))
        else:
            entry = entries.astype(np.int64)
            n = pairs if order else pairs.reshape(256, 256).sum(axis=0)
            known = np.arange(len(n), dtype=np.uint64)
        contexts, context = np.unique(known >> np.uint64(8), return_inverse=True)
        mass = np.bincount(context, n, len(contexts))
        kinds = np.bincount(context, n > 0, len(contexts))
        if longer is not None:
            at = np.searchsorted(known, longer[0] & np.uint64((1 << 8 * (order + 1)) - 1))
            excluded = np.bincount(longer[1], longer[2] * n[at])
            used_mass = excluded[longer[1][longer[3]]]
        own = context[entry]
        total, left = mass[own] - used_mass, kinds[own] - used_kinds
        hit = still & (n[entry] > 0)
        miss = still & (n[entry] == 0) & (left > 0)
        result[hit] += np.log10((n[entry[hit]] - 0.5) / total[hit])
        result[miss] += np.log10(left[miss] / 2 / total[miss])
        still &= ~hit
        used_kinds, longer = kinds[own], (known, context, n > 0, entry)
    result[still] -= np.log10(np.maximum(ALPHABET - used_kinds[still], 1))
    return result


def distinct(parts: list[np.ndarray]) -> np.ndarray:
    """The distinct numbers of all parts in ascending order; for so many, sorting is faster than ``np.unique``."""
    values = np.sort(np.concatenate(parts))
    return values[np.diff(values, prepend=~values[:1]) != 0]


def merged(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct events of all parts and their counts, holding few parts at a time. No part has an event twice."""
    keys, seen, size = [np.zeros(0, np.uint64)], [np.zeros(0)], 0

    def fold() -> None:
        found = distinct(keys)
        total = np.zeros(len(found))
        for own, n in zip(keys, seen):
            total[np.searchsorted(found, own)] += n
        keys[:], seen[:] = [found], [total]

    for own, n in parts:
        keys.append(own)
        seen.append(n)
        size += len(own)
        if size > max(1 << 20, len(keys[0])):
            fold()
            size = 0
    fold()
    return keys[0], seen[0]


def opened(row: dict) -> tuple[np.ndarray, list[bytes]]:
    """The words of a pack's texts as numbers, and its word list."""
    return expand(row["tokens"], np.uint32), zstandard.decompress(row["words"]).split(b" ")


def pair_counts(numbered: DataFrame) -> np.ndarray:
    """How often each byte follows each in all texts to learn from; a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PAIRS, np.int64)
        for batch in batches:
            for pairs in batch["pairs"]:
                total += expand(pairs.as_py(), np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    found = numbered.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(PAIRS)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs


def answers(numbered: DataFrame, parts: int) -> DataFrame:
    """What each part of the trie says to each pack.

    ``counts`` are those of the pack's words that the part owns, over all texts
    to learn from, and ``logs`` the log10 of the probability of its events, both
    in the order of :func:`dealt`. ``learnt`` and ``kinds`` count a part's words and
    distinct words, on one of its rows.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                token, listed = opened(row)
                learnt = ~np.array(row["held_out"], bool)
                n = np.bincount(token[np.repeat(learnt, row["sizes"])], minlength=len(listed))
                order, begin = dealt(word_parts(listed, parts), parts)
                keys, seen = merged((found, np.bincount(place, learnt[doc], len(found))) for found, place, doc in events(*running(token, listed)))
                by_part, start = dealt(event_parts(keys, parts), parts)
                keys, seen = keys[by_part], seen[by_part].astype(np.int64)
                for part in range(parts):
                    some, at = order[begin[part] : begin[part + 1]], slice(start[part], start[part + 1])
                    if len(some) or at.start < at.stop:
                        yield pa.RecordBatch.from_pylist([{
                            "pack": row["pack"], "part": part, "words": zstandard.compress(b" ".join([listed[i] for i in some]), 1), "word_counts": squeeze(n[some]),
                            "events": squeeze(np.diff(keys[at], prepend=np.uint64(0))), "event_counts": squeeze(seen[at])}])

    asked = numbered.select("pack", "held_out", "sizes", "tokens", "words").mapInArrow(
        ask, "pack long, part long, words binary, word_counts binary, events binary, event_counts binary")
    pairs = pair_counts(numbered)
    keys_of = lambda data: np.cumsum(expand(data.as_py(), np.uint64), dtype=np.uint64)

    def answer(group: pa.Table) -> pa.Table:
        known, places = defaultdict(count().__next__), []
        for data, n in zip(group["words"], group["word_counts"]):
            size = len(expand(n.as_py(), np.int64))
            own = zstandard.decompress(data.as_py()).split(b" ") if size else []
            places.append(np.fromiter(map(known.__getitem__, own), np.int64, size))
        total = np.zeros(len(known), np.int64)
        for place, n in zip(places, group["word_counts"]):
            total[place] += expand(n.as_py(), np.int64)
        keys, seen = merged((keys_of(k), expand(n.as_py(), np.int64)) for k, n in zip(group["events"], group["event_counts"]))
        logs = prices(keys, seen, pairs).astype(np.float32)
        once = lambda value: pa.array([int(value)] + [0] * (group.num_rows - 1), pa.int64())
        return pa.table({
            "in_pack": group["pack"], "part": group["part"], "counts": pa.array([squeeze(total[place]) for place in places], pa.binary()),
            "logs": pa.array([zstandard.compress(logs[np.searchsorted(keys, keys_of(k))].tobytes(), 1) for k in group["events"]], pa.binary()),
            "learnt": once(total.sum()), "kinds": once(np.count_nonzero(total))})

    return asked.groupBy("part").applyInArrow(answer, "in_pack long, part long, counts binary, logs binary, learnt long, kinds long")


def score(docs: DataFrame) -> DataFrame:
    """Score every text with a model of all texts that aren't held out.

    ``docs`` has ``doc_id``, ``held_out`` and ``text``. Returns ``doc_id``,
    ``held_out``; ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training) and ``train_tokens``; ``base_score``, from word counts with one
    added to each; and ``score``, the model's log10 probability of the text in
    lower case, with its white space as single spaces. Null and empty texts are
    just an end. Without training texts, every byte is equally likely.
    """
    numbered = stored(packs(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))).withColumn(
        "pack", F.monotonically_increasing_id()), "ppm-packs")
    # A part of the trie for every two packs keeps parts alike in size however many texts there are.
    parts = max(64, numbered.count() // 2)
    answered = stored(answers(numbered, parts), "ppm-answers")
    learnt, kinds = answered.agg(F.coalesce(F.sum("learnt"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    def run(group: pa.Table, found: pa.Table) -> pa.Table:
        row, found = group.to_pylist()[0], found.sort_by("part")
        token, listed = opened(row)
        slices = events(*running(token, listed))
        keys = distinct([own for own, _, _ in slices])
        n, logs = np.zeros(len(listed), np.int64), np.zeros(len(keys), np.float32)
        n[dealt(word_parts(listed, parts), parts)[0]] = np.concatenate([expand(c.as_py(), np.int64) for c in found["counts"]])
        logs[dealt(event_parts(keys, parts), parts)[0]] = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), np.float32) for x in found["logs"]])
        starts = np.cumsum(row["sizes"]) - row["sizes"]
        total = np.zeros(len(starts))
        for own, place, doc in slices:
            total += np.bincount(doc, logs[np.searchsorted(keys, own)][place], len(starts))
        add = lambda values: np.add.reduceat(values[token], starts)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": pa.array(row["sizes"], pa.int64()),
            "n_known": add((n > 0).astype(np.int64)), "train_tokens": np.full(len(starts), learnt, np.int64),
            "base_score": add(np.log10((n + 1) / (learnt + kinds + 1))), "score": total})

    return numbered.drop("pairs").groupBy("pack").cogroup(answered.select("in_pack", "part", "counts", "logs").groupBy("in_pack")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
