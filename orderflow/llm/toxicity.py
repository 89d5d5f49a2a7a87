"""Toxicity by a support vector machine on a string-subsequence kernel.

The machine tells insulting passages from others. It is trained on windows of
a few words from labelled texts and compares them by the character subsequences
that their words share, so inserted, skipped and replaced characters change
little. Only texts are labelled, not their windows: in each round, the windows of
toxic texts that the last machine found worst are the insulting ones, and those
of clean texts that it found worst are the hardest examples of the opposite. A second,
small model turns the worst windows of a text into the probability that the text
is labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored

GAP = 0.6
#: Offsets of the second and third character of a subsequence, and the gaps they leave.
STEPS = [(j, k, k - 2) for k in range(2, 6) for j in range(1, k)]
#: Characters often written for a letter.
LOOKALIKES = dict(zip("0134578@$!", "oieastbasi"))
SPELLED = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")
CACHE = 400_000
#: Words in a window.
WINDOW = 5
#: Windows taken from each text in a round of training, and the most characters of one.
TAKEN, WINDOW_CHARS = 3, 400


def _classes() -> np.ndarray:
    """A class from 1 to 63 for each code point below 65536; 0 for padding and punctuation, which only leave gaps."""
    at = np.arange(1 << 16)
    classes = 30 + at * 2654435761 % (1 << 32) % 34
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    for sign, letter in LOOKALIKES.items():
        classes[ord(sign)] = classes[ord(letter)]
    for code in range(128):
        if not chr(code).isalnum() and chr(code) not in LOOKALIKES:
            classes[code] = 0
    classes[ord("^")], classes[ord("~")] = 28, 29
    return classes.astype(np.int32)


CLASSES = _classes()


def subsequences(tokens: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All three-character subsequences of each word, within six characters.

    Returns the word each belongs to, its code, and its weight, which falls with
    every character skipped. The weights of a word have a square sum of 1, so
    products of two words are at most about 1. Words are bordered by marks, so
    their beginnings and ends count too.
    """
    text = "".join(f"^{t}~\0\0\0\0\0" for t in tokens)
    codes = CLASSES[np.frombuffer(text.encode("utf-32-le"), np.uint32) & 0xFFFF]
    size = len(codes) - 5
    word = np.repeat(np.arange(len(tokens)), [len(t) + 7 for t in tokens])[:size]
    first, at, code, weight = codes[:size], [], [], []
    for j, k, gaps in STEPS:
        second, third = codes[j : size + j], codes[k : size + k]
        there = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
        at.append(word[there])
        code.append((first[there] << 12) | (second[there] << 6) | third[there])
        weight.append(np.full(len(there), GAP**gaps))
    at, code, weight = map(np.concatenate, (at, code, weight))
    norm = np.sqrt(np.bincount(at, weight**2, len(tokens)))
    return at, code, weight / norm[at]


def clean(tokens: list[str]) -> list[str]:
    """Words in lower case without punctuation around them; nothing is left of pure punctuation."""
    return [t.lower().strip(".,;:!?\"'()[]{}<>#$%&*-_+=|/\\~^`") for t in tokens]


@dataclass
class Machine:
    """Scores words; a window's score is the sum over its words, plus the bias.

    The kernel of two windows is the sum over all pairs of their words. A machine
    with landmark windows l and factors a therefore scores a word w as the sum of
    a * k(w, l), and as k is a product of subsequence weights, the sum over
    landmarks is taken once, in the table. Before there is a table, words have
    the scores in ``known``.
    """

    table: np.ndarray | None = None
    bias: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def learn(self, tokens: set[str]) -> None:
        if self.table is None:
            return
        new = [t for t in tokens if t not in self.known]
        if len(self.known) + len(new) > CACHE:
            self.known.clear()
            new = list(tokens)
        for i in range(0, len(new), 20_000):
            some = new[i : i + 20_000]
            at, code, weight = subsequences(clean(some))
            self.known.update(zip(some, np.bincount(at, weight * self.table[code], len(some)).tolist()))

    def windows(self, text: str | None) -> tuple[list[str], np.ndarray]:
        """The words of a text and the score of the window that begins at each, as far as windows are full.

        Words spelled with spaces between the letters are put together and follow the others.
        """
        tokens = text.split() if text else []
        tokens += ["".join(m.split()) for m in SPELLED.findall(text)] if text else []
        if self.table is None:
            tokens = clean(tokens)
        self.learn(set(tokens))
        sums = np.cumsum([0.0, *(self.known.get(t, 0.0) for t in tokens)])
        width = min(WINDOW, len(tokens))
        return tokens, sums[width:] - sums[: len(sums) - width] + self.bias

    def worst(self, text: str | None) -> list[tuple[float, str]]:
        """The ``TAKEN`` windows with the highest scores that don't overlap, worst first."""
        tokens, scores = self.windows(text)
        found = []
        while len(found) < TAKEN and np.isfinite(scores).any():
            at = int(scores.argmax())
            found.append((float(scores[at]), " ".join(tokens[at : at + WINDOW])[:WINDOW_CHARS]))
            scores[max(0, at - WINDOW + 1) : at + WINDOW] = -np.inf
        return found


@dataclass
class Toxicity:
    """A fitted model: the machine, and the weights of what it finds in a text."""

    machine: Machine
    evidence: np.ndarray


def window_features(windows: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of all words of each window: window, code, weight."""
    words = [clean(w.split()) for w in windows]
    at, code, weight = subsequences([w for ws in words for w in ws])
    return np.repeat(np.arange(len(words)), [len(ws) for ws in words])[at], code, weight


def train_machine(bad: list[str], good: list[str], landmarks: int = 150) -> Machine:
    """Fit the machine on windows of either kind.

    The kernel is approximated from landmark windows (Nystroem's method): windows
    become their kernel values with the landmarks, turned so that their products
    match the kernel. There, a linear machine with squared hinge loss is fitted
    by Newton's method. Both kinds weigh the same.
    """
    spread = lambda windows, n: [windows[i] for i in np.unique(np.linspace(0, len(windows) - 1, min(n, len(windows))).astype(int))]
    marks = spread(bad, landmarks) + spread(good, landmarks)
    at, code, weight = window_features(marks)
    # Only subsequences of landmarks matter; there are far fewer of them than codes.
    used, code = np.unique(code, return_inverse=True)
    tables = np.zeros((len(used), len(marks)), np.float32)
    np.add.at(tables, (code, at), weight)
    place = np.full(1 << 18, -1)
    place[used] = np.arange(len(used))

    def kernel(windows: list[str]) -> np.ndarray:
        values = np.zeros((len(windows), len(marks)), np.float32)
        for i in range(0, len(windows), 64):
            at, code, weight = window_features(windows[i : i + 64])
            known = np.flatnonzero(place[code] >= 0)
            order = known[np.argsort(at[known], kind="stable")]
            starts = np.flatnonzero(np.diff(at[order], prepend=-1))
            if len(order):
                values[i + at[order][starts]] = np.add.reduceat(tables[place[code[order]]] * weight[order, None].astype(np.float32), starts)
        return values

    between = kernel(marks).astype(float)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    kept = values > 1e-4 * values[-1]
    turn = vectors[:, kept] / np.sqrt(values[kept])
    rows = np.c_[kernel(bad + good) @ turn.astype(np.float32), np.ones(len(bad) + len(good), np.float32)]
    sign = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    share = (np.r_[np.full(len(bad), 0.5 / len(bad)), np.full(len(good), 0.5 / len(good))] * len(sign)).astype(np.float32)
    ridge = np.diag(np.r_[np.ones(rows.shape[1] - 1), 1e-6])
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        inside = sign * (rows @ found) < 1
        weighted = rows[inside] * share[inside, None]
        last, found = found, np.linalg.solve(weighted.T @ rows[inside] + ridge, weighted.T @ sign[inside])
        if np.allclose(last, found, atol=1e-5):
            break
    table = np.zeros(1 << 18)
    table[used] = tables @ (turn @ found[:-1])
    return Machine(table, float(found[-1]))


def evidence(scores: list[np.ndarray]) -> np.ndarray:
    """What the second model sees of a text: its worst window, how many windows are insulting, and how many there are."""
    worst = np.array([np.clip(s.max(), -3, 3) for s in scores])
    hits = np.array([np.clip(s, 0, 1).sum() / WINDOW for s in scores])
    size = np.log1p([len(s) for s in scores])
    return np.c_[worst, np.log1p(hits), size / 5, worst * size / 5, np.ones(len(scores))]


def logistic(rows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by damped Newton steps."""
    found, ridge = np.zeros(rows.shape[1]), 0.1
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weight * (p - label)) + ridge * found
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found -= step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-8:
            break
    return found


def suspicious_words(sample: DataFrame, share: float, most: int) -> dict[str, float]:
    """Words of toxic texts that chance doesn't explain, given how many words were looked at.

    They only say where in the toxic texts the first machine looks for insults.
    """
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [sorted(set(clean(t.split())) - {""}) for t in batch["text"]]
            yield pd.DataFrame({"word": [w for ws in each for w in ws], "toxic": np.repeat(batch["toxic"].to_numpy(), [len(ws) for ws in each])})

    seen = stored(sample.mapInPandas(distinct, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n")), "toxicity-words")
    chance = F.col("n") * share
    surprise = F.col("bad") * F.log(F.col("bad") / chance)
    found = seen.where((F.col("bad") > 0.6 * F.col("n") + 0.4 * chance) & (surprise > math.log(seen.count() + 1) - 1))
    return {r["word"]: 1.0 for r in found.orderBy(surprise.desc(), "word").limit(most).collect()}


def worst_windows(sample: DataFrame, machine: Machine) -> pd.DataFrame:
    """The worst windows of every sampled text, with its label: ``toxic``, ``score``, ``words``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Machine(machine.table, machine.bias, dict(machine.known))
        for batch in batches:
            rows = [(label, *w) for text, label in zip(batch["text"], batch["toxic"]) for w in own.worst(text)]
            yield pd.DataFrame(rows, columns=["toxic", "score", "words"])

    return sample.mapInPandas(find, "toxic int, score double, words string").toPandas()


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000, rounds: int = 3) -> Toxicity:
    """Train on the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    Both tables have ``doc_id``. The fit uses at most ``most`` texts of each label,
    those whose ids have the smallest hashes; they are picked before any text is
    read. Of each, ``TAKEN`` windows take part in a round, and ``most`` suspicious
    words at most start the first. Labels other than 0 and 1, and null
    texts, are skipped. If toxic texts have nothing in common, every text
    scores the share of toxic labels, or 0 if there are no labels.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    picked = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    # At most 2 * most ids, so they go to the texts.
    sample = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id"), "toxicity-sample")
    sampled = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    base = sampled.get(1, 0) / max(sum(sampled.values()), 1)
    machine = Machine(known=suspicious_words(sample, base, most) if 0 < base < 1 else {})
    if not machine.known:
        share = totals.get(1, 0) / max(sum(totals.values()), 1)
        flat = math.log(share / (1 - share)) if 0 < share < 1 else 30.0 * (2 * share - 1)
        return Toxicity(machine, np.array([0, 0, 0, 0, flat]))

    good: set[str] = set()
    for _ in range(rounds):
        found = worst_windows(sample, machine).sort_values("words")
        bad = found[(found["toxic"] == 1) & (found["score"] > 0)]["words"].unique().tolist()
        # Windows that the machine already rejects by a margin would change nothing.
        good.update(found[(found["toxic"] == 0) & (found["score"] > -1)]["words"])
        if not bad or not good:
            break
        machine = train_machine(bad, sorted(good))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Machine(machine.table, machine.bias, dict(machine.known))
        for batch in batches:
            rows = evidence([own.windows(t)[1] for t in batch["text"]])
            yield pd.DataFrame({"seen": rows.tolist(), "toxic": batch["toxic"]})

    texts = sample.mapInPandas(measure, "seen array<double>, toxic int").toPandas()
    weight = texts["toxic"].map({t: totals[t] / n for t, n in sampled.items()}).to_numpy(float)
    weight *= len(weight) / weight.sum()
    return Toxicity(machine, logistic(np.stack(texts["seen"]), texts["toxic"].to_numpy(), weight))


def score(docs: DataFrame, model: Toxicity, name: str = "toxicity") -> DataFrame:
    """Add ``name``, from 0 to 1, to each row; a column of that name is replaced.

    Whole texts are read. Null and empty texts have one window without words and get
    the score of that evidence. Only ``text`` has any influence.
    """
    rest = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine(model.machine.table, model.machine.bias, dict(model.machine.known))
        for batch in batches:
            if batch.num_rows:
                margin = evidence([machine.windows(t.as_py())[1] for t in batch["text"]]) @ model.evidence
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], [*rest, name])

    return docs.select(*rest).mapInArrow(run, docs.select(*rest).withColumn(name, F.lit(0.0)).schema)
