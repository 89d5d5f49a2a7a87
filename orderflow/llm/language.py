"""Language of web pages from several kinds of evidence, combined by Bayes' rule."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored

SLOTS = 1 << 16
HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
#: Neighbouring trigrams say much the same; each counts for this part.
WEIGHT = 0.2
#: How many pages the more general level is worth.
PRIOR_PAGES = 5.0


def trigrams(text: str) -> np.ndarray:
    """A slot for each three neighbouring bytes of the text in lower case."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    return (data[:-2] * np.uint32(40503) ^ data[1:-1] * np.uint32(9973) ^ data[2:] * np.uint32(257)) % np.uint32(SLOTS)


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log probability of every slot in each language of a table with ``text`` and ``lang``.

    Counts all texts; rows without text or language are skipped. Only sums by
    language and slot leave the tasks, so what comes back has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                total.setdefault(lang, np.zeros(SLOTS, np.int64))
                total[lang] += np.bincount(trigrams(text.as_py()), minlength=SLOTS)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "slot", "n"])

    counted = documents.where("text is not null and lang is not null").select("lang", "text").mapInArrow(
        count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    table = np.full((SLOTS, len(langs)), 0.5)
    table[counted["slot"], counted["lang"].map({lang: i for i, lang in enumerate(langs)}).astype(int)] += counted["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def read_pages(pages: DataFrame, table: np.ndarray) -> DataFrame:
    """Add ``fit``, the weighted log likelihood of a page's visible text in each language; drop ``html``."""
    rest = [c for c in pages.columns if c not in ("html", "fit")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [(WEIGHT * table[trigrams(HIDDEN.sub(" ", html.as_py() or ""))].sum(axis=0, dtype=float)).tolist() for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(fits, pa.list_(pa.float64()))], [*rest, "fit"])

    return pages.select(*rest, "html").mapInArrow(run, pages.select(*rest, F.array(F.lit(0.0)).alias("fit")).schema)


def normal(logs: Column) -> Column:
    """Probabilities from logs, by a shift that keeps the largest from vanishing."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, y: a + y))


def _smoothed(own: Column, general: Column) -> Column:
    """Language shares of a group, as if ``PRIOR_PAGES`` more pages had the shares of the level above."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, general, lambda n, p: (F.greatest(n, F.lit(0.0)) + PRIOR_PAGES * p) / (F.greatest(total, F.lit(0.0)) + PRIOR_PAGES))


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The likeliest language of each page, and its probability.

    ``pages`` has ``page_id``, ``url`` and ``html``. The text's likelihood comes
    from ``documents`` with known languages. It is combined with the language
    that the markup declares, as far as that agrees with the texts of pages that
    declare the same, and with the share of languages on the page's host. A
    host's shares lean on those of its domain suffix, and these on all pages. A
    page doesn't count in its own host's shares. All shares are sums by group, so
    a host with a third of the pages is combined inside the tasks.

    Returns ``page_id``, ``host``, ``declared``, ``lang``, ``confidence``. A page
    without text, declaration and host gets the commonest language; without any
    documents to learn from, ``lang`` is null.
    """
    langs, table = train(documents)
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    declared = F.substring_index(F.regexp_replace(F.lower(F.regexp_extract(
        F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z_-]+)", 1)), "_", "-"), "-", 1)
    rows = pages.select("page_id", host.alias("host"), declared.alias("declared"), "html")
    if not langs:
        return rows.select("page_id", "host", "declared", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))
    read = stored(read_pages(rows, table).withColumn("share", normal(F.col("fit"))), "pages")

    def sums(key: str | None) -> DataFrame:
        total = F.array(*(F.sum(F.col("share")[i]) for i in range(len(langs)))).alias(f"by_{key or 'all'}")
        return read.groupBy(*([key] if key else [])).agg(total)

    even = F.array(*[F.lit(1 / len(langs))] * len(langs))
    every = F.broadcast(sums(None).select(F.coalesce(_smoothed(F.col("by_all"), even), even).alias("by_all")))
    known = read.join(sums("suffix"), "suffix").join(sums("host"), "host").join(sums("declared"), "declared").crossJoin(every)
    without = lambda name: F.zip_with(name, "share", lambda n, own: n - own)
    prior = _smoothed(without("by_host"), _smoothed(without("by_suffix"), F.col("by_all")))
    # How much likelier a language is among pages with this declaration than among all.
    told = F.zip_with(_smoothed(without("by_declared"), F.col("by_all")), "by_all", lambda p, q: p / q)
    logs = F.zip_with(F.zip_with("fit", prior, lambda f, p: f + F.log(p)), told, lambda f, t: f + F.log(t))
    found = known.withColumn("logs", logs).withColumn("p", normal(F.col("logs"))).withColumn("confidence", F.array_max("p"))
    lang = F.element_at(F.array(*map(F.lit, langs)), F.array_position("p", F.col("confidence")).cast("int"))
    return found.select("page_id", "host", "declared", lang.alias("lang"), "confidence")
