"""Helpers shared by the corpus operators: words, row keys and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderflow.session import work_dir

ROW_ID, ROW_HASH = "__row_id", "__row_hash"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z lower-cased, split at ASCII white space.

    ``bytes.lower`` changes only A-Z and ``bytes.split`` cuts only at space and
    the control characters 9 to 13. A null text has no words.
    """
    return text.encode().lower().split() if text else []


def shingle_hashes(tokens: list[bytes], size: int, seed: int = 42) -> Iterator[int]:
    """XXH64 of each run of ``size`` words, joined by spaces."""
    return map(xxh64_intdigest, map(b" ".join, zip(*(tokens[i:] for i in range(size)))), repeat(seed))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a read of the table, not a
    new run of everything before it, and several consumers share one result.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """Add a key that only rows equal in id, text, language and source share.

    Ids may be null or repeated, so an id alone can't lead a decision back to
    its row. Rows with an equal key are copies of one row.
    """
    parts = [F.col(c) for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    return docs.withColumns({ROW_ID: F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
                             ROW_HASH: F.xxhash64(*parts)})


def text_bytes(text: Column) -> Column:
    """Length of the text in UTF-8 bytes, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
