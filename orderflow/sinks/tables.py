"""Repeatable table writes.

A table is a folder of loads. Each load is written to a folder of its own,
which counts from the moment its ``_orderflow_table`` marker is there, so
readers always find the last complete state, also while a new one is written
or after a run was killed. A full rebuild is a load that takes the place of
the one before it (:func:`replace_table`, read through :func:`current`). An
incremental load adds a batch and leaves all other rows unwritten
(:func:`load_batch`, read with :func:`loaded`); :func:`merge_small` joins many
small batches into few.

Nothing is deleted here: queries may still be reading an older load. Whoever
owns the folder can drop what :func:`superseded` lists. A non-empty folder
without the marker is never written to, so data of others stays untouched.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_orderflow_table"
#: Inside a load that joins others: one empty file for each of them, named like its folder.
REPLACES = "_replaces"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def guard_target(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent, empty, or a table folder written by this library."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return
    if fs.getFileStatus(p).isDirectory() and len(fs.listStatus(p)) == 0:
        return
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)):
        raise RuntimeError(f"{path} holds data this library did not write; not replacing it")


def mark_table(spark: SparkSession, path: str, name: str = MARKER) -> None:
    fs, p, jvm = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(p, name)
    if not fs.exists(marker):
        fs.create(marker, True).close()


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the whole content of the table at ``path`` and return the folder that holds it."""
    return load_batch(df, path.rstrip("/"), "whole", partition_by)


def current(spark: SparkSession, path: str) -> str:
    """The folder to read a replaced table from; ``path`` itself if a plain writer, such as a streaming sink, fills it."""
    return complete_loads(spark, path).get("whole", path)


def keep_best(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the least ``order``, by grouped ``min_by``."""
    cols = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def load_batch(df: DataFrame, path: str, batch: str, partition_by: list[str] | None = None, replaces: list[str] | None = None) -> str:
    """Add ``df`` to the table at ``path`` as the rows of ``batch``, in place of an earlier load of it.

    The rows go to a new folder, which is returned and counts from the moment its
    marker is there. Earlier loads of the batch, and the folders named in
    ``replaces``, stay on disk and are no longer read.
    """
    spark = df.sparkSession
    guard_target(spark, path)
    mark_table(spark, path)
    folder = f"{path}/{batch}.{uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=partition_by)
    for name in replaces or []:
        mark_table(spark, folder, f"{REPLACES}/{name}")
    mark_table(spark, folder)
    return folder


def _loads(spark: SparkSession, path: str) -> list[str]:
    """The folders of all complete loads, oldest first."""
    fs, pattern, _ = _fs(spark, f"{path}/*.*/{MARKER}")
    return [mark.getPath().getParent().toString() for mark in sorted(fs.globStatus(pattern) or [], key=lambda m: m.getModificationTime())]


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The tables directly under ``path``, by name."""
    fs, pattern, _ = _fs(spark, f"{path}/*/{MARKER}")
    return sorted(mark.getPath().getParent().toString() for mark in fs.globStatus(pattern) or [])


def _name(folder: str) -> str:
    return folder.rpartition("/")[2]


def complete_loads(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder with the last complete load of every batch, without those that were joined into another load."""
    newest = {_name(folder).rpartition(".")[0]: folder for folder in _loads(spark, path)}
    joined = set()
    if any(batch.startswith("merged-") for batch in newest):
        fs, pattern, _ = _fs(spark, f"{path}/merged-*.*/{REPLACES}/*")
        complete = set(newest.values())
        joined = {file.getPath().getName() for file in fs.globStatus(pattern) or []
                  if file.getPath().getParent().getParent().toString() in complete}
    return {batch: folder for batch, folder in newest.items() if _name(folder) not in joined}


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete loads that new readers no longer open; their owner may drop them once running queries have ended.

    Drop all that are listed, or the newest last: a joined load hides those it was made of.
    """
    read = set(complete_loads(spark, path).values())
    return [folder for folder in _loads(spark, path) if folder not in read]


def loaded(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the last complete load of every batch; None before the first one."""
    folders = complete_loads(spark, path).values()
    return spark.read.parquet(*folders) if folders else None


def compact(spark: SparkSession, path: str, to: str, keys: list[str], order: list[Column]) -> None:
    """Write the merged rows of a table with many small batches as the first batch of a new table."""
    load_batch(keep_best(loaded(spark, path), keys, order), to, "compacted")


def merge_small(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], every: int = 10, spare: tuple[str, ...] = ()) -> None:
    """Join the batches of a growing table, ``every`` at a time, so that readers open few folders.

    Joined loads are joined again once there are ``every`` of their size, so a
    row is rewritten as often as the number of batches has digits, not with
    every merge. ``merge`` turns the rows of several loads into those to keep.
    Batches in ``spare`` are left out: those that may be loaded again.
    """
    levels = defaultdict(list)
    for batch, folder in complete_loads(spark, path).items():
        if batch not in spare:
            levels[int(batch.split("-")[1]) if batch.startswith("merged-") else 0].append(folder)
    level = 0
    while len(levels[level]) >= every:
        rows = merge(spark.read.parquet(*levels[level]))
        level += 1
        levels[level].append(load_batch(rows, path, f"merged-{level}-{uuid.uuid4().hex}", replaces=[_name(f) for f in levels[level - 1]]))
