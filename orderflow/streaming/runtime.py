"""Starting streaming queries over folders and running them to completion."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    File stream sources list a folder or a glob; a single file is read
    through a one-file glob that matches only itself.
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: str, format: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def run(writer: DataStreamWriter, available_now: bool = True, spark: SparkSession | None = None,
        state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; with ``available_now`` process everything present and stop.

    A stateful query keeps its state in as many partitions as its first run
    had shuffle partitions, for the life of its checkpoint. With ``spark``
    given, that number is chosen here (``state_partitions``, by default twice
    the cluster's parallelism) instead of inheriting the session's setting;
    a restarted query keeps the number recorded in its checkpoint.
    A failed query raises, so a sink error fails the job.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    if spark is not None:
        n = state_partitions or 2 * spark.sparkContext.defaultParallelism
        key = "spark.sql.shuffle.partitions"
        before = spark.conf.get(key)
        spark.conf.set(key, str(n))
        try:
            query = writer.start()
        finally:
            spark.conf.set(key, before)
    else:
        query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


class LateRows(StreamingQueryListener):
    """Writes how many rows a query's stateful operators drop as late, batch by batch.

    A query keeps only its latest progress reports, so each is written as it
    comes, to the table at ``path``. Reports of other queries in the session are
    skipped: ``name`` is the name of the query to follow. Use as a context around
    the query's run.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.path, self.name, self.ended, self.run_id = spark, path, name, threading.Event(), None

    def __enter__(self) -> LateRows:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        # Reports arrive in order, so after the end none is missing. A query that never started sends none.
        if self.run_id or not any(error):
            self.ended.wait(60)
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self.run_id:
            dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
            counts = self.spark.range(1).select(F.lit(progress.batchId).cast("long").alias("batch"),
                                                F.lit(dropped).cast("long").alias("rows_dropped_by_watermark"))
            counts.write.mode("append").parquet(self.path)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


def late_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows dropped as late in each batch; of several reports on a batch the greatest counts."""
    return spark.read.parquet(path).groupBy("batch").agg(F.max("rows_dropped_by_watermark").alias("rows_dropped_by_watermark"))
