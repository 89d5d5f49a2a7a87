"""Requests of the order service, followed from micro-batch to micro-batch of its log.

The lines of a request arrive in any order, over several micro-batches and
sometimes twice. Requests that aren't complete are carried to the next
micro-batch. A request is closed once all its stages are there, or when it has
been open for longer than ``patience`` of log time. Each micro-batch writes only
the requests it closes and those it carries on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import tracing as T
from orderflow.sinks.tables import complete_loads, load_batch, loaded, merge_small

#: Fields of which a request keeps the least value; of all others it keeps the greatest.
LEAST = ("since", "waiting_since", "created_at", "failure")
ID = "correlation_id"


def request_parts(parsed: DataFrame) -> DataFrame:
    """What some log lines say about each request; parts of one request merge field by field."""
    stage = F.col("stage")
    at = F.struct("log_file", "line_no", "error")
    return T.partial_traces(
        parsed, F.max(stage == "received").alias("_received"), F.max(stage == "preparing").alias("_preparing"),
        F.min("log_time").alias("since"), F.min(F.when(stage == "created", F.col("log_time"))).alias("created_at"),
        F.min(F.when(stage == "send_failed", at)).alias("failure"))


def merged(name: str, values: Column) -> Column:
    return (F.min if name in LEAST else F.max)(values)


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per request from any parts of it."""
    fields = [c for c in parts.columns if c not in (ID, "open", "batch_id", "clock")]
    return parts.groupBy(ID).agg(*[merged(c, F.col(c)).alias(c) for c in fields])


class RequestLog:
    """The requests table under ``path`` and the alerts raised for it."""

    def __init__(self, spark: SparkSession, path: str, patience: dt.timedelta = dt.timedelta(seconds=120), merge_every: int = 10):
        self.spark, self.path, self.patience, self.merge_every = spark, path, patience, merge_every

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the parsed lines of a micro-batch; a ``foreachBatch`` function.

        Lines of closed requests are looked up in the table, by the log time of the
        lines. If they say nothing new, as lines shipped twice do, they leave no
        trace; otherwise the request is opened again with all that is known. A
        replayed micro-batch starts from the same state and takes the place of
        its first load.
        """
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("log_time"), F.max("log_time")).first()
            carried, clock = self._state(batch_id - 1)
            clock = max((t for t in (clock, last) if t), default=None)
            now = F.lit(clock).cast("timestamp")
            parts = request_parts(batch).withColumn("waiting_since", now)
            pieces = parts.withColumn("old", F.lit(False))
            if carried is not None:
                pieces = pieces.unionByName(carried.withColumn("old", F.lit(False)))
            closed = self._closed(batch_id)
            if closed is not None:
                near = F.col("since").isNull()
                if first:
                    near |= F.col("since").between(F.lit(first - self.patience), F.lit(last))
                known = closed.where(near).select(*parts.columns).join(parts.select(ID), ID, "left_semi")
                pieces = pieces.unionByName(known.withColumn("old", F.lit(True)))

            fields = [c for c in parts.columns if c != ID]
            both = pieces.groupBy(ID).agg(
                *[merged(c, F.col(c)).alias(c) for c in fields],
                *[merged(c, F.when(F.col("old"), F.col(c))).alias(f"old_{c}") for c in fields])
            same = F.lit(True)
            for c in fields:
                if c != "waiting_since":
                    same &= F.col(c).eqNullSafe(F.col(f"old_{c}"))
            answered = F.col("_create_failed") | F.col("_preparing") & F.col("_created") & (F.col("_sent") | F.col("_send_failed"))
            due = F.coalesce(F.coalesce("created_at", "since", "waiting_since") + F.lit(self.patience) <= now, F.lit(False))
            rows = both.where(~same).select(
                ID, *fields, (~(F.col("_received") & answered) & ~due).alias("open"), now.alias("clock"),
                F.lit(batch_id).cast("long").alias("batch_id"))
            load_batch(rows, f"{self.path}/requests", str(batch_id))
            # A replay of this micro-batch needs the open requests of the one before; of older ones, only closed requests matter.
            merge_small(self.spark, f"{self.path}/requests", lambda old: old.where("not open").hint("rebalance"), self.merge_every,
                        spare=(str(batch_id), str(batch_id - 1)))
        finally:
            batch.unpersist()

    def add_and_alert(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch and raise the alerts that have become due."""
        self.add(batch, batch_id)
        rows = self._load(batch_id)
        self._raise(rows.where(F.col("_send_failed") | ~F.col("open")), str(batch_id))

    def alert_rest(self) -> None:
        """Raise the alerts of all orders that are still waiting, as no more lines will come."""
        last = self._last()
        if last is not None:
            self._raise(self._load(last).where("open"), f"end-{last}")

    def _raise(self, rows: DataFrame, batch: str) -> None:
        """Alert for accepted orders without a confirmation, each once."""
        new = rows.where(F.col("_created") & ~F.col("_sent")).select(ID)
        earlier = [folder for name, folder in complete_loads(self.spark, f"{self.path}/alerts").items() if name != batch]
        if earlier:
            new = new.join(self.spark.read.parquet(*earlier), ID, "left_anti")
        load_batch(new, f"{self.path}/alerts", batch)
        merge_small(self.spark, f"{self.path}/alerts", lambda old: old.hint("rebalance"), self.merge_every, spare=(batch,))

    def requests(self) -> DataFrame:
        """All requests seen so far, closed or open, one row each."""
        rows = loaded(self.spark, f"{self.path}/requests")
        return merge_parts(rows.where(~F.col("open") | (F.col("batch_id") == self._last())))

    def undelivered(self) -> DataFrame:
        """The alerts that stand: accepted orders whose event was not confirmed as sent."""
        alerts = loaded(self.spark, f"{self.path}/alerts").select(ID).distinct()
        rows = self.requests().join(alerts, ID, "left_semi").where(F.col("_created") & ~F.col("_sent"))
        return rows.select(ID, "order_id", "customer_id", F.when(F.col("_send_failed"), "send_failed").otherwise("timeout").alias("reason"),
                           F.col("failure.error").alias("error"), "created_at")

    def _load(self, batch_id: int) -> DataFrame | None:
        folder = complete_loads(self.spark, f"{self.path}/requests").get(str(batch_id))
        return self.spark.read.parquet(folder) if folder else None

    def _last(self) -> int | None:
        return max((int(name) for name in complete_loads(self.spark, f"{self.path}/requests") if name.isdigit()), default=None)

    def _state(self, batch_id: int) -> tuple[DataFrame | None, dt.datetime | None]:
        """Open requests after a micro-batch, and the latest log time until then.

        A micro-batch without any request has no rows to hold the time, but then none is open either.
        """
        rows = self._load(batch_id)
        if rows is None:
            return None, None
        return rows.where("open").drop("open", "clock", "batch_id"), rows.agg(F.max("clock")).first()[0]

    def _closed(self, before: int) -> DataFrame | None:
        folders = [f for name, f in complete_loads(self.spark, f"{self.path}/requests").items() if not name.isdigit() or int(name) < before]
        return self.spark.read.parquet(*folders).where("not open") if folders else None
