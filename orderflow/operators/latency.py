"""Send latency over long periods: stored daily summaries, and when a node's latency shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.sinks.tables import load_batch, loaded

#: A day's latencies are kept as so many steps of equal weight; ranks are off by less than one step, also over many days.
STEPS = 400


def daily_summaries(traces: DataFrame) -> DataFrame:
    """One row for each UTC day of the first log line: number, extremes and steps of ``send_ms``.

    A step is a latency and the number of samples from the step before up to it,
    so the summary is a coarse histogram whose cumulated counts are exact. It doesn't depend on the order of
    rows, unlike randomised sketches. Traces without a log time form a row with
    ``day`` null. Needs ``first_time`` and ``send_ms``; traces without a send don't count.
    """
    counts = traces.filter(F.col("send_ms").isNotNull()).groupBy(F.to_date("first_time").alias("day"), "send_ms").agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    rank = F.sum("n").over(day.orderBy("send_ms").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumns({"rank": rank, "total": F.sum("n").over(day)}).withColumn("step", F.expr(f"(rank - 1) * {STEPS} div total"))
    steps = placed.groupBy("day", "step").agg(F.max("send_ms").alias("ms"), F.sum("n").alias("n"), F.min("send_ms").alias("least"))
    return steps.groupBy("day").agg(
        F.sum("n").alias("samples"), F.min("least").alias("min_ms"), F.max("ms").alias("max_ms"), F.sort_array(F.collect_list(F.struct("ms", "n"))).alias("steps"))


def add_days(spark: SparkSession, summaries: DataFrame, path: str, load: str) -> None:
    """Add the summaries of new days to the table at ``path`` as ``load``; days that other loads hold stay as they are."""
    stored = loaded(spark, path)
    if stored is not None:
        other = stored.filter(F.col("load") != load).select(F.col("day").alias("known"))
        summaries = summaries.join(other, F.col("day").eqNullSafe(F.col("known")), "left_anti")
    load_batch(summaries.withColumn("load", F.lit(load)), path, load)


def latency_by_period(summaries: DataFrame) -> DataFrame:
    """Quantiles for each day, week (from Monday), month, and the whole time, from daily summaries alone.

    Each quantile is a latency that occurred; its rank is off by at most 1% of
    the samples. Days without a date count for the whole time only.
    """
    day = F.col("day")
    of = lambda period, start: F.struct(F.lit(period).alias("period"), start.cast("date").alias("period_start"))
    periods = F.when(day.isNull(), F.array(of("all", F.lit(None)))).otherwise(F.array(
        of("day", day), of("week", F.date_trunc("week", day)), of("month", F.trunc(day, "month")), of("all", F.lit(None))))
    own = summaries.select(F.explode(periods).alias("p"), "min_ms", "steps").select("p.*", "min_ms", F.inline("steps"))
    steps = own.groupBy("period", "period_start", "ms").agg(
        F.sum("n").alias("n"), F.min("min_ms").alias("min_ms"))
    # One row for each distinct latency of a period is left to order.
    period = Window.partitionBy("period", "period_start")
    ranked = steps.withColumns({"rank": F.sum("n").over(period.orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)),
                                "total": F.sum("n").over(period)})
    at = lambda percent: F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("ms")))
    return ranked.groupBy("period", "period_start").agg(
        F.sum("n").alias("samples"), at(50).alias("p50_ms"), at(95).alias("p95_ms"), at(99).alias("p99_ms"),
        F.min("min_ms").alias("min_ms"), F.max("ms").alias("max_ms"))


def latency_shifts(parsed: DataFrame) -> DataFrame:
    """The hour at which the send latency of each log file's node shifted most.

    Every start of an hour splits a node's sends in two. The shift is the split
    that leaves the least squared distance from the mean of each part; the first
    one wins a tie. Sends are summed up by hour first, so a node costs one row for
    each hour, however many requests it serves. Sums are whole numbers and splits
    are compared by exact fractions' values in double precision.
    """
    sends = parsed.filter("stage = 'sent' and correlation_id is not null and log_time is not null and duration_ms is not null")
    once = sends.groupBy("log_file", "correlation_id").agg(F.min_by(F.struct("log_time", "duration_ms"), "line_no").alias("send"))
    ms = F.col("send.duration_ms").cast("decimal(19,0)")
    hours = once.groupBy("log_file", F.date_trunc("hour", "send.log_time").alias("hour")).agg(
        F.count("*").alias("n"), F.sum(ms).alias("s"), F.sum((ms * ms).cast("decimal(38,0)")).alias("q"))
    before = Window.partitionBy("log_file").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("log_file")
    split = hours.select(
        "log_file", "hour", F.sum("n").over(before).alias("n1"), F.sum("s").over(before).cast("double").alias("s1"),
        F.sum("n").over(whole).alias("n"), F.sum("s").over(whole).cast("double").alias("s"), F.sum("q").over(whole).cast("double").alias("q"),
    ).filter("n1 is not null").withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    # What a split explains: the squared distance between the means, weighted by the sizes of the parts.
    gain = F.pow(F.col("s1") / F.col("n1") - F.col("s2") / F.col("n2"), 2) * F.col("n1") * F.col("n2") / F.col("n")
    total = F.col("q") - F.col("s") * F.col("s") / F.col("n")
    best = split.withColumns({"gain": gain, "total": total}).groupBy("log_file").agg(
        F.min(F.struct((-F.round("gain", 6)).alias("order"), "hour", "n1", "s1", "n2", "s2", "gain", "total")).alias("b")).select("log_file", "b.*")
    return best.select(
        "log_file", F.col("hour").alias("shift_at"), F.col("n1").alias("sends_before"), F.col("n2").alias("sends_after"),
        (F.col("s1") / F.col("n1")).alias("mean_before_ms"), (F.col("s2") / F.col("n2")).alias("mean_after_ms"),
        F.when(F.col("total") > 0, F.least(F.col("gain") / F.col("total"), F.lit(1.0))).otherwise(0.0).alias("explained"))


#: What must come before each stage, directly or not.
BEFORE = {
    "received": [], "preparing": ["received"], "created": ["received", "preparing"], "sent": ["received", "preparing"],
    "send_failed": ["received", "preparing"], "create_failed": ["received"],
}


def stage_faults(parsed: DataFrame) -> DataFrame:
    """Count, by log file and stage, the requests whose stages are repeated, too early or missing.

    A request is the lines of one correlation id in one file. One row of counts
    and first lines for each request is all that leaves the tasks.
    """
    stage = F.col("stage")
    requests = parsed.filter("correlation_id is not null").groupBy("log_file", "correlation_id").agg(
        *[F.count_if(stage == s).alias(f"n_{s}") for s in BEFORE], *[F.min(F.when(stage == s, F.col("line_no"))).alias(s) for s in BEFORE])
    there = lambda *stages: F.greatest(*[F.col(f"n_{s}") for s in stages], F.lit(0)) > 0
    needed = {"received": F.lit(True), "preparing": there("created", "sent", "send_failed"), "created": there("sent", "send_failed"),
              "sent": there("created") & ~there("send_failed")}
    faults = []
    for name, earlier in BEFORE.items():
        found = {"repeated": F.col(f"n_{name}") > 1}
        if earlier:
            found["early"] = F.col(name) < F.greatest(*map(F.col, earlier), F.lit(-1))
        if name in needed:
            found["missing"] = ~there(name) & needed[name]
        faults += [F.when(condition, F.struct(F.lit(name).alias("stage"), F.lit(fault).alias("fault"))) for fault, condition in found.items()]
    # The struct without a stage counts the request itself.
    itself = F.struct(F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("fault"))
    counts = requests.select("log_file", F.explode(F.array_compact(F.array(itself, *faults))).alias("f")).groupBy(
        "log_file", "f.stage", "f.fault").agg(F.count("*").alias("requests"))
    total = F.max(F.when(F.col("stage").isNull(), F.col("requests"))).over(Window.partitionBy("log_file"))
    return counts.withColumn("share", F.col("requests") / total).filter("stage is not null")
