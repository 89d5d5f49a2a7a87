"""Warehouse and history loads: repeatable, reconciled and independent of merge order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderflow.operators import history as H
from orderflow.plans import common, history
from orderflow.sinks.tables import compact, keep_best, load_batch, loaded


def test_history_merge_is_idempotent_and_order_free(spark, sf0001, scratch):
    a = history.archive_rows(spark, sf0001)
    t = history.topic_rows(spark, sf0001)
    paths = {}
    for name, order in {"archive_first": (a, t), "topic_first": (t, a)}.items():
        path = os.path.join(scratch, name)
        for i, rows in enumerate(order):
            load_batch(rows, path, str(i))
        paths[name] = path
    read = lambda p: sorted(keep_best(loaded(spark, p), ["order_id"], H.merge_order()).select(*H.HISTORY_COLUMNS).collect())
    assert read(paths["archive_first"]) == read(paths["topic_first"])
    before = read(paths["archive_first"])
    load_batch(t, paths["archive_first"], "again")
    assert read(paths["archive_first"]) == before
    compact(spark, paths["archive_first"], os.path.join(scratch, "small"), ["order_id"], H.merge_order())
    assert loaded(spark, os.path.join(scratch, "small")).count() == len(before)
    assert read(os.path.join(scratch, "small")) == before
    merged = history.merge_order_history(spark, sf0001, os.path.join(scratch, "job"))
    assert sorted(merged.collect()) == before
    daily = history.history_daily_metrics(spark, sf0001).agg(
        F.sum("order_count"), F.sum("archive_orders"), F.sum("topic_orders")).first()
    assert daily[0] == len(before) == daily[1] + daily[2]
    assert merged.select("order_id").distinct().count() == len(before)


def test_curate_job_writes_both_sides(spark, sf0001, scratch):
    from orderflow.plans import topic
    curated = topic.curate_orders(spark, sf0001, scratch)
    rejected = topic.quarantine_table(spark, scratch)
    judged = common.judged(spark, sf0001)
    assert rejected.count() == judged.filter("not is_valid").count()
    assert curated.count() == judged.filter("is_valid").select(
        F.variant_get("_f_order_id", "$", "string")).distinct().count()
    q = topic.quarantine_orders(spark, sf0001, os.path.join(scratch, "q"))
    assert q.count() == rejected.count()


def test_never_replaces_foreign_data(spark, scratch):
    import pytest as _pytest
    from orderflow.sinks.tables import current, replace_table
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as fh:
        fh.write("kept\n")
    with _pytest.raises(RuntimeError):
        replace_table(spark.range(3), foreign)
    assert open(os.path.join(foreign, "notes.txt")).read() == "kept\n"
    ours = os.path.join(scratch, "ours")
    replace_table(spark.range(3), ours)
    replace_table(spark.range(5), ours)
    assert spark.read.parquet(current(spark, ours)).count() == 5
