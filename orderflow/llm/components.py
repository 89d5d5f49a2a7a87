"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select("root", "node").toDF("node", "root")).toDF("at", "to")
    least = both.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
    return both.where("to > at").join(least, "at").select(F.col("to").alias("node"), F.col("low").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(least.toDF("node", "root"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids of one ordered type. Returns ``node``
    and ``root``, one row for each node that isn't itself the smallest of its
    component. Self-links and repeated links don't matter; no links give no rows.

    Alternates the large-star and small-star steps until the links stop
    changing, which takes a number of rounds that grows with the logarithm of the
    component's size. Each round is written to the shared folder. Minima are
    combined inside the tasks, and a node with very many links is split by
    adaptive execution, so no component has to fit into one task.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        edges = stored(_small_star(_large_star(edges)).distinct(), "components")
