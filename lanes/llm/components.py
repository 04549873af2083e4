"""Connected components of graphs that are larger than memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.llm.common import by_key, checkpointed

LINKS_PER_TASK = 1_000_000  # at most, on average


def random_place(node: str, turn: int = 1) -> Column:
    """A node with its place in the random order of a round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("at"), F.col(node).alias("to"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b: long); nodes of a component share the value.

    Each round hooks every node to the neighbour that comes first in a random order and contracts the
    graph, which leaves a constant share of the nodes, so rounds grow with the logarithm of the longest
    path. Links that all lead to the first node of a group are resolved in one round. Components are named
    by one of their nodes.

    What a round keeps is written by as many tasks as its links need, not by one for each part of a shuffle: on
    most file systems, each small file costs more than its rows, and Spark may start a process to set its rights.
    """
    links = checkpointed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn, tasks = 0, links.sparkSession.sparkContext.defaultParallelism
    while count := links.count():
        turn, tasks = turn + 1, max(tasks, -(-count // LINKS_PER_TASK))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min(random_place("b", turn)).alias("first"))
        hooks = checkpointed(hooks.select(F.col("a").alias("old"), F.least("first", random_place("a", turn))["to"].alias("new")).coalesce(tasks))
        members = members.join(by_key(hooks), F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
        links = links.join(by_key(hooks.select(F.col("old").alias("a"), F.col("new").alias("a2"))), "a")
        links = links.join(by_key(hooks.select(F.col("old").alias("b"), F.col("new").alias("b2"))), "b")
        links = checkpointed(links.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).where("a != b").distinct().coalesce(tasks))
    return checkpointed(members.coalesce(tasks))
