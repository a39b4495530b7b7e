"""Groups of records that any chain of links joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.session import Workspace


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """For each node of the links (a, b) the smallest node it is connected with: (node, component).

    In each step every node joins the first of its neighbours and itself in a
    random order, and links within what became one node vanish.  A fixed share
    of the nodes goes in each step, so few steps are needed and each is smaller.
    """
    def tidy(edges: DataFrame) -> DataFrame:
        return work.settle(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    labels = work.settle(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    edges = tidy(links)
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("node"))
        step = work.settle(edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("first"))
                           .select("a", F.least("first", rank("a"))["node"].alias("to")))
        labels = work.settle(labels.join(step.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        edges = tidy(edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    return labels.join(labels.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
