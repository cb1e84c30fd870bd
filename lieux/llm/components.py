"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Every step takes each node's smallest label among its neighbours, then the label of that label,
    so long chains halve at each step. Labels are checkpointed, which keeps the plan short and lets
    the job go on after an executor is lost. Only counts reach the driver.
    """
    ends = edges.where("a <> b").select(F.explode(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"))).alias("e"))
    links = ends.select("e.a", "e.b").distinct().checkpoint()  # both ways, and each node with itself
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).checkpoint()
    while True:
        own = F.min(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("component")
        near = links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("via"), own)
        stepped = (near.join(labels.toDF("via", "next"), "via")
                   .select(F.col("a").alias("node"), "next", "component").checkpoint())
        labels = stepped.select("node", F.col("next").alias("component"))
        if stepped.where("next <> component").isEmpty():
            return labels
