"""Connected components of an undirected graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_round(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """One round over links ``group..., high, low`` with ``low < high``; returns links of the same components.

    First every node ties its larger neighbours to the smallest node it knows,
    then every node ties its smaller neighbours to the smallest of them.
    ``moved`` marks links that the round changed.  Once none is marked, each
    ``high`` has one link, to the smallest node of its component.
    """
    group = list(group)
    both = (links.select(*group, F.col("high").alias("at"), F.col("low").alias("other"))
            .unionByName(links.select(*group, F.col("low").alias("at"), F.col("high").alias("other"))))
    least = both.groupBy(*group, "at").agg(F.min("other").alias("least"))
    large = (both.filter("other > at").join(least, [*group, "at"])
             .select(*group, F.col("other").alias("high"), F.least("at", "least").alias("low"),
                     (F.col("least") < F.col("at")).alias("moved"))
             .groupBy(*group, "high", "low").agg(F.max("moved").alias("moved")))
    least = large.groupBy(*group, "high").agg(F.min("low").alias("least"))
    is_least = F.col("low") == F.col("least")
    return (large.join(least, [*group, "high"])
            .select(*group, F.when(is_least, F.col("high")).otherwise(F.col("low")).alias("high"),
                    F.col("least").alias("low"), (F.col("moved") | ~is_least).alias("moved"))
            .groupBy(*group, "high", "low").agg(F.max("moved").alias("moved")))


def connected_components(edges: DataFrame, group: Sequence[str], src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node of its component, per ``group``.

    ``edges`` holds ``group..., src, dst`` (non-NULL nodes).  The number of
    rounds grows with the logarithm of the longest path, not with its length.
    Each round's links are checkpointed to cut the lineage.  Returns
    ``group..., node, component``.
    """
    group = list(group)
    edges = edges.select(*group, F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    nodes = (edges.select(*group, F.col("a").alias("node"))
             .unionByName(edges.select(*group, F.col("b").alias("node"))).distinct())
    links = edges.filter("a != b").select(*group, F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    while True:
        links = star_round(links, group).checkpoint()
        if links.filter("moved").isEmpty():
            break
    roots = links.select(*group, F.col("high").alias("node"), F.col("low").alias("component"))
    # Stored, since callers use the labels several times.
    return (nodes.join(roots, [*group, "node"], "left")
            .withColumn("component", F.coalesce("component", "node")).checkpoint())
