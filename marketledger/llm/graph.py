"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is
    the smallest node that can be reached.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so distances shrink by half or more. Labels are
    written to the shared folder after each round: the plan stays short, and a
    lost executor costs one round. Both steps are aggregates and joins, so a
    node with very many links is combined before the shuffle and its join
    partition can be split.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")),
        "links",
    )
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        roots = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = near.join(roots, "near").select("node", F.least("near", "far").alias("next")).join(labels, "node")
        step = materialize(step, "labels")
        if step.where(F.col("next") != F.col("component")).isEmpty():
            return labels
        labels = step.select("node", F.col("next").alias("component"))
