"""Connected components of a large graph, found by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.workspace import RunTables


def connected_components(links: DataFrame, tables: RunTables) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``); the smallest node names it.

    Every round each node takes the smallest label among its neighbours and
    then the label of that label, which halves long chains. Labels and links
    stay distributed, and each round starts from stored tables.
    """
    both = tables.save(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = tables.save(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offered = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        lower = labels.join(offered, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        )
        step = tables.save(lower)
        ahead = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = tables.save(step.join(ahead, "component").select("node", "old", F.col("next").alias("component")))
        changed = not jumped.filter("old != component").isEmpty()
        tables.drop(labels, step)
        labels = jumped
        if not changed:
            return labels.select("node", "component")
