"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import durable


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each round takes the smallest component among the neighbours and then the
    component of that component, so long chains close in a few rounds.  Only
    components that got a smaller one of their own are looked up for the second
    step, once each, so that the nodes of a giant component don't meet in one task.
    """
    edges = durable(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = durable(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        lowest = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        better = durable(labels.join(lowest, "node").select("node", F.least("component", "near").alias("component")))
        moved = (better.select(F.col("component").alias("node")).distinct().join(better, "node")
                 .where("component < node").select(F.col("node").alias("component"), F.col("component").alias("further")))
        labels = durable(better.join(moved, "component", "left")
                         .select("node", F.coalesce("further", "component").alias("component")))
