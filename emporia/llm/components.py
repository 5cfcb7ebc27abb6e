"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with its component's smallest node, from links (a, b) of bigint nodes.

    Every round gives each node the smallest label among its neighbours', then
    the label of that label, so path lengths halve. Labels live in the shared
    folder; only whether any changed reaches the driver. Labels grow with the
    links, so joins merge sorted parts and never broadcast them.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = both.join(labels.hint("merge"), both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near.hint("merge"), labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        target = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = staged(better.join(target.hint("merge"), "via", "left").select(
            "node", "old", F.least("via", "far").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
