"""Connected components of links between text ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import shared_dir


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest of its ``other`` nodes and itself."""
    return pairs.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root"))


def _point_at(pairs: DataFrame, lows: DataFrame) -> DataFrame:
    """Link the ``other`` nodes of each node to the smallest node beside it, always from larger to smaller."""
    return pairs.join(lows, "node").select(F.col("other").alias("node"), F.col("root").alias("other")).where("node > other")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it is connected to: node, root.

    ``links`` has two text columns, a link a row; a node may be linked to
    itself, and nulls link nothing. Every round first links larger neighbours,
    then smaller ones, to the smallest node beside them, which turns long
    chains into stars in few rounds. A node with very many links is never one
    group in memory: its smallest neighbour is aggregated before the shuffle,
    and its links are joined to that. Rounds are checkpointed; only a flag
    reaches the driver.
    """
    shared_dir(links.sparkSession)
    ends = links.toDF("node", "other").where("node IS NOT NULL AND other IS NOT NULL").distinct().checkpoint()
    nodes = ends.select("node").unionByName(ends.select(F.col("other").alias("node"))).distinct()
    down = ends.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where(
        "node > other").distinct()
    while True:
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _point_at(both.where("other > node"), _lowest(both)).distinct()
        lows = _lowest(larger)
        down = _point_at(larger, lows).unionByName(lows.withColumnRenamed("root", "other")).distinct().checkpoint()
        # Done when every node has one link, to a node that has none itself.
        several = down.groupBy("node").count().where("count > 1").select("node")
        onward = down.join(down.select(F.col("node").alias("other")), "other", "left_semi").select("node")
        if several.unionByName(onward).isEmpty():
            return nodes.join(down, "node", "left").select("node", F.coalesce("other", "node").alias("root"))
