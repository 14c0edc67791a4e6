"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.frames import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every node with a link; component is its smallest node.

    Every pass gives a node the smallest component among its neighbours, then
    follows that component's own component, so long chains shrink by halves.
    Passes are written to the checkpoint folder and end when none changes.
    """
    ways = checkpointed(
        links.select(F.col(left).alias("node"), F.col(right).alias("to"))
        .unionAll(links.select(F.col(right).alias("node"), F.col(left).alias("to"))).distinct())
    now = checkpointed(ways.groupBy("node").agg(F.min("to").alias("near"))
                       .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (ways.join(now.select(F.col("node").alias("to"), "component"), "to")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = now.join(near, "node").select("node", F.col("component").alias("was"),
                                              F.least("component", "near").alias("component"))
        jump = now.select(F.col("node").alias("component"), F.col("component").alias("further"))
        following = checkpointed(
            lower.join(jump, "component", "left")
            .select("node", "was", F.coalesce("further", "component").alias("component")))
        now = following.select("node", "component")
        if following.where("was != component").isEmpty():
            return now
