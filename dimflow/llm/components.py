"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): node, component.

    A large-star step ties each node's larger neighbours to its smallest neighbour, a small-star
    step does the same for its smaller neighbours and itself. Both keep the graph connected, and
    repeated they leave one star per component. No step gathers a node's neighbours; each is a
    minimum per node and a join. Every step's links are written to the shared folder, and the
    loop ends once only stars are left. Nodes without links are not returned."""
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    while True:
        lower = stored(links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least")), "least")
        # Stars: every node has at most one smaller neighbour, and that one has none.
        if lower.count() == links.count() and links.join(lower, "low", "left_semi").isEmpty():
            break
        # Large star: a node that has a smaller neighbour hands its larger ones over to it.
        links = (links.join(lower, "low", "left")
                 .select("high", F.coalesce("least", "low").alias("low"))
                 .union(lower.select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct())
        links = stored(links, "large-star")
        # Small star: of its smaller neighbours, a node keeps the smallest and ties the others to it.
        lower = stored(links.groupBy("high").agg(F.min("low").alias("least")), "least")
        links = (links.join(lower, "high").where("low != least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(lower.select("high", F.col("least").alias("low"))).distinct())
        links = stored(links, "small-star")
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select("low", "low").distinct())
