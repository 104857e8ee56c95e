"""Connected components of an edge table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node it
knows (large-star and small-star). The edges shrink to one star per component in a number of rounds
that grows with the logarithm of the component sizes. Minima are aggregated before they are joined
back, so a hub's edges never meet in one task as a group, and adaptive execution can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.session import stored


def _is_star_forest(links: DataFrame) -> bool:
    several = links.groupBy("node").count().where("count > 1").select("node").limit(1)
    chained = links.select("node").join(links.select(F.col("parent").alias("node")).distinct(),
                                        "node", "left_semi").limit(1)
    return several.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; a component is its smallest node.

    Rows with a null end and edges from a node to itself are ignored. Works on any ordered type.
    """
    links = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    while not _is_star_forest(links):
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = stored(both.groupBy("node").agg(F.min("parent").alias("least"))
                       .withColumn("least", F.least("least", "node")), "least")
        large = stored(both.where("parent > node").join(least, "node")
                       .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct(), "large")
        lowest = stored(large.groupBy("node").agg(F.min("parent").alias("least")), "lowest")
        small = large.join(lowest, "node").where("parent != least") \
            .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        links = stored(small.unionByName(lowest.select("node", F.col("least").alias("parent"))).distinct(), "links")
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
