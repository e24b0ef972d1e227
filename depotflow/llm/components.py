"""Connected components of an undirected graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that can be reached, for every node of ``links`` (a, b).

    In turns, each node tells its larger neighbours and then its smaller ones
    about its smallest neighbour, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of a
    component's size. A node with many links only ever aggregates and joins.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(),
                        "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        told = large.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = materialize(told.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "links")
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)
