"""Connected components of a graph that is only held as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns node and component.

    ``edges`` has two columns of longs; direction, repeats and loops don't matter, and
    nodes without an edge to another node are left out.  Each pass moves every node to its
    smallest neighbour and drops the edges that this closes, so a star is done in one pass
    and a long chain shrinks by a constant factor.  Every pass is written to storage.
    """
    one, two = edges.columns
    links = stored(edges.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
                   .where("a < b").distinct(), "links")
    moves = []
    while not moves or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(ends.groupBy(F.col("a").alias("node"))
                      .agg(F.min("b").alias("other"))
                      .select("node", F.least("node", "other").alias("component")), "moves")
        moves.append(move)
        to_a = move.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = move.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        links = stored(links.join(to_a, "a").join(to_b, "b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .where("a < b").distinct(), "links")
    reached = moves.pop()
    while moves:
        further = reached.select(F.col("node").alias("component"), F.col("component").alias("last"))
        reached = stored(moves.pop().join(further, "component", "left")
                         .select("node", F.coalesce("last", "component").alias("component")), "moves")
    return reached
