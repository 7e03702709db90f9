"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Each round moves every node to the neighbour that comes first in an order drawn anew, so
    chains shrink by a constant share per round, and edges inside one label vanish. Both steps
    aggregate before they shuffle. Empty edges give an empty table.
    """
    both = edges.select("a", "b").where("a <> b").distinct()
    left = stored(both, "component-edges")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("label", F.col("node"))
    step = 0
    while not left.isEmpty():
        turn = F.lit(step)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(turn, F.col(c)).alias("h"), F.col(c).alias("to"))
        moves = stored(
            both.groupBy(F.col("a").alias("label"))
            .agg(F.least(F.min(order("b")), F.first(order("a")))["to"].alias("to")),
            "component-moves",
        )
        labels = stored(
            labels.join(moves, "label", "left")
            .select("node", F.coalesce("to", "label").alias("label")),
            "component-labels",
        )
        left = stored(
            left.join(moves.select(F.col("label").alias("a"), F.col("to").alias("a2")), "a")
            .join(moves.select(F.col("label").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "component-edges",
        )
        step += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
