"""Connected components of large graphs, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.config import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by one of its nodes.

    In each round every node joins the lowest of its neighbours and itself, and the links are carried over to the nodes
    that were joined. Stars around their lowest node so end at once. Every other round draws a new order of the nodes,
    in which a constant share of them is expected to vanish, whatever the graph. Rounds go on until no link is left.
    The joins are kept from broadcasting, as each round's tables would stay in the driver's memory for a while.
    """
    left, steps = materialize(edges.filter("a <> b").select("a", "b").distinct()), []
    while not left.isEmpty():
        drawn = len(steps)

        def order(column):
            return F.struct(F.xxhash64(column, F.lit(drawn)) if drawn % 2 else F.lit(0).cast("long"), F.col(column).alias("node"))

        both = left.union(left.select("b", "a"))
        joined = materialize(both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["node"].alias("into")))
        steps.append(joined)
        moved = (left.join(joined.withColumnRenamed("into", "new_a").hint("merge"), "a")
                 .join(joined.select(F.col("a").alias("b"), F.col("into").alias("new_b")).hint("merge"), "b"))
        left = materialize(moved.filter("new_a <> new_b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:  # from the smallest table to that of all nodes, each stored so that plans stay short
        later = found.select(F.col("a").alias("through"), F.col("into").alias("end")).hint("merge")
        found = materialize(steps.pop().join(later, F.col("into") == F.col("through"), "left").select("a", F.coalesce("end", "into").alias("into")))
    return found.select(F.col("a").alias("node"), F.col("into").alias("component"))
