"""Connected components of an undirected edge list, as iterated DataFrame joins.

Each round contracts the graph: every vertex moves to the neighbour (or
itself) that comes first in an order drawn anew each round, edges follow their
ends, and edges that have become loops or copies go. A constant share of the
vertices disappears per round on average, so a chain of n vertices takes about
log(n) rounds. Loops end when no edge is left. The shrinking edge list and the
labels are checkpointed to the shared folder, so a lost executor recomputes
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(src, dst) edges → (vertex, component) with component = least vertex id reachable."""
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    labels = ends.withColumn("component", F.col("vertex"))
    edges = edges.where(F.col("src") != F.col("dst"))
    turn = 0
    while not edges.isEmpty():
        both = edges.select("src", "dst").union(edges.select("dst", "src"))
        order = F.struct(F.xxhash64("dst", F.lit(turn)).alias("rank"), F.col("dst").alias("to"))
        moves = (both.union(both.select("src", F.col("src").alias("dst")))
                     .groupBy("src").agg(F.min(order)["to"].alias("to"))
                     .select(F.col("src").alias("at"), "to").checkpoint())
        labels = (labels.join(moves, F.col("component") == F.col("at"), "left")
                        .select("vertex", F.coalesce("to", "component").alias("component")).checkpoint())
        edges = (edges.join(moves, F.col("src") == F.col("at")).select(F.col("to").alias("src"), "dst")
                      .join(moves, F.col("dst") == F.col("at")).select("src", F.col("to").alias("dst"))
                      .where(F.col("src") != F.col("dst"))
                      .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                      .distinct().checkpoint())
        turn += 1
    least = labels.groupBy("component").agg(F.min("vertex").alias("least"))
    return labels.join(least, "component").select("vertex", F.col("least").alias("component"))
