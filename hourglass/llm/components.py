"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed

#: Edges that one task handles; a small table is not spread over more files than it needs.
EDGES_PER_TASK = 500_000


def large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionAll(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node with a link.

    `links` has the columns a and b.  Large stars and small stars alternate until
    every node hangs on its component's smallest node.  Nodes without a link to
    another are left out.
    """
    edges = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        new = edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if new == state or new[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = new
        tasks = 1 + new[0] // EDGES_PER_TASK
        stars = checkpointed(large_star(edges.coalesce(tasks)).coalesce(tasks))
        edges = checkpointed(small_star(stars).coalesce(tasks).distinct().coalesce(tasks))
