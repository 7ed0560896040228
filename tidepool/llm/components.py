"""Connected components of an edge table by alternating large-star and small-star steps.

Each step rewires edges towards the smallest neighbour with one aggregate and one
join, so no component is ever gathered in one task; Spark splits the joins of
nodes with very many neighbours.  Every round is written to the shared folder,
so a lost executor never forces earlier rounds to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or its smaller-or-equal) neighbours to its smallest one."""
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; component is the smallest node reachable.

    Self-links, repeated links and either direction are fine; an edge with a null
    end is ignored.  An empty edge table gives an empty result.
    """
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False), "components")
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
