"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of a table of links (a, b); root is the component's smallest node.

    Large-star and small-star steps alternate until no link changes, which takes a number of
    steps logarithmic in the size of a component, and never more links than at the start.
    """
    edges, before = stored(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
            return stored(roots, "components")
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = stored(_to_smallest(both, "v > a"), "large-star")
        edges = stored(_to_smallest(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "v < a"), "small-star")


def _to_smallest(edges: DataFrame, which: str) -> DataFrame:
    """Link each node's neighbours that `which` selects, and for smaller ones the node itself, to its smallest neighbour."""
    least = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "smallest-neighbours")
    near = edges.withColumnRenamed("b", "v").join(least, "a").where(which)
    linked = near.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if which == "v < a":
        linked = linked.union(least.select("a", F.col("m").alias("b")))
    return linked.where("a <> b").distinct()
