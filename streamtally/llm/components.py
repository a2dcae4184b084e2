"""Connected components of an edge table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from streamtally.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)``: each linked node with the smallest node it can reach.

    ``edges`` has two columns of one orderable type; direction, repeated edges
    and self-loops do not matter, and an edge with a null end is ignored.
    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014)
    hang every component on its smallest node in a logarithmic number of
    steps. Each step only sends a node's smallest neighbour, never a whole
    neighbourhood, and its edges are checkpointed to the shared folder, so a
    lost executor costs one step.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u <> v").distinct().checkpoint())
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v").distinct())
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least).distinct())
