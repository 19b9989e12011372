"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges u-v with the smallest of u and its neighbours.

    The minimum is aggregated before the shuffle and joined back, so a node
    with very many neighbours never gathers in one task.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` (smallest id of its component) of every linked document.

    ``links`` holds pairs ``a``, ``b`` in any order. Alternates two steps until
    nothing changes: each node's larger neighbours move to its smallest
    neighbour, then each node's smaller neighbours do.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        tied = _with_least(edges)
        moved = tied.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(tied.select("u", F.col("least").alias("v")).unionByName(moved).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("doc_id"), F.col("v").alias("component")).distinct()
            )
        before = now
