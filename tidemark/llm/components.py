"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest id among the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    return both.where("other > node").join(smallest, "node").select(
        F.col("other").alias("a"), F.col("least").alias("b")
    )


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        smallest.select("a", "least")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id it is connected with) of every id in ``links`` (``a``, ``b``).

    The smallest ids themselves and ids without links are left out. Each round is written below
    ``spark.checkpoint.dir``; the number of rounds grows with the logarithm of the longest path.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.toDF("id", "component")
        before = state
        edges = stage(_smaller_to_smallest(_towards_smallest(edges).distinct()).distinct(), "links")
