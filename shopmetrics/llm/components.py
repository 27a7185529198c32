"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopmetrics.llm.storage import keep


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node (and itself) to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Smallest per node first: it combines before the shuffle, so a node with very many links is no burden.
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    linked = both.join(least, both.a == least.n)
    return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    linked = down.join(least, down.a == least.n).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select(F.col("n").alias("a"), F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node that ``links`` (a long, b long) joins to another.

    Repeated, reversed and self links and nulls change nothing; no links, no rows.
    """
    edges = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        edges = keep(_to_smaller(_to_smallest(edges)).where("a != b").distinct(), "links")
        # The links stop changing when all are stars around their component's smallest node.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        seen = state
