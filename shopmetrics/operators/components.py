"""Groups of records that links join, directly or through others.

Every record first points to its smallest neighbour. Following these pointers
to their ends merges whole chains at once; the links are then redrawn between
the ends, and what is left is merged again. Each round at least halves a chain,
so few rounds are needed however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.sources.tables import kept


def _renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``column`` replaced by the ``top`` of its ``node`` in ``names``, where it has one."""
    found = rows.join(names.select(F.col("node").alias("_node"), F.col("top").alias("_top")), F.col(column) == F.col("_node"), "left")
    return found.withColumn(column, F.coalesce("_top", column)).drop("_node", "_top")


def _ends(pointers: DataFrame) -> DataFrame:
    """node, top: where each node's pointers end. Every step doubles how far a pointer reaches."""
    while True:
        ahead = kept(_renamed(pointers.withColumn("next", F.col("top")), "next", pointers), "pointers")
        pointers = ahead.select("node", F.col("next").alias("top"))
        if ahead.where("next != top").isEmpty():
            return pointers


def smallest_linked(links: DataFrame) -> DataFrame:
    """node, smallest: for every node that has a smaller one in its group, the group's smallest.

    ``links`` has two columns of ids. Direction, repeats, NULLs and links to
    oneself don't matter. Nodes are renamed on a key that each has once; only
    the links of a node with very many meet in one place, and adaptive
    execution splits such a join.
    """
    a, b = links.columns
    edges = kept(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    groups = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top")).where("top < node")
        tops = _ends(kept(pointers, "pointers"))
        groups = kept(tops if groups is None else _renamed(groups, "top", tops).union(tops), "groups")
        edges = _renamed(_renamed(edges, "a", tops), "b", tops).where("a != b")
        edges = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("smallest")) if groups is None
            else groups.select("node", F.col("top").alias("smallest")))
