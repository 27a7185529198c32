"""Totals over all subtrees of a large tree by parallel contraction.

Each turn shortens the tree in two ways: chains of nodes with a single child
are compressed, and leaves are raked into their parents. So the number of turns
grows with the logarithm of the tree's size, however deep it is. The removed
nodes are then put back in reverse order, each with its subtree's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopmetrics.llm.storage import keep


def _compress(state: DataFrame, turn: int, measures: list[str]) -> DataFrame:
    """Nodes to take out of chains: node, its parent ``above``, its only child ``below``, and its measures.

    Coins are tossed by hash; a node goes when it shows tails and its parent
    heads, so no two neighbours go together.
    """
    heads = F.xxhash64("node", F.lit(turn)) % 2 == 0
    single = state.where("kids = 1")
    parents = single.where(heads).select(F.col("node").alias("above"), F.col("child").alias("node"))
    return single.where(~heads).select("node", F.col("child").alias("below"), *measures).join(parents, "node")


def _without(state: DataFrame, gone: DataFrame, measures: list[str]) -> DataFrame:
    """The tree after the nodes ``gone`` have been merged into their parents."""
    none = [F.lit(0).cast("long").alias(m) for m in measures]
    no_node = F.lit(None).cast(state.schema["node"].dataType)
    edits = (gone.select(F.col("above").alias("at"), no_node.alias("moved_to"), F.lit(False).alias("gone"), *measures)
             .union(gone.select("below", "above", F.lit(False), *none))
             .union(gone.select("node", no_node, F.lit(True), *none)))
    edits = edits.groupBy("at").agg(F.max("moved_to").alias("moved_to"), F.max("gone").alias("gone"), *[F.sum(m).alias(f"more_{m}") for m in measures])
    return state.join(edits, F.col("node") == F.col("at"), "left").where("gone is null or not gone").select(
        "node", F.coalesce("moved_to", "parent").alias("parent"), "kids", *_added(measures))


def _added(measures: list[str]) -> list:
    return [(F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).alias(m) for m in measures]


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """node and, for each of ``measures``, its sum over the node and everything below it.

    ``tree`` has one row per node: node, parent (null for a root) and the
    measures (long). Several roots and an empty tree are fine; a node whose
    parent is missing gets its total too. Children are summed before they meet
    their parent, so a parent of very many is no burden.
    """
    active = tree.select("node", "parent", *measures)
    removed, turn = [], 0
    while True:
        kids = active.where("parent is not null").groupBy("parent").agg(F.count("*").alias("kids"), F.max("node").alias("child"))
        state = keep(active.join(kids.withColumnRenamed("parent", "at"), F.col("node") == F.col("at"), "left").drop("at"), "tree")
        if state.isEmpty():
            break
        gone = keep(_compress(state, turn, measures), "chains")
        rest = keep(_without(state, gone, measures), "tree")
        leaves = rest.where("kids is null")
        gains = leaves.groupBy(F.col("parent").alias("at")).agg(*[F.sum(m).alias(f"more_{m}") for m in measures])
        active = rest.where("kids is not null").join(gains, F.col("node") == F.col("at"), "left").select("node", "parent", *_added(measures))
        removed.append((leaves.select("node", *measures), gone))
        turn += 1
    totals = tree.select("node", *measures).limit(0)
    for leaves, gone in reversed(removed):
        totals = totals.union(leaves)
        below = totals.select(F.col("node").alias("at"), *[F.col(m).alias(f"more_{m}") for m in measures])
        totals = keep(totals.union(gone.join(below, F.col("below") == F.col("at")).select("node", *_added(measures))), "totals")
    return totals
