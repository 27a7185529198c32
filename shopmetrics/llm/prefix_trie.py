"""A trie of conversations by their opening turns.

Conversations that start alike share nodes, so the trie shows how much of their
text is common and where they part. A turn is stood for by a 96-bit digest of
role and text, and a node by the sum of its turns' digests, each mixed with its
place; such sums are found for all turns at once, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopmetrics.llm.storage import keep, with_total_before
from shopmetrics.llm.subtree_totals import subtree_totals

_DIGEST = "decimal(38,0)"
_ROOT = "cast(0 as decimal(38,0))"


def _digest(*columns: Column | str) -> Column:
    high = F.xxhash64(*columns).cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)")
    low = F.xxhash64(F.lit("low"), *columns).bitwiseAND(F.lit((1 << 32) - 1))
    return (high + low).cast(_DIGEST)


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 0), content (digest) and n_chars of every turn of ``turns`` (conv_id, turn, role, text).

    A conversation is read by turn, null first; rows of the same turn by
    digest, so that the order never depends on how rows came. Repeated rows stay.
    Null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select("conv_id", "turn", _digest(role, text).alias("content"), F.char_length(text).cast("long").alias("n_chars"))
    return _placed(slim).select("conv_id", "place", "content", "n_chars")


def _placed(turns: DataFrame) -> DataFrame:
    numbered = with_total_before(turns.withColumn("one", F.lit(1).cast("long")), ["turn", "content"], "one", within=["conv_id"])
    return numbered.withColumnRenamed("before", "place").drop("one")


def _id_digests(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: the SHA-256 digest of the comma-joined conv_ids that end at each node, ascending.

    Ids are sorted and joined in pieces all over the cluster. A node's pieces
    are then hashed one after the other as they stream by, never held together.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            pieces = [(node, ids := [i for _, i in group], ",".join(map(str, ids))) for node, group in groupby(rows, lambda r: r[0])]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pieces], pa.string()), pa.array([p[1][0] for p in pieces], pa.int64()),
                                              pa.array([p[2] for p in pieces], pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(current, state.hexdigest())])

    ordered = ends.select(F.col("node").cast("string").alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(join, "node string, first long, ids string")
    hashed = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, ends_sha256 string")
    return hashed.select(F.col("node").cast(_DIGEST).alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of opening turns, the empty one included.

    ``turns`` holds conv_id, place (their order), content and n_chars, as
    ``turn_digests`` gives them; ``conversations`` every conv_id, also of those
    without turns. Returns conv_id (the smallest that starts so), depth, the same
    of the parent, n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (code points that the subtree's texts repeat) and ends_sha256
    (which conversations end here). Without conversations there are no rows.
    """
    turns = _placed(turns.withColumnRenamed("place", "turn")).withColumn("step", _digest("content", "place"))
    turns = keep(with_total_before(turns.select("conv_id", "place", "step", "n_chars"), ["place"], "step", within=["conv_id"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), (F.col("before") + F.col("step")).cast(_DIGEST).alias("node"),
        F.col("before").cast(_DIGEST).alias("parent"), "n_chars"), "turns")
    conversations = keep(conversations.select("conv_id").distinct(), "conversations")

    nodes = turns.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                                      F.min("n_chars").alias("n_chars"), F.count("*").alias("n_convs"))
    root = conversations.agg(F.expr(_ROOT).alias("node"), F.min("conv_id").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast(_DIGEST).alias("parent"),
                             F.lit(0).cast("long").alias("n_chars"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = keep(nodes.union(root), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = keep(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "tree")

    own = tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])
    last = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = keep(conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.expr(_ROOT)).alias("node")), "ends")

    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return tree.join(parents, "parent", "left").join(totals, "node").join(_id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
