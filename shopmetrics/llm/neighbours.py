"""Exact nearest neighbours by cosine.

Every query is compared with every vector: both are dealt into blocks, each
pair of blocks is one matrix product, and only the best of each block go on.
No neighbour is lost, however large the table is or however its vectors lie.
The work grows with queries times vectors and spreads over all tasks.

Equal vectors are compared once, so large groups of copies neither crowd out
other neighbours nor fill a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shopmetrics.llm.storage import keep

BLOCK = 8192  # vectors, and queries, per block
STEPS = 1 << 40  # cosines closer than one step count as equal
AT_ONCE = 512  # queries of a block that are compared at a time


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that have a direction.

    Left out are null and zero vectors, those with null or non-finite
    components and those of another length than most.
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.where(finite & F.exists("embedding", lambda x: x != 0))
    size = v.agg(F.mode(F.size("embedding"), True)).first()[0]
    return v.where(F.size("embedding") == F.lit(size))


def _directions(rows: pa.Table) -> np.ndarray:
    """Unit vectors of the column ``embedding``, one per row."""
    x = rows.column("embedding").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    x = x / np.abs(x).max(1, keepdims=True)  # very large and very small ones keep their direction
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _closest(starts: DataFrame, nodes: DataFrame, most: int) -> DataFrame:
    """start, node: for each vector of ``starts`` the best ``most`` of each block of ``nodes``, with their score."""

    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        start, node, k = asked.column("vec_id").to_numpy(), block.column("vec_id").to_numpy(), min(most, block.num_rows)
        found = []
        if asked.num_rows and k:
            x, y = _directions(asked), _directions(block).T
            for i in range(0, len(x), AT_ONCE):
                # Scores in whole steps, then the place in the block: ties go to the smaller id.
                score = np.rint((x[i:i + AT_ONCE] @ y) * STEPS).astype(np.int64) * len(node) - np.arange(len(node))
                best = np.argpartition(-score, k - 1, axis=1)[:, :k]
                near = -(-np.take_along_axis(score, best, 1) // len(node)) / STEPS
                found.append((np.repeat(start[i:i + AT_ONCE], k), node[best].ravel(), near.ravel()))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(dict(zip(("start", "node", "near"), columns)))

    a, b = (max(1, -(-rows.count() // BLOCK)) for rows in (starts, nodes))
    own, every = (lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    # Each row goes to every block of the other side.
    left = starts.select("vec_id", "embedding", own(a).alias("asked"), every(b).alias("block"))
    right = nodes.select("vec_id", "embedding", every(a).alias("asked"), own(b).alias("block"))
    return left.groupBy("asked", "block").cogroup(right.groupBy("asked", "block")).applyInArrow(compare, "start long, node long, near double")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision; both are scaled first, so that very small and very large ones have one."""
    largest = lambda v: F.array(F.array_max(F.transform(v, lambda x: F.abs(x))))
    scaled = lambda v: F.transform(largest(v), lambda top: F.transform(v, lambda x: x / top))[0]
    a, b = scaled(a), scaled(b)
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors for each vec_id of ``queries``: query_id, rank from 1, vec_id, score (cosine).

    A query is a row of ``vectors`` and not its own neighbour; ties go to the
    smaller vec_id. Vectors without a direction (see ``usable``) take no part.
    Fewer than ``k`` other vectors give fewer rows.
    """
    good = keep(usable(vectors), "vectors")
    nodes = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    nodes = keep(nodes.select("vec_id", "embedding"), "nodes")
    # Of equal vectors only the first few can be among the k nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = good.withColumn("n", place).where(F.col("n") <= k + 1).select(F.col("embedding").alias("same"), F.col("vec_id").alias("member"))
    members = nodes.join(copies, F.col("embedding") == F.col("same")).select(F.col("vec_id").alias("node"), "member", "embedding")
    asked = queries.select(F.col("vec_id").alias("query_id")).distinct().join(good, F.col("query_id") == F.col("vec_id")).select(
        "query_id", F.col("embedding").alias("wanted"))
    # Queries with equal vectors are compared once.
    asked = keep(asked.join(nodes, F.col("wanted") == F.col("embedding")).select("query_id", "wanted", F.col("vec_id").alias("start")), "queries")
    starts = keep(nodes.join(asked.select(F.col("start").alias("vec_id")), "vec_id", "left_semi"), "starts")
    # Some more than k, since the final score may order near ties differently.
    most = 4 * k + 4
    best = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("near"), "node"))
    found = keep(_closest(starts, nodes, most).withColumn("n", best).where(F.col("n") <= most).select("start", "node"), "found")
    scored = (found.join(members, "node").join(asked, "start").where("member != query_id")
              .select("query_id", F.col("member").alias("vec_id"), cosine(F.col("wanted"), F.col("embedding")).alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
