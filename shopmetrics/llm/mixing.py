"""Mix sources to target weights, to the word.

Each source's documents are put in a random order fixed by hashed keys, their
sizes are summed along it by a distributed prefix sum, and the source is cut
exactly where its budget ends; a budget above the source's size repeats it in
whole epochs first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopmetrics.llm.names import with_plain_names
from shopmetrics.llm.storage import with_total_before

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words in a text; none in null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_turn(names: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Give the names the weights in turn, by code point, null last."""
    ordered = sorted(names, key=lambda x: (x is None, x or ""))
    return {name: weights[i % len(weights)] for i, name in enumerate(ordered)}


def fill_targets(sizes: np.ndarray, weights: np.ndarray, epochs: float) -> np.ndarray:
    """Share the total of ``sizes`` by weight; no target exceeds ``epochs`` times its size, the excess is shared anew."""
    target = np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        left = sizes.sum() - target[~free].sum()
        target[free] = left * weights[free] / weights[free].sum()
        above = free & (target > epochs * sizes)
        if not above.any():
            break
        target[above] = epochs * sizes[above]
        free &= ~above
    return target


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    ``taken`` above ``size`` means that the document is repeated; the last
    document of a source may be taken in part. A null source is a source of
    its own; null and empty texts have no words and nothing is taken of them.
    Equal rows are separate documents. Sources are the recipe of the mix: one
    row for each is fetched to share out the budget. Reruns give the same mix.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    sized = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    placed = with_total_before(sized, ["key", "doc_id", "size"], "size", within=["source"])
    sources = placed.groupBy("source").agg(F.sum("size").alias("n")).collect()
    weight = in_turn([r.source for r in sources], weights)
    targets = fill_targets(np.array([r.n for r in sources], float), np.array([weight[r.source] for r in sources], float), epochs)
    # An Arrow table becomes rows without Python workers of its own on the executors.
    recipe = docs.sparkSession.createDataFrame(pa.table({
        "_source": pa.array([r.source for r in sources], pa.string()), "source_size": pa.array([r.n for r in sources], pa.int64()),
        "target": pa.array(targets, pa.float64())}))
    budget = F.floor("target")
    full = F.coalesce(F.try_divide(budget - budget % F.greatest("source_size", F.lit(1)), F.col("source_size")), F.lit(0)).cast("long")
    rest = budget - full * F.col("source_size") - F.col("before")
    taken = full * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (placed.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of the mix, repeated or cut as ``mixed`` says, with the columns of ``docs``.

    ``doc_id`` must be unique. A cut text is its first words joined by one
    blank; its ``n_chars``, if there is such a column, follows. Null texts and
    those without words aren't in the mix. Other columns pass through, whatever
    their names.
    """
    return with_plain_names(docs, lambda plain: _repeated_or_cut(plain, mixed))


def _repeated_or_cut(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    taken = mixed.where("taken > 0").select(F.col("doc_id").alias("_id"), "size", "taken")
    rows = docs.join(taken, F.col("doc_id") == F.col("_id")).withColumn(
        "_words", F.explode(F.transform(F.sequence(F.lit(0), F.expr("cast((taken - 1) div size as int)")),
                                        lambda k: F.least(F.col("size"), F.col("taken") - k * F.col("size")))))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_words").cast("int")), " ")
    rows = rows.withColumn("text", F.when(F.col("_words") < F.col("size"), first).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_words") < F.col("size"), F.char_length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return rows
