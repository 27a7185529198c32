"""Totals over everything that comes earlier in an order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.sources.tables import kept


def with_totals_before(df: DataFrame, order: Sequence[str], amounts: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``<amount>_before`` for each of ``amounts``: its sum over all rows earlier in ``order`` (NULL first).

    With ``within``, sums start anew for each of its values. Rows are
    range-sorted into parts; the sums of whole parts, a few rows each, are
    added up first, so a part only sorts itself. That holds for one group with
    most of the rows too. Rows equal in ``order`` should have been added up
    before, or their order among each other is arbitrary.
    """
    within, keys = list(within), [*within, *order]
    parts = kept(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranges")
    sums = parts.groupBy(*within, "_part").agg(*[F.sum(a).alias(f"_{a}_sum") for a in amounts])
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(c).alias(f"_of_{c}") for c in within], F.col("_part").alias("_of_part"),
                          *[F.coalesce(F.sum(f"_{a}_sum").over(earlier), F.lit(0)).alias(f"_{a}_offset") for a in amounts])
    same = F.col("_part") == F.col("_of_part")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    inside = Window.partitionBy(*within, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.select("*", *[F.coalesce(F.sum(a).over(inside), F.lit(0)).alias(f"_{a}_inside") for a in amounts])
    return summed.join(offsets, same).select(*df.columns, *[(F.col(f"_{a}_inside") + F.col(f"_{a}_offset")).alias(f"{a}_before") for a in amounts])


def with_previous(df: DataFrame, order: Sequence[str], columns: Sequence[str], within: Sequence[str]) -> DataFrame:
    """Add the struct ``previous``: ``columns`` of the row before in ``order`` (NULL first), NULL for the first of each ``within``.

    Rows are range-sorted into parts as above; the first row of a part looks at
    the last of the part before.
    """
    keys = [*within, *order]
    seen = F.struct(*[F.col(c).alias(f"{i}") for i, c in enumerate(within)], F.struct(*columns).alias("row"))
    parts = kept(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranges")
    last = parts.groupBy("_part").agg(F.max_by(seen, F.struct(*keys)).alias("_last"))
    # One row per part, so this window stays small.
    ahead = last.select(F.col("_part").alias("_of_part"), F.lag("_last").over(Window.orderBy("_part")).alias("_ahead"))
    found = parts.withColumn("_inside", F.lag(seen).over(Window.partitionBy("_part").orderBy(*keys))).join(ahead, F.col("_part") == F.col("_of_part"))
    found = found.withColumn("_before", F.coalesce("_inside", "_ahead"))
    same = F.lit(True)
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{i}"))
    return found.select(*df.columns, F.when(same, F.col("_before.row")).alias("previous"))
