"""Keep one row per key with a deterministic winner.

The winner is chosen by an aggregate (``max`` over a struct whose leading
fields encode the preference order) rather than a window. An aggregate is
combined on the map side, so exact repeats and hot keys collapse before the
shuffle: a key holding a third of all rows still sends at most one row per
input partition, where a window would sort and hold the whole group in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(c: Column) -> Column:
    """Preference for larger values; NULLs lose."""
    return c


def asc(c: Column, kind: str) -> Column:
    """Preference for smaller values; NULLs lose.

    ``kind`` is ``'timestamp'``, ``'date'`` or ``'number'``: the value is
    negated so that the largest encoded value is the smallest original one.
    """
    if kind == "timestamp":
        return -F.unix_micros(c.cast("timestamp"))
    if kind == "date":
        return -F.unix_date(c)
    return -c


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column],
    prefer_smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``prefer`` tuple is largest.

    With ``prefer_smallest`` the smallest tuple wins instead (for text keys
    such as "smallest e-mail"); NULL fields then win over values, so callers
    use it only for columns that are never NULL. All remaining columns follow
    as tie-breakers, so equal rows collapse and the result never depends on
    input order.
    """
    others = [c for c in df.columns if c not in keys]
    order = [p.alias(f"_p{i}") for i, p in enumerate(prefer)]
    packed = F.struct(*order, *[F.col(c) for c in others])
    agg = F.min(packed) if prefer_smallest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
