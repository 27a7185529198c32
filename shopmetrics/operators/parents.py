"""Checks of child rows against parent keys.

Each check is one left join over all rows, so the child is read once. Rows
whose key is NULL can never have a parent; joined on the bare key they would
all hash to one shuffle partition (the many anonymous sessions, orders
without a campaign). The join key is therefore the key itself, or for a NULL
key a hash of the row and its input partition: NULL-key rows spread over all
partitions, and exact copies among them gather at most one input
partition's worth in one place. Their flag is NULL whatever the join finds,
and parent keys are unique, so a hash that happens to equal a real key
changes nothing and never repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parent_flag(df: DataFrame, key: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL ``key`` exists in ``parent_keys``; NULL key gives NULL.

    ``parent_keys`` holds one column of parent keys, each at most once (a
    loaded table's key), so the join never repeats a child row.
    """
    join_key, parent_key, hit = f"_{flag}_join", f"_{flag}_key", f"_{flag}_hit"
    key_type = df.schema[key].dataType
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns]).cast(key_type)
    child = df.withColumn(join_key, F.coalesce(F.col(key), row_hash))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).cast(key_type).alias(parent_key), F.lit(True).alias(hit))
    joined = child.join(parents, child[join_key] == parents[parent_key], "left")
    found = F.when(child[key].isNotNull(), F.coalesce(F.col(hit), F.lit(False)))
    return joined.select(*[child[c] for c in df.columns], found.alias(flag))


def null_unknown_parent(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Set ``key`` to NULL where it names no parent; the row stays."""
    flagged = with_parent_flag(df, key, parent_keys, "_known")
    return flagged.withColumn(key, F.when(F.col("_known"), F.col(key))).drop("_known")
