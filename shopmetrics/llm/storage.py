"""Tables kept in the cluster's shared folder between steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shopmetrics.session import new_run_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on how rows were dealt out stay fixed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_total_before(df: DataFrame, order: list[str], amount: str, within: list[str] | None = None) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all earlier rows in the order of ``order``.

    With ``within``, sums restart for each of its values. The rows are
    range-sorted into parts, each part is summed, and a part's rows start from
    the total of the parts before it; so no task ever sees more than one part,
    even if one value of ``within`` holds most rows. ``df`` should be slim.
    """
    within = within or []
    parts = keep(df.repartitionByRange(*within, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    # One row per part (and value of ``within`` in it), however many rows there are.
    sums = parts.groupBy(*within, "_part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_part").alias("_p"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    same = F.col("_part") == F.col("_p")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = Window.partitionBy(*within, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(offsets, same)
            .withColumn("before", F.col("_inside") + F.col("_offset"))
            .select(*df.columns, "before"))
