"""What a reload changed: two versions of the warehouse compared row by row and column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.plans.dq import count_rows, union_all
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import new_version_name, read_table, write_version

# The columns that tell a table's rows apart.
KEYS = {
    "customers": ["customer_id"],
    "email_campaigns": ["campaign_id"],
    "email_events": ["event_id"],
    "transactions": ["transaction_id"],
    "marketing_spend": ["spend_date", "channel"],
    "website_sessions": ["session_id"],
}


def row_differences(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """The rows that differ: ``key``, change ('added', 'removed' or 'changed'), changed_columns, old and new values.

    NULL equals NULL and differs from any value. Keys are unique and never NULL.
    """
    values = [c for c in after.columns if c not in key]
    old, new = (rows.select(*key, F.struct(*values).alias(side)) for rows, side in ((before, "old"), (after, "new")))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    both = old.join(new, key, "full").withColumn("changed_columns", F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differs))
    return both.withColumn("change", change).where("change is not null").select(*key, "change", "changed_columns", "old", "new")


def compare_warehouse_versions(before: Warehouse, after: Warehouse, out_dir: str) -> DataFrame:
    """Per table and column, how many rows were added, removed, changed in this column, or neither.

    The rows that differ are written to ``out_dir/<table>`` with their old and
    new values. Each table is joined once; the counts come from what was written.
    """
    version, counts = new_version_name(), []
    for table, key in KEYS.items():
        write_version(row_differences(before.table(table), after.table(table), key), f"{out_dir}/{table}", version)
        found = read_table(after.channels.sparkSession, f"{out_dir}/{table}", version)
        values = [c for c in after.table(table).columns if c not in key]
        per_column = found.agg(
            F.count_if(F.col("change") == "added").alias("added_rows"), F.count_if(F.col("change") == "removed").alias("removed_rows"),
            *[F.count_if(F.array_contains("changed_columns", c)).alias(c) for c in values],
        ).unpivot(["added_rows", "removed_rows"], values, "column_name", "changed_rows")
        rows = after.table(table).select(count_rows()).scalar()
        counts.append(per_column.select(
            F.lit(table).alias("table_name"), "column_name", "added_rows", "removed_rows", "changed_rows",
            (rows - F.col("added_rows") - F.col("changed_rows")).alias("unchanged_rows")))
    return union_all(counts)
