"""Export of the loaded tables as delimited text for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.plans.dq import union_all
from shopmetrics.plans.warehouse import LOAD_ORDER, Warehouse

# Text layout of the exported files: header line, ';' between fields, every
# field in double quotes (a quote inside a value is doubled), CRLF line ends,
# UTF-8, NULL as an empty quoted field, dates as yyyy-MM-dd.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Values keep the spaces at their ends.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, target: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)


def read_csv(spark: SparkSession, source: str, like: DataFrame) -> DataFrame:
    """Read an exported folder back with the table's own schema.

    The writer puts a carriage return before each line feed, also inside
    values; here it is taken away again.
    """
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(like.schema).csv(source)
    text = [f.name for f in like.schema if f.dataType.simpleString() == "string"]
    return back.withColumns({c: F.replace(F.col(c), F.lit("\r\n"), F.lit("\n")) for c in text})


def export_clean_csv(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Write every loaded table (and channels) as one folder of CSV files.

    Returns ``table_name, rows_written`` counted from the written files, so
    the report states what a reader of the files will find.
    """
    out = []
    for name in LOAD_ORDER:
        table = warehouse.table(name)
        target = f"{export_dir}/{name}"
        write_csv(table, target)
        back = read_csv(table.sparkSession, target, table)
        out.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    return union_all(out)
