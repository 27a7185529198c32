"""The six raw exports, read with their declared all-text schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.sources.tables import path_exists

# Declared business columns of each raw export (all text) in export order.
RAW_COLUMNS = {
    "raw_customers": [
        "customer_id", "email", "first_name", "last_name", "age", "gender", "country",
        "acquisition_source", "signup_date", "is_subscribed", "customer_segment",
    ],
    "raw_email_campaigns": [
        "campaign_id", "campaign_name", "variant", "subject_line", "send_date", "send_time",
        "campaign_type", "discount_offered", "total_sent", "marketing_cost",
    ],
    "raw_email_events": [
        "event_id", "campaign_id", "customer_id", "email", "sent_status", "opened", "open_timestamp",
        "clicked", "click_timestamp", "unsubscribed", "device_type", "email_client",
    ],
    "raw_transactions": [
        "transaction_id", "customer_id", "transaction_date", "revenue", "quantity", "product_category",
        "discount_applied", "payment_method", "order_status", "source_channel", "campaign_id",
    ],
    "raw_marketing_spend": [
        "date", "channel", "spend_amount", "impressions", "clicks", "conversions", "currency",
    ],
    "raw_web_sessions": [
        "session_id", "customer_id", "session_date", "session_start_time", "traffic_source", "landing_page",
        "pages_viewed", "session_duration_seconds", "device", "browser", "converted", "conversion_value",
        "campaign_id", "is_bounce", "is_bot",
    ],
}
# Exports that carry the lake's arrival time next to the business columns.
HAS_INGESTED_AT = {"raw_email_events", "raw_transactions", "raw_marketing_spend", "raw_web_sessions"}


def _schema(name: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[name]]
    if name in HAS_INGESTED_AT:
        fields.append(T.StructField("ingested_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


RAW_SCHEMAS = {name: _schema(name) for name in RAW_COLUMNS}


class SchemaMismatch(ValueError):
    """A raw export does not carry its declared columns."""


def raw_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw export as declared: every business column as text.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``,
    comma-separated with a header line); by default CSV where only that is there. The export's own column list is
    checked first and a missing declared column fails the read instead of
    silently becoming NULL. Values are not trimmed or dropped; Parquet columns
    are only cast to their declared types, CSV fields are read as text.
    """
    schema = RAW_SCHEMAS[name]
    if fmt is None:
        only_csv = not path_exists(spark, raw_path(base_dir, name)) and path_exists(spark, raw_path(base_dir, name, "csv"))
        fmt = "csv" if only_csv else "parquet"
    if fmt == "csv":
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        header = reader.option("inferSchema", False).csv(raw_path(base_dir, name, fmt)).columns
        df = None
    else:
        df = spark.read.parquet(raw_path(base_dir, name, fmt))
        header = df.columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{name} lacks declared columns {missing}")
    if df is None:
        text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        df = reader.schema(text_schema).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            raw_path(base_dir, name, fmt)
        )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def columns_match(columns: list[str], name: str) -> bool:
    """True when ``columns`` are exactly the declared columns of export ``name``."""
    return set(columns) == {f.name for f in RAW_SCHEMAS[name].fields} and len(columns) == len(RAW_SCHEMAS[name].fields)


class RawExports:
    """The six raw exports of one load, each read (and its columns checked) on first use."""

    def __init__(self, readers: dict[str, Callable[[], DataFrame]]):
        self._readers = readers
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._readers[name]()
        return self._read[name]

    customers = property(lambda self: self.table("raw_customers"))
    email_campaigns = property(lambda self: self.table("raw_email_campaigns"))
    email_events = property(lambda self: self.table("raw_email_events"))
    transactions = property(lambda self: self.table("raw_transactions"))
    marketing_spend = property(lambda self: self.table("raw_marketing_spend"))
    web_sessions = property(lambda self: self.table("raw_web_sessions"))

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, fmt: str | None = None) -> RawExports:
        return cls({name: (lambda n=name: read_raw(spark, base_dir, n, fmt)) for name in RAW_COLUMNS})

    @classmethod
    def of(cls, frames: dict[str, DataFrame]) -> RawExports:
        """Wrap DataFrames already at hand (keys are raw export names)."""
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_COLUMNS}


def land_raw_exports(spark: SparkSession, base_dir: str, landing_dir: str) -> DataFrame:
    """Land the six raw exports unchanged as Parquet and report what was landed.

    Each export is read with its declared all-text schema (failing on a missing
    column), written as-is under ``landing_dir/<table>`` and counted from the
    landed files. Returns ``table_name, rows_read, columns_ok``.
    """
    rows = []
    for name in RAW_COLUMNS:
        exact = columns_match(spark.read.parquet(raw_path(base_dir, name)).columns, name)
        df = read_raw(spark, base_dir, name)
        target = f"{landing_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(target)
        landed = spark.read.parquet(target)
        rows.append(
            landed.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"), "rows_read", F.lit(exact).alias("columns_ok")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def control_totals(df: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, rows_read, filled_values, characters of every text column of the raw export ``name``.

    Totals taken before and after a transfer are equal when nothing was lost,
    cut or shifted between columns. Empty text counts as NULL. One pass over the data.
    """
    columns = RAW_COLUMNS[name]
    sums = df.agg(F.count(F.lit(1)).alias("rows_read"), *[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c) != "").alias("filled_values"),
                 F.coalesce(F.sum(F.char_length(c).cast("bigint")), F.lit(0)).alias("characters")).alias(c) for c in columns])
    return sums.select("rows_read", F.explode(F.array(*columns)).alias("total")).select(
        F.lit(name).alias("table_name"), "total.column_name", "rows_read", "total.filled_values", "total.characters")


def land_csv_exports(spark: SparkSession, csv_dir: str, landing_dir: str) -> DataFrame:
    """Land the six raw exports from CSV files as the Parquet exports that the loads read.

    Fields are read as text, exactly as written between the commas; quoted ones
    may hold commas, quotes and line breaks. Empty fields land as NULL. A header
    that lacks a declared column fails the run before anything of that export is
    written. Returns the control totals of what landed.
    """
    landed = []
    for name in RAW_COLUMNS:
        target = raw_path(landing_dir, name)
        df = read_raw(spark, csv_dir, name, "csv")
        text = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_COLUMNS[name]]
        df.select(*text, *[c for c in df.columns if c not in RAW_COLUMNS[name]]).write.mode("errorifexists").parquet(target)
        landed.append(control_totals(spark.read.parquet(target), name))
    return reduce(DataFrame.unionByName, landed)
