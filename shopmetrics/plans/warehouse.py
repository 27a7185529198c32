"""The warehouse: the seven loaded tables, built lazily or read back from storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.plans import loads
from shopmetrics.plans.campaign_stats import campaign_event_stats, campaign_order_stats
from shopmetrics.sources.channels import CHANNEL_SEED, build_channels, build_channels_raw
from shopmetrics.sources.raw import RawExports
from shopmetrics.sources.tables import committed_in_run, kept, new_version_name, read_table, write_version

# Load order: every parent before its children.
LOAD_ORDER = [
    "channels", "customers", "email_campaigns", "marketing_spend",
    "email_events", "transactions", "website_sessions",
]
# Raw export feeding each loaded table.
RAW_OF_TABLE = {
    "customers": "raw_customers",
    "email_campaigns": "raw_email_campaigns",
    "email_events": "raw_email_events",
    "transactions": "raw_transactions",
    "marketing_spend": "raw_marketing_spend",
    "website_sessions": "raw_web_sessions",
}


class Warehouse:
    """The seven warehouse tables, each built on first use.

    A table is either a lazy plan over the raw exports (``from_raw``) or the
    newest committed version in storage (``read``). Building a plan costs
    analysis time on the driver, so a report that needs two tables never pays
    for the other five.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = {
            "event_stats": lambda: campaign_event_stats(self.email_events),
            "order_stats": lambda: campaign_order_stats(self.transactions),
            **builders,
        }
        self._built: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    channels = property(lambda self: self.table("channels"))
    customers = property(lambda self: self.table("customers"))
    email_campaigns = property(lambda self: self.table("email_campaigns"))
    email_events = property(lambda self: self.table("email_events"))
    transactions = property(lambda self: self.table("transactions"))
    marketing_spend = property(lambda self: self.table("marketing_spend"))
    website_sessions = property(lambda self: self.table("website_sessions"))
    # Figures per campaign that many reports share.
    event_stats = property(lambda self: self.table("event_stats"))
    order_stats = property(lambda self: self.table("order_stats"))

    def replaced(self, tables: dict[str, DataFrame]) -> Warehouse:
        """The same warehouse, with some tables given."""
        return Warehouse({**self._builders, **{name: (lambda df=df: df) for name, df in tables.items()}})

    def write_once(self, *tables: str) -> Warehouse:
        """Write the named tables, parents first, and read them back from then on, also where other tables build on them."""
        for name in tables:
            self._built[name] = kept(self.table(name), name)
        return self

    @classmethod
    def from_raw(cls, spark: SparkSession, raw: RawExports) -> Warehouse:
        """Every table as a lazy plan over the raw exports; nothing runs yet."""
        w: Warehouse

        def builders() -> dict[str, Callable[[], DataFrame]]:
            return {
                "channels": lambda: build_channels(spark),
                "customers": lambda: loads.load_customers(raw.customers),
                "email_campaigns": lambda: loads.load_email_campaigns(raw.email_campaigns),
                "email_events": lambda: loads.load_email_events(raw.email_events, w.email_campaigns, w.customers),
                "transactions": lambda: loads.load_transactions(raw.transactions, w.customers),
                "marketing_spend": lambda: loads.load_marketing_spend(raw.marketing_spend),
                "website_sessions": lambda: loads.load_web_sessions(raw.web_sessions, w.customers),
            }

        w = cls(builders())
        return w

    @classmethod
    def read(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        """The newest committed version of every table under ``warehouse_dir``."""
        return cls({name: (lambda n=name: read_table(spark, f"{warehouse_dir}/{n}")) for name in LOAD_ORDER})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}


def build_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_raw(spark, RawExports.read(spark, raw_dir))


def refresh_warehouse(spark: SparkSession, raw_dir: str, warehouse_dir: str, run_id: str | None = None) -> DataFrame:
    """Load every table in dependency order and report staged and loaded rows.

    Each table is written as a new version of its folder and becomes visible
    only when complete. Children read their parents back from the version this
    run wrote, so the customer load runs once, not once per child. Calling
    again with the same ``run_id`` after a stop skips the tables that run
    already committed and redoes the rest with the same result.

    Returns ``table_name, raw_rows, loaded_rows``.
    """
    run_id = run_id or new_version_name().split(".")[0]
    raw = RawExports.read(spark, raw_dir)
    written: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        return written[name]

    builders = {
        "channels": lambda: build_channels(spark),
        "customers": lambda: loads.load_customers(raw.customers),
        "email_campaigns": lambda: loads.load_email_campaigns(raw.email_campaigns),
        "marketing_spend": lambda: loads.load_marketing_spend(raw.marketing_spend),
        "email_events": lambda: loads.load_email_events(raw.email_events, table("email_campaigns"), table("customers")),
        "transactions": lambda: loads.load_transactions(raw.transactions, table("customers")),
        "website_sessions": lambda: loads.load_web_sessions(raw.web_sessions, table("customers")),
    }
    for name in LOAD_ORDER:
        table_dir = f"{warehouse_dir}/{name}"
        version = committed_in_run(spark, table_dir, run_id)
        if version is None:
            version = new_version_name(run_id)
            write_version(builders[name](), table_dir, version)
        written[name] = read_table(spark, table_dir, version)

    rows = []
    for name in LOAD_ORDER:
        if name == "channels":
            raw_rows = F.lit(len(CHANNEL_SEED)).cast("bigint")
        else:
            raw_rows = raw.table(RAW_OF_TABLE[name]).select(F.count(F.lit(1))).scalar()
        rows.append(
            written[name]
            .agg(F.count(F.lit(1)).alias("loaded_rows"))
            .select(F.lit(name).alias("table_name"), raw_rows.cast("bigint").alias("raw_rows"), "loaded_rows")
        )
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    report_dir = f"{warehouse_dir}/_refresh_report"
    version = committed_in_run(spark, report_dir, run_id)
    if version is None:
        version = new_version_name(run_id)
        write_version(report.repartition(1), report_dir, version)
    return read_table(spark, report_dir, version)


__all__ = ["LOAD_ORDER", "Warehouse", "build_channels_raw", "build_warehouse", "refresh_warehouse"]
