"""Bring all tables of a warehouse up to date with each batch of newly arrived exports.

The warehouse folder holds, per table, the valid rows of every batch. A table
is all of them merged by the rules of its full load, which never depend on the
order of arrival; an event or order whose customer or campaign is still unknown
stays in its batch and appears once the parent has come.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.clean import CAMPAIGN_COLUMNS, CUSTOMER_COLUMNS
from shopmetrics.plans import incremental, loads
from shopmetrics.plans.dq import count_rows, union_all
from shopmetrics.plans.warehouse import LOAD_ORDER, RAW_OF_TABLE, Warehouse
from shopmetrics.sources.channels import build_channels
from shopmetrics.sources.raw import RawExports
from shopmetrics.sources.tables import batch_names, read_batches, write_batch


class Arrivals(NamedTuple):
    """How a table takes in raw rows, and how it merges what several batches brought."""

    prepare: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


ARRIVALS = {
    "customers": Arrivals(loads.load_customers, lambda rows: loads.keep_smallest_customer(rows.select(CUSTOMER_COLUMNS))),
    "email_campaigns": Arrivals(loads.load_email_campaigns, lambda rows: loads.keep_smallest_campaign(rows.select(CAMPAIGN_COLUMNS))),
    "marketing_spend": Arrivals(incremental.prepare_spend, incremental.merge_spend),
    "email_events": Arrivals(incremental.valid_events, incremental.merge_events),
    "transactions": Arrivals(incremental.valid_transactions, incremental.merge_transactions),
    "website_sessions": Arrivals(incremental.valid_sessions, incremental.merge_sessions),
}
# Their loads keep no row without a known customer.
ALWAYS_WITH_CUSTOMER = {"customers", "email_events", "transactions"}
# Parents come before their children, as in a full load.
TABLES = [table for table in LOAD_ORDER if table in ARRIVALS]


def updated_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """The tables as far as their batches have arrived, merged when they are read."""
    rows = lambda table: read_batches(spark, f"{warehouse_dir}/{table}")
    merged = lambda table: ARRIVALS[table].merge(rows(table))
    w = Warehouse({
        "channels": lambda: build_channels(spark),
        "customers": lambda: merged("customers"),
        "email_campaigns": lambda: merged("email_campaigns"),
        "marketing_spend": lambda: loads.spend_from_partial_sums(merged("marketing_spend")),
        "email_events": lambda: incremental.events_from(rows("email_events"), w.email_campaigns, w.customers),
        "transactions": lambda: incremental.transactions_from(rows("transactions"), w.customers),
        "website_sessions": lambda: incremental.sessions_from(rows("website_sessions"), w.customers),
    })
    return w


def update_warehouse(spark: SparkSession, arrived: RawExports, warehouse_dir: str, batch: str) -> DataFrame:
    """Add the raw rows of one batch to every table under ``warehouse_dir`` and report the tables after it.

    ``batch`` names the batch. A table that already has it is left alone, so a
    run stopped between two tables goes on where it was, and a batch given
    again changes nothing: its report is returned as it was written. Returns
    table_name, arrived_rows (raw), loaded_rows and customer_rows (rows with a
    customer; NULL for tables without one).
    """
    report_dir = f"{warehouse_dir}/_update_report"
    if batch not in batch_names(spark, report_dir):
        for table in TABLES:
            take_in = ARRIVALS[table]
            write_batch(take_in.merge(take_in.prepare(arrived.table(RAW_OF_TABLE[table]))), f"{warehouse_dir}/{table}", batch)
        # All children are checked against these two.
        w = updated_warehouse(spark, warehouse_dir).write_once("customers", "email_campaigns")
        write_batch(union_all([_table_report(w, arrived, table) for table in TABLES]).coalesce(1), report_dir, batch)
    return read_batches(spark, report_dir, batch).drop("batch")


def _table_report(w: Warehouse, arrived: RawExports, table: str) -> DataFrame:
    loaded = w.table(table)
    if table in ALWAYS_WITH_CUSTOMER:  # counting rows needs their keys only, not which of several rows is kept
        with_customer = count_rows()
    else:
        with_customer = F.count("customer_id") if "customer_id" in loaded.columns else F.lit(None).cast("bigint")
    return loaded.agg(count_rows().alias("loaded_rows"), with_customer.alias("customer_rows")).select(
        F.lit(table).alias("table_name"), arrived.table(RAW_OF_TABLE[table]).select(count_rows()).scalar().alias("arrived_rows"), "loaded_rows", "customer_rows")
