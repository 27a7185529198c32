"""Incremental loads: add newly arrived raw rows to a loaded table.

Each run takes the raw rows whose ``ingested_at`` is after the last run's mark,
applies the keep rule of the full load and writes them as a batch named after
the new mark. The table is all batches, merged. Every conflict rule is a
maximum over the candidate rows and every total a sum, so the order of arrival
does not matter. Rows with unknown parents stay in their batch: when the parent
arrives, they appear, as in a full load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.parents import null_unknown_parent
from shopmetrics.plans import loads
from shopmetrics.operators.clean import EVENT_COLUMNS, SESSION_COLUMNS, TRANSACTION_COLUMNS
from shopmetrics.sources.tables import batch_names, read_batches, write_batch

_EPOCH = dt.datetime(1, 1, 1)


def _mark_to_text(mark: dt.datetime) -> str:
    """Microseconds since year 1, with leading zeros: such names sort by time."""
    return f"{((mark - _EPOCH) // dt.timedelta(microseconds=1)):020d}"


def _text_to_mark(text: str) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=int(text))


def _ntz(t: dt.datetime):
    """A wall-clock timestamp literal, compared with ``ingested_at`` without time-zone shifts."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def take_in(
    spark: SparkSession,
    log_dir: str,
    raw: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    until: dt.datetime | None = None,
) -> DataFrame:
    """Add what arrived since the last run as one batch and return the rows of all batches, not yet merged.

    ``prepare`` cleans raw rows and applies the keep rule; ``merge`` reduces
    them. ``until`` bounds the run's ingestion window (the default takes
    everything that has arrived). A batch is named after its latest arrival.
    """
    done = batch_names(spark, log_dir)
    batch = raw
    if done:
        batch = batch.filter(F.col("ingested_at") > _ntz(_text_to_mark(done[-1])))
    if until is not None:
        batch = batch.filter(F.col("ingested_at") <= _ntz(until))
    new_mark = batch.agg(F.max("ingested_at")).first()[0]
    if new_mark is not None:
        write_batch(merge(prepare(batch)), log_dir, _mark_to_text(new_mark))
    elif not done:  # nothing has ever arrived
        return merge(prepare(batch))
    return read_batches(spark, log_dir)


# ---------------------------------------------------------------- per table
#
# Batches hold one row per key and parents, also where a parent is unknown: it may
# come later. Parents are checked when the table is read.


def valid_transactions(raw: DataFrame) -> DataFrame:
    return loads.cleaned_transactions(raw).filter(F.col("reject_reason").isNull())


def merge_transactions(rows: DataFrame) -> DataFrame:
    return loads.keep_latest_transaction(rows, "customer_id")


def transactions_from(rows: DataFrame, customers: DataFrame) -> DataFrame:
    known = rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    return loads.keep_latest_transaction(known).select(TRANSACTION_COLUMNS)


def valid_events(raw: DataFrame) -> DataFrame:
    return loads.cleaned_events(raw).filter(F.col("reject_reason").isNull())


def merge_events(rows: DataFrame) -> DataFrame:
    return loads.keep_latest_event(rows, "campaign_id", "customer_id")


def events_from(rows: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    known = rows.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").join(customers.select("customer_id"), "customer_id", "left_semi")
    return loads.keep_latest_event(known).select(EVENT_COLUMNS)


def valid_sessions(raw: DataFrame) -> DataFrame:
    return loads.cleaned_sessions(raw).filter(F.col("reject_reason").isNull())


def merge_sessions(rows: DataFrame) -> DataFrame:
    return loads.keep_latest_session(rows, "customer_id")


def sessions_from(rows: DataFrame, customers: DataFrame) -> DataFrame:
    resolved = null_unknown_parent(rows, "customer_id", customers.select("customer_id"))
    return loads.keep_latest_session(resolved).select(SESSION_COLUMNS)


def prepare_spend(raw: DataFrame) -> DataFrame:
    return loads.spend_partial_sums(loads.cleaned_spend(raw).filter(F.col("reject_reason").isNull()))


def merge_spend(sums: DataFrame) -> DataFrame:
    """Add partial sums of the same (spend_date, channel)."""
    return sums.groupBy("spend_date", "channel").agg(
        F.sum("spend_amount").cast("decimal(20,2)").alias("spend_amount"),
        F.sum("impressions_sum").cast("decimal(25,1)").alias("impressions_sum"),
        F.sum("clicks_sum").cast("decimal(25,1)").alias("clicks_sum"),
        F.sum("conversions_sum").cast("decimal(25,1)").alias("conversions_sum"),
    )


def incremental_load_transactions(
    spark: SparkSession, log_dir: str, raw: DataFrame, customers: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    return transactions_from(take_in(spark, log_dir, raw, valid_transactions, merge_transactions, until), customers)


def incremental_load_events(
    spark: SparkSession,
    log_dir: str,
    raw: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    until: dt.datetime | None = None,
) -> DataFrame:
    return events_from(take_in(spark, log_dir, raw, valid_events, merge_events, until), campaigns, customers)


def incremental_load_sessions(
    spark: SparkSession, log_dir: str, raw: DataFrame, customers: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    return sessions_from(take_in(spark, log_dir, raw, valid_sessions, merge_sessions, until), customers)


def incremental_load_spend(spark: SparkSession, log_dir: str, raw: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    return loads.spend_from_partial_sums(merge_spend(take_in(spark, log_dir, raw, prepare_spend, merge_spend, until)))


def arrival_cutoffs(raw: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches`` ingestion-time bounds splitting the arrival span evenly (last = latest arrival)."""
    lo, hi = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]
