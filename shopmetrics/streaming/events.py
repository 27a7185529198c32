"""Continuous load of e-mail events, and per-campaign counts.

Each micro-batch is cleaned as the batch load does and kept as a folder of its
own; the events table is all of them, merged; so the result never depends on
arrival order, and an event whose campaign or customer comes later appears with
it. Rows without parents are also set aside in an orphan folder.

Every write is named after the micro-batch id; when Spark replays a batch after
a restart, the writes already complete are skipped, so nothing is lost or
applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.clean import EVENT_COLUMNS
from shopmetrics.operators.parents import with_parent_flag
from shopmetrics.plans.campaign_stats import campaign_event_stats
from shopmetrics.plans.incremental import events_from, merge_events, valid_events
from shopmetrics.sources.tables import new_version_name, read_batches, read_table, write_batch, write_version
from shopmetrics.streaming.source import raw_stream

ENGAGEMENT_COLUMNS = ["campaign_id", "total_sent", "delivered", "opened", "clicked", "unsubscribed"]


class EventBatchLoader:
    """``foreachBatch`` handler that adds one micro-batch of raw events."""

    def __init__(self, out_dir: str, campaigns: DataFrame, customers: DataFrame):
        self.out_dir = out_dir
        self.campaigns = campaigns.select("campaign_id")
        self.customers = customers.select("customer_id")
        self.log_dir = f"{out_dir}/email_event_log"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:010d}"
        write_batch(merge_events(valid_events(batch)), self.log_dir, name)
        write_batch(self._orphans(read_batches(spark, self.log_dir, name)), f"{self.out_dir}/orphan_events", name)

    def _orphans(self, events: DataFrame) -> DataFrame:
        flagged = with_parent_flag(events, "campaign_id", self.campaigns, "_has_campaign")
        flagged = with_parent_flag(flagged, "customer_id", self.customers, "_has_customer")
        reason = F.when(~F.col("_has_campaign"), "orphan_campaign").when(~F.col("_has_customer"), "orphan_customer")
        return flagged.select(*EVENT_COLUMNS, "ingested_at", reason.alias("reason")).where("reason is not null")

    def events(self, spark: SparkSession) -> DataFrame:
        """The events table as far as it has streamed."""
        return events_from(read_batches(spark, self.log_dir), self.campaigns, self.customers)


def run_event_stream(spark: SparkSession, raw_dir: str, out_dir: str, campaigns: DataFrame, customers: DataFrame) -> EventBatchLoader:
    """Process every raw event that has arrived, then stop (progress saved under ``out_dir``)."""
    loader = EventBatchLoader(out_dir, campaigns, customers)
    query = (
        raw_stream(spark, raw_dir, "raw_email_events")
        .writeStream.foreachBatch(loader)
        .option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader


def stream_load_email_events(
    spark: SparkSession, raw_dir: str, out_dir: str, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """The events table after the stream has taken in every arrived row."""
    return run_event_stream(spark, raw_dir, out_dir, campaigns, customers).events(spark)


def stream_campaign_engagement(
    spark: SparkSession, raw_dir: str, out_dir: str, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per-campaign e-mail counts after the stream has taken in every arrived row.

    The counts are written once per run, however many micro-batches it had:
    a late row can move an event to another campaign, so they come from the
    merged table.
    """
    loader = run_event_stream(spark, raw_dir, out_dir, campaigns, customers)
    version = new_version_name()
    write_version(campaign_event_stats(loader.events(spark)).select(ENGAGEMENT_COLUMNS), f"{out_dir}/campaign_engagement", version)
    return read_table(spark, f"{out_dir}/campaign_engagement", version)
