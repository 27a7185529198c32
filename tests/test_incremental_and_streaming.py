"""Incremental and streaming loads end equal to the full loads, and replays change nothing."""

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import incremental
from shopmetrics.plans.campaign_stats import campaign_event_stats
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.raw import RawExports
from shopmetrics.sources.tables import batch_names, read_batches, write_batch
from shopmetrics.streaming import events as event_stream


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir)
    return raw, Warehouse.from_raw(spark, raw)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_in_batches(raw_df, run_one, batches=5):
    for until in incremental.arrival_cutoffs(raw_df, batches):
        run_one(until)
    return run_one(None)


def test_incremental_transactions_equal_full_load(spark, odd, scratch):
    raw, w = odd
    out = run_in_batches(
        raw.transactions,
        lambda u: incremental.incremental_load_transactions(spark, scratch, raw.transactions, w.customers, u),
    )
    assert same_rows(out, w.transactions)


def test_incremental_events_and_rerun(spark, odd, scratch):
    raw, w = odd
    out = run_in_batches(
        raw.email_events,
        lambda u: incremental.incremental_load_events(spark, scratch, raw.email_events, w.email_campaigns, w.customers, u),
    )
    assert same_rows(out, w.email_events)
    batches = batch_names(spark, scratch)
    again = incremental.incremental_load_events(spark, scratch, raw.email_events, w.email_campaigns, w.customers)
    assert batch_names(spark, scratch) == batches
    assert same_rows(again, w.email_events)


def test_incremental_sessions_equal_full_load(spark, odd, scratch):
    raw, w = odd
    out = run_in_batches(
        raw.web_sessions,
        lambda u: incremental.incremental_load_sessions(spark, scratch, raw.web_sessions, w.customers, u),
    )
    assert same_rows(out, w.website_sessions)


def test_incremental_spend_equal_full_load(spark, odd, scratch):
    raw, w = odd
    out = run_in_batches(raw.marketing_spend, lambda u: incremental.incremental_load_spend(spark, scratch, raw.marketing_spend, u))
    assert same_rows(out, w.marketing_spend)


def test_merging_the_same_rows_twice_changes_nothing(spark, odd):
    raw, w = odd
    rows = incremental.valid_transactions(raw.transactions)
    once = incremental.merge_transactions(rows)
    twice = incremental.merge_transactions(once.unionByName(rows.select(once.columns)))
    assert same_rows(once, twice)
    assert same_rows(incremental.transactions_from(twice, w.customers), w.transactions)


def test_event_stream_equals_load_and_survives_restart(spark, odd, odd_dir, scratch):
    _, w = odd
    out = event_stream.stream_load_email_events(spark, odd_dir, scratch, w.email_campaigns, w.customers)
    assert same_rows(out, w.email_events)
    loader = event_stream.EventBatchLoader(scratch, w.email_campaigns, w.customers)
    before = batch_names(spark, loader.log_dir)
    # Restart from the saved progress: nothing new arrives, nothing changes.
    again = event_stream.stream_load_email_events(spark, odd_dir, scratch, w.email_campaigns, w.customers)
    assert batch_names(spark, loader.log_dir) == before
    assert same_rows(again, w.email_events)
    # A replayed micro-batch (same id) is skipped.
    batch = spark.read.parquet(f"{odd_dir}/raw_email_events.parquet")
    loader(batch, int(before[-1]))
    assert batch_names(spark, loader.log_dir) == before


def test_engagement_stream_counts(spark, odd, odd_dir, scratch):
    _, w = odd
    out = event_stream.stream_campaign_engagement(spark, odd_dir, scratch, w.email_campaigns, w.customers)
    want = campaign_event_stats(w.email_events).select(event_stream.ENGAGEMENT_COLUMNS)
    assert same_rows(out, want)
    orphans = spark.read.parquet(f"{scratch}/orphan_events/*")
    assert orphans.count() > 0
    assert set(r.reason for r in orphans.select("reason").distinct().collect()) <= {"orphan_campaign", "orphan_customer"}


def test_a_replayed_later_batch_counts_once(spark, odd, scratch):
    raw, w = odd
    loader = event_stream.EventBatchLoader(scratch, w.email_campaigns, w.customers)
    cut = incremental.arrival_cutoffs(raw.email_events, 2)[0]
    first = raw.email_events.filter(F.col("ingested_at") <= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    second = raw.email_events.filter(F.col("ingested_at") > F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    loader(first, 0)
    loader(second, 1)
    loader(second, 1)
    assert len(batch_names(spark, loader.log_dir)) == 2
    counts = campaign_event_stats(loader.events(spark))
    assert same_rows(counts, campaign_event_stats(w.email_events))


def test_events_and_sessions_regain_a_customer_who_comes_later(spark, odd, scratch):
    raw, w = odd
    early = w.customers.where("customer_id % 2 = 0")
    events, sessions = f"{scratch}/events", f"{scratch}/sessions"
    first = incremental.incremental_load_events(spark, events, raw.email_events, w.email_campaigns, early)
    assert 0 < first.count() < w.email_events.count()
    assert same_rows(incremental.incremental_load_events(spark, events, raw.email_events, w.email_campaigns, w.customers), w.email_events)
    incremental.incremental_load_sessions(spark, sessions, raw.web_sessions, early)
    assert same_rows(incremental.incremental_load_sessions(spark, sessions, raw.web_sessions, w.customers), w.website_sessions)


def test_a_batch_is_written_once_and_a_half_written_one_again(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "n long")

    write_batch(rows(1, 2), scratch, "001")
    write_batch(rows(9), scratch, "001")
    # A run stopped while it wrote leaves a folder without the marker of a finished job.
    rows(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/v=002.stopped")
    assert batch_names(spark, scratch) == ["001"]
    write_batch(rows(3), scratch, "002")
    assert sorted(map(tuple, read_batches(spark, scratch).collect())) == [(1, "001"), (2, "001"), (3, "002")]
    assert [r.n for r in read_batches(spark, scratch, "002").collect()] == [3]
