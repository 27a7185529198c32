"""Runnable jobs: one function per report or load, each ``(spark, raw_dir) -> DataFrame``.

``raw_dir`` is the folder holding the six raw exports
(``raw_customers.parquet`` ... ``raw_web_sessions.parquet``). Report jobs build
the warehouse lazily from the raw exports, so each job is one Spark plan from
raw files to result. Jobs that write (warehouse refresh, report run, exports,
quarantine, incremental and streaming loads) write under a fresh folder inside
the session's shared folder (``spark.checkpoint.dir``), or under ``target``, where
a later run goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.params import DEFAULT_WINDOW
from shopmetrics import streaming
from shopmetrics.plans import ab, attribution, baskets, cleaning, customers, dq, eda, export, finance, first_orders, identities, incremental, journeys, mail_frequency
from shopmetrics.plans import loads, next_orders, profiles, reports, revenue_forecast, segments, send_time, sessions, significance, single_load, spend_watch, trends, uncertainty
from shopmetrics.plans import update, uplift, visits
from shopmetrics.plans.warehouse import Warehouse, build_warehouse
from shopmetrics.plans.warehouse import refresh_warehouse as _refresh
from shopmetrics.session import new_run_dir
from shopmetrics.sources.raw import RawExports
from shopmetrics.sources.raw import land_csv_exports as _land_csv
from shopmetrics.sources.raw import land_raw_exports as _land
from shopmetrics.sources.tables import new_version_name, read_table, write_version


def _raw(spark: SparkSession, raw_dir: str) -> RawExports:
    return RawExports.read(spark, raw_dir)


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return build_warehouse(spark, raw_dir)


def _written_warehouse(spark: SparkSession, raw_dir: str, label: str = "warehouse", run_dir: str | None = None) -> Warehouse:
    """Load every table once into a fresh run folder and read the tables back.

    Jobs that consult several loaded tables many times (constraint checks,
    reconciliation, exports) then scan written files instead of recomputing
    each load, and its raw export, once per use.
    """
    run_dir = run_dir or new_run_dir(spark, label)
    _refresh(spark, raw_dir, f"{run_dir}/warehouse")
    return Warehouse.read(spark, f"{run_dir}/warehouse")


# ---------------------------------------------------------------- cleaning rules


def parse_multi_format_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.parse_multi_format_date(_raw(spark, raw_dir))


def clean_customer_email(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_customer_email(_raw(spark, raw_dir))


def clean_customer_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_customer_names(_raw(spark, raw_dir))


def clean_customer_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_customer_attributes(_raw(spark, raw_dir))


def clean_campaign_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_campaign_fields(_raw(spark, raw_dir))


def clean_event_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_event_fields(_raw(spark, raw_dir))


def clean_transaction_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_transaction_fields(_raw(spark, raw_dir))


def normalize_channel_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.normalize_channel_names(_raw(spark, raw_dir))


def clean_spend_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_spend_fields(_raw(spark, raw_dir))


def clean_session_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_session_fields(_raw(spark, raw_dir))


# ---------------------------------------------------------------- loads


def load_customers(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "customers")


def load_email_campaigns(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "email_campaigns")


def load_email_events(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "email_events")


def load_transactions(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "transactions")


def load_marketing_spend(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "marketing_spend")


def load_web_sessions(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return single_load.load_table(spark, raw_dir, target or new_run_dir(spark, "warehouse"), "website_sessions")


def land_raw_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _land(spark, raw_dir, new_run_dir(spark, "landing"))


def land_csv_exports(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return _land_csv(spark, raw_dir, target or new_run_dir(spark, "landing"))


def update_warehouse(spark: SparkSession, raw_dir: str, target: str | None = None, run_id: str | None = None) -> DataFrame:
    """Add the exports in ``raw_dir``, one batch named ``run_id``, to the warehouse in ``target``."""
    return update.update_warehouse(spark, _raw(spark, raw_dir), target or new_run_dir(spark, "warehouse"), run_id or new_version_name().split(".")[0])


def refresh_warehouse(spark: SparkSession, raw_dir: str, target: str | None = None, run_id: str | None = None) -> DataFrame:
    return _refresh(spark, raw_dir, target or new_run_dir(spark, "warehouse"), run_id)


# ---------------------------------------------------------------- data quality


def dq_missing_required(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_missing_required(_raw(spark, raw_dir))


def dq_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_value_profile(_raw(spark, raw_dir))


def dq_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_duplicate_keys(_raw(spark, raw_dir))


def dq_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_duplicate_rows(_raw(spark, raw_dir), new_run_dir(spark, "duplicate-rows"))


def dq_orphan_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_orphan_keys(_raw(spark, raw_dir), _written_parents(spark, raw_dir, new_run_dir(spark, "orphans")))


def dq_unparsed_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_unparsed_dates(_raw(spark, raw_dir))


def dq_bad_numbers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_bad_numbers(_raw(spark, raw_dir))


def dq_campaign_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_campaign_split(_raw(spark, raw_dir))


def dq_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_constraints(_written_warehouse(spark, raw_dir, "constraints"))


def dq_load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_load_reconciliation(_raw(spark, raw_dir), _written_warehouse(spark, raw_dir, "reconciliation"))


def dq_distinct_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dq.dq_distinct_pairs(_raw(spark, raw_dir))


def quarantine_rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "quarantine")
    parents = _written_parents(spark, raw_dir, run_dir)
    return dq.quarantine_rejected_rows(_raw(spark, raw_dir), parents, f"{run_dir}/rejected")


# ---------------------------------------------------------------- exploration


def eda_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_inventory(_wh(spark, raw_dir))


def eda_date_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_date_ranges(_wh(spark, raw_dir))


def eda_null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_null_counts(_wh(spark, raw_dir))


def eda_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_cardinality(_wh(spark, raw_dir))


def eda_revenue_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_revenue_stats(_wh(spark, raw_dir))


def eda_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_order_status(_wh(spark, raw_dir))


def eda_delivery_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_delivery_status(_wh(spark, raw_dir))


def eda_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_duplicates(_wh(spark, raw_dir))


def eda_ab_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_ab_balance(_wh(spark, raw_dir))


def eda_acquisition_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_acquisition_mix(_wh(spark, raw_dir))


def eda_revenue_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_revenue_total(_wh(spark, raw_dir))


def eda_email_vs_other(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.eda_email_vs_other(_wh(spark, raw_dir))


def approx_distinct_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return eda.approx_distinct_keys(_wh(spark, raw_dir))


# ---------------------------------------------------------------- A/B tests


def ab_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_engagement(_wh(spark, raw_dir))


def ab_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_revenue(_wh(spark, raw_dir))


def ab_click_to_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_click_to_purchase(_wh(spark, raw_dir))


def ab_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_funnel(_wh(spark, raw_dir))


def ab_funnel_dropoff(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_funnel_dropoff(_wh(spark, raw_dir))


def ab_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_lift(_wh(spark, raw_dir))


def ab_stage_winner(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ab.ab_stage_winner(_wh(spark, raw_dir))


# ---------------------------------------------------------------- finance


def fin_cac(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_cac(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_cac_all_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_cac_all_channels(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_ltv_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_ltv_by_source(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_ltv_cac(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_ltv_cac(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_ltv_cac_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_ltv_cac_band(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_roas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_roas(_wh(spark, raw_dir), DEFAULT_WINDOW)


def fin_customers_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return finance.fin_customers_by_type(_wh(spark, raw_dir))


# ---------------------------------------------------------------- trends and segments


def ts_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.ts_monthly(_wh(spark, raw_dir), DEFAULT_WINDOW)


def ts_email_mom_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.ts_email_mom_yoy(_wh(spark, raw_dir), DEFAULT_WINDOW)


def ts_yearly_roas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.ts_yearly_roas(_wh(spark, raw_dir), DEFAULT_WINDOW)


def seg_campaign_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.seg_campaign_ranking(_wh(spark, raw_dir))


def seg_campaign_top_n(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.seg_campaign_top_n(_wh(spark, raw_dir))


def seg_customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.seg_customer_segments(_wh(spark, raw_dir))


def session_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sessions.session_conversion(_wh(spark, raw_dir))


def campaign_attribution_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    return attribution.campaign_attribution_window(_wh(spark, raw_dir))


# ---------------------------------------------------------------- customers, visits and spend


def ab_test_significance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return significance.ab_test_significance(_wh(spark, raw_dir))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.cohort_retention(_wh(spark, raw_dir))


def build_mailing_list(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return customers.build_mailing_list(_wh(spark, raw_dir), target or new_run_dir(spark, "mailing"))


def merge_customer_identities(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    w = _wh(spark, raw_dir).write_once("customers", "email_events")
    return identities.merge_customer_identities(w, target or new_run_dir(spark, "identities"))


def build_customer_profiles(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return profiles.build_customer_profiles(_wh(spark, raw_dir), target or new_run_dir(spark, "profiles"))


def email_send_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return send_time.email_send_time(w.email_campaigns, loads.load_email_events(_raw(spark, raw_dir).email_events, w.email_campaigns, w.customers, keep_time=True))


def predict_next_orders(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    w = _wh(spark, raw_dir).write_once("customers", "email_campaigns", "email_events", "transactions", "website_sessions")
    return next_orders.predict_next_orders(w, target or new_run_dir(spark, "next-orders"))


def forecast_channel_revenue(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return revenue_forecast.forecast_channel_revenue(_wh(spark, raw_dir), target or new_run_dir(spark, "forecast"))


def measure_campaign_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return uplift.measure_campaign_uplift(_wh(spark, raw_dir).write_once("customers", "email_campaigns"))


def email_frequency_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mail_frequency.email_frequency_effect(_wh(spark, raw_dir))


def attribute_revenue_to_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    return visits.attribute_revenue_to_visits(_wh(spark, raw_dir))


def attribute_revenue_to_journeys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return journeys.attribute_revenue_to_journeys(_wh(spark, raw_dir))


def time_to_first_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return first_orders.time_to_first_order(_wh(spark, raw_dir))


def categories_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.categories_bought_together(_wh(spark, raw_dir))


def ab_revenue_uncertainty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return uncertainty.ab_revenue_uncertainty(_wh(spark, raw_dir))


def monitor_ad_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend_watch.monitor_ad_spend(_wh(spark, raw_dir))


# ---------------------------------------------------------------- report run and exports


def run_analysis_reports(spark: SparkSession, raw_dir: str, target: str | None = None, run_id: str | None = None) -> DataFrame:
    return reports.run_analysis_reports(spark, raw_dir, target or new_run_dir(spark, "reports"), run_id)


def export_clean_csv(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    run_dir = target or new_run_dir(spark, "export")
    return export.export_clean_csv(_written_warehouse(spark, raw_dir, run_dir=run_dir), f"{run_dir}/csv")


# ---------------------------------------------------------------- incremental and streaming loads
#
# With a target, an incremental job adds what has arrived since its last run.
# Without one, it replays the raw export as a series of arrivals: the
# ingestion span is cut into equal slices, each run merges one slice, and a
# final run with nothing new shows that a rerun changes nothing.

INCREMENTAL_RUNS = 4


def _written_parents(spark: SparkSession, raw_dir: str, run_dir: str) -> Warehouse:
    """Load customers and campaigns once and read them back from storage.

    Parent checks (orphan counts, the quarantine, incremental runs and stream
    micro-batches) then read written files, whose size lets Spark choose
    broadcast or shuffle joins, instead of recomputing both loads for every
    check, run or batch.
    """
    w = _wh(spark, raw_dir)
    tables = {}
    for name in ("customers", "email_campaigns"):
        version = new_version_name()
        write_version(w.table(name), f"{run_dir}/parents/{name}", version)
        tables[name] = read_table(spark, f"{run_dir}/parents/{name}", version)
    return Warehouse({name: (lambda df=df: df) for name, df in tables.items()})


def _incremental(raw: DataFrame, run_one, target: str | None) -> DataFrame:
    if not target:
        for until in incremental.arrival_cutoffs(raw, INCREMENTAL_RUNS):
            run_one(until)
    return run_one(None)


def incremental_load_transactions(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    state = target or new_run_dir(spark, "incremental-transactions")
    raw = _raw(spark, raw_dir)
    customers = _written_parents(spark, raw_dir, state).customers
    return _incremental(
        raw.transactions,
        lambda until: incremental.incremental_load_transactions(spark, state, raw.transactions, customers, until),
        target,
    )


def incremental_load_sessions(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    state = target or new_run_dir(spark, "incremental-sessions")
    raw = _raw(spark, raw_dir)
    customers = _written_parents(spark, raw_dir, state).customers
    return _incremental(
        raw.web_sessions,
        lambda until: incremental.incremental_load_sessions(spark, state, raw.web_sessions, customers, until),
        target,
    )


def incremental_load_spend(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    state = target or new_run_dir(spark, "incremental-spend")
    raw = _raw(spark, raw_dir)
    return _incremental(
        raw.marketing_spend,
        lambda until: incremental.incremental_load_spend(spark, state, raw.marketing_spend, until),
        target,
    )


def incremental_load_events(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    state = target or new_run_dir(spark, "incremental-events")
    raw = _raw(spark, raw_dir)
    w = _written_parents(spark, raw_dir, state)
    return _incremental(
        raw.email_events,
        lambda until: incremental.incremental_load_events(spark, state, raw.email_events, w.email_campaigns, w.customers, until),
        target,
    )


def stream_load_email_events(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    run_dir = target or new_run_dir(spark, "stream-events")
    w = _written_parents(spark, raw_dir, run_dir)
    return streaming.stream_load_email_events(spark, raw_dir, run_dir, w.email_campaigns, w.customers)


def stream_campaign_engagement(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    run_dir = target or new_run_dir(spark, "stream-engagement")
    w = _written_parents(spark, raw_dir, run_dir)
    return streaming.stream_campaign_engagement(spark, raw_dir, run_dir, w.email_campaigns, w.customers)


def stream_spend_daily(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return streaming.stream_spend_daily(spark, raw_dir, target or new_run_dir(spark, "stream-spend"))
