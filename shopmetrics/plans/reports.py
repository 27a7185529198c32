"""Run every analysis report over a refreshed warehouse and write each as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.params import DEFAULT_WINDOW, ReportWindow
from shopmetrics.plans import ab, eda, finance, segments, trends
from shopmetrics.plans.dq import union_all
from shopmetrics.plans.warehouse import Warehouse, refresh_warehouse
from shopmetrics.sources.tables import committed_in_run, new_version_name, read_table, write_version


def analysis_reports(window: ReportWindow = DEFAULT_WINDOW) -> dict[str, Callable[[Warehouse], DataFrame]]:
    """Every exploration, A/B, finance, trend and segment report, by name."""
    return {
        "eda_inventory": eda.eda_inventory,
        "eda_date_ranges": eda.eda_date_ranges,
        "eda_null_counts": eda.eda_null_counts,
        "eda_cardinality": eda.eda_cardinality,
        "eda_revenue_stats": eda.eda_revenue_stats,
        "eda_order_status": eda.eda_order_status,
        "eda_delivery_status": eda.eda_delivery_status,
        "eda_duplicates": eda.eda_duplicates,
        "eda_ab_balance": eda.eda_ab_balance,
        "eda_acquisition_mix": eda.eda_acquisition_mix,
        "eda_revenue_total": eda.eda_revenue_total,
        "eda_email_vs_other": eda.eda_email_vs_other,
        "ab_engagement": ab.ab_engagement,
        "ab_revenue": ab.ab_revenue,
        "ab_click_to_purchase": ab.ab_click_to_purchase,
        "ab_funnel": ab.ab_funnel,
        "ab_funnel_dropoff": ab.ab_funnel_dropoff,
        "ab_lift": ab.ab_lift,
        "ab_stage_winner": ab.ab_stage_winner,
        "fin_cac": lambda w: finance.fin_cac(w, window),
        "fin_cac_all_channels": lambda w: finance.fin_cac_all_channels(w, window),
        "fin_ltv_by_source": lambda w: finance.fin_ltv_by_source(w, window),
        "fin_ltv_cac": lambda w: finance.fin_ltv_cac(w, window),
        "fin_ltv_cac_band": lambda w: finance.fin_ltv_cac_band(w, window),
        "fin_roas": lambda w: finance.fin_roas(w, window),
        "fin_customers_by_type": finance.fin_customers_by_type,
        "ts_monthly": lambda w: trends.ts_monthly(w, window),
        "ts_email_mom_yoy": lambda w: trends.ts_email_mom_yoy(w, window),
        "ts_yearly_roas": lambda w: trends.ts_yearly_roas(w, window),
        "seg_campaign_ranking": segments.seg_campaign_ranking,
        "seg_campaign_top_n": segments.seg_campaign_top_n,
        "seg_customer_segments": segments.seg_customer_segments,
    }


def run_analysis_reports(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    run_id: str | None = None,
    window: ReportWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Refresh the warehouse, then compute and write every report.

    Reports read the written warehouse tables, whose file sizes let Spark
    broadcast the small ones (channels, campaigns) on its own. Each report is
    written as a new version of ``out_dir/reports/<name>``; a run restarted
    with the same ``run_id`` keeps the reports it already committed and
    computes only the rest. Returns ``report_name, row_count``.
    """
    run_id = run_id or new_version_name().split(".")[0]
    refresh_warehouse(spark, raw_dir, f"{out_dir}/warehouse", run_id)
    warehouse = Warehouse.read(spark, f"{out_dir}/warehouse")
    # Nine reports need the figures per campaign: they are computed once.
    figures = {}
    for name in ("event_stats", "order_stats"):
        figures_dir = f"{out_dir}/campaign_figures/{name}"
        version = committed_in_run(spark, figures_dir, run_id)
        if version is None:
            version = new_version_name(run_id)
            write_version(warehouse.table(name), figures_dir, version)
        figures[name] = read_table(spark, figures_dir, version)
    warehouse = warehouse.replaced(figures)
    counts = []
    for name, report in analysis_reports(window).items():
        report_dir = f"{out_dir}/reports/{name}"
        version = committed_in_run(spark, report_dir, run_id)
        if version is None:
            version = new_version_name(run_id)
            write_version(report(warehouse).repartition(1), report_dir, version)
        counts.append(
            read_table(spark, report_dir, version)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
        )
    return union_all(counts)
