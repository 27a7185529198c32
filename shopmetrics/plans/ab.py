"""A/B test reports: engagement, revenue, click-to-purchase and the funnel per variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.plans.campaign_stats import by_variant
from shopmetrics.plans.warehouse import Warehouse


def _event_side(w: Warehouse) -> DataFrame:
    return by_variant(
        w.event_stats,
        w.email_campaigns,
        ["total_sent", "delivered", "opened", "clicked", "delivered_opened", "delivered_clicked"],
    )


def _order_side(w: Warehouse) -> DataFrame:
    return by_variant(w.order_stats, w.email_campaigns, ["transactions", "revenue", "purchases"])


def ab_engagement(w: Warehouse) -> DataFrame:
    """Delivered e-mails per variant with opens, clicks and their rates."""
    e = _event_side(w).filter(F.col("delivered") > 0)
    return e.select(
        "variant",
        F.col("delivered").alias("delivered_cnt"),
        F.col("delivered_opened").alias("opened_cnt"),
        F.col("delivered_clicked").alias("clicked_cnt"),
        ratio(F.col("delivered_opened"), F.col("delivered")).alias("open_rate"),
        ratio(F.col("delivered_clicked"), F.col("delivered")).alias("click_rate"),
        ratio(F.col("delivered_clicked"), F.col("delivered_opened")).alias("ctor"),
    )


def ab_revenue(w: Warehouse) -> DataFrame:
    """Attributed orders and revenue per variant, per delivered e-mail and per click."""
    joined = _event_side(w).join(_order_side(w), "variant")
    return joined.select(
        "variant",
        F.col("transactions").alias("total_transactions"),
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        ratio(F.col("revenue"), F.col("delivered"), times=1).alias("revenue_per_delivered"),
        ratio(F.col("revenue"), F.col("clicked"), times=1).alias("revenue_per_click"),
    )


def ab_click_to_purchase(w: Warehouse) -> DataFrame:
    """Clicks, attributed orders and orders per hundred clicks, per variant."""
    joined = _event_side(w).join(_order_side(w), "variant")
    return joined.select(
        "variant",
        F.col("clicked").alias("total_clicks"),
        F.col("transactions").alias("total_transactions"),
        ratio(F.col("transactions"), F.col("clicked")).alias("click_to_purchase_rate"),
    )


FUNNEL_STAGES = ["sent_to_delivered", "delivered_to_opened", "opened_to_clicked", "clicked_to_purchased"]


def ab_funnel(w: Warehouse) -> DataFrame:
    """Sent -> delivered -> opened -> clicked -> purchased per variant, with step rates."""
    joined = _event_side(w).join(_order_side(w), "variant")
    c = F.col
    return joined.select(
        "variant",
        c("total_sent"),
        c("delivered"),
        ratio(c("delivered"), c("total_sent")).alias("sent_to_delivered"),
        c("opened"),
        ratio(c("opened"), c("delivered")).alias("delivered_to_opened"),
        c("clicked"),
        ratio(c("clicked"), c("opened")).alias("opened_to_clicked"),
        c("purchases"),
        ratio(c("purchases"), c("clicked")).alias("clicked_to_purchased"),
        ratio(c("purchases"), c("total_sent")).alias("overall_conversion"),
    )


def ab_funnel_dropoff(w: Warehouse) -> DataFrame:
    """Share lost at each funnel step (100 minus the step rate) per variant."""
    long = ab_funnel(w).select("variant", *FUNNEL_STAGES).unpivot("variant", FUNNEL_STAGES, "stage", "rate")
    return long.select(
        "variant",
        "stage",
        "rate",
        (F.lit(100).cast("decimal(5,0)") - F.col("rate").cast("decimal(12,2)")).cast("double").alias("dropoff"),
    )


def _a_and_b(df: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per metric with variant A's and B's values side by side."""
    spark: SparkSession = df.sparkSession
    names = spark.createDataFrame([(i, m) for i, m in enumerate(metrics)], "ord int, metric string")
    long = df.filter(F.col("variant").isin("A", "B")).unpivot("variant", metrics, "metric", "value")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("variant") == "A", F.col("value"))).alias("a_value"),
        F.max(F.when(F.col("variant") == "B", F.col("value"))).alias("b_value"),
    )
    return names.join(wide, "metric", "left").orderBy("ord").drop("ord")


def ab_lift(w: Warehouse) -> DataFrame:
    """Relative lift of B over A in open rate, click rate and click-to-open rate."""
    sides = _a_and_b(ab_engagement(w), ["open_rate", "click_rate", "ctor"])
    a = F.col("a_value").cast("decimal(12,2)")
    b = F.col("b_value").cast("decimal(12,2)")
    return sides.select("metric", "a_value", "b_value", ratio(b - a, a, scale=1).alias("lift_pct"))


def ab_stage_winner(w: Warehouse) -> DataFrame:
    """Which variant has the higher rate at each funnel stage."""
    sides = _a_and_b(ab_funnel(w), [*FUNNEL_STAGES, "overall_conversion"])
    a, b = F.col("a_value"), F.col("b_value")
    winner = F.when(a.isNull() | b.isNull(), F.lit(None)).when(a > b, "A").when(b > a, "B").otherwise("tie")
    return sides.select(F.col("metric").alias("stage"), a.alias("a_rate"), b.alias("b_rate"), winner.alias("winner"))


__all__ = [
    "ab_click_to_purchase", "ab_engagement", "ab_funnel", "ab_funnel_dropoff", "ab_lift", "ab_revenue",
    "ab_stage_winner",
]


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the loaded tables; tests compare the reports with it.

_EVENT_SIDE_SQL = """
ev AS (
  SELECT c.variant, count(*) AS total_sent,
         count(*) FILTER (WHERE lower(trim(e.sent_status)) = 'delivered') AS delivered,
         count(*) FILTER (WHERE e.opened = 1) AS opened,
         count(*) FILTER (WHERE e.clicked = 1) AS clicked,
         count(*) FILTER (WHERE lower(trim(e.sent_status)) = 'delivered' AND e.opened = 1) AS d_opened,
         count(*) FILTER (WHERE lower(trim(e.sent_status)) = 'delivered' AND e.clicked = 1) AS d_clicked
  FROM email_events e JOIN email_campaigns c USING (campaign_id) GROUP BY c.variant),
od AS (
  SELECT c.variant, count(*) AS transactions, sum(t.revenue) AS revenue,
         count(*) FILTER (WHERE lower(trim(t.order_status)) = 'completed' AND lower(trim(t.source_channel)) = 'email') AS purchases
  FROM transactions t JOIN email_campaigns c USING (campaign_id) GROUP BY c.variant)
"""

ENGAGEMENT_SQL = "WITH " + _EVENT_SIDE_SQL + """
SELECT variant, delivered AS delivered_cnt, d_opened AS opened_cnt, d_clicked AS clicked_cnt,
       pct(d_opened, delivered) AS open_rate, pct(d_clicked, delivered) AS click_rate, pct(d_clicked, d_opened) AS ctor
FROM ev WHERE delivered > 0
"""

REVENUE_SQL = "WITH " + _EVENT_SIDE_SQL + """
SELECT variant, transactions AS total_transactions, revenue AS total_revenue,
       per(revenue, delivered) AS revenue_per_delivered, per(revenue, clicked) AS revenue_per_click
FROM ev JOIN od USING (variant)
"""

CLICK_TO_PURCHASE_SQL = "WITH " + _EVENT_SIDE_SQL + """
SELECT variant, clicked AS total_clicks, transactions AS total_transactions,
       pct(transactions, clicked) AS click_to_purchase_rate
FROM ev JOIN od USING (variant)
"""

FUNNEL_SQL = "WITH " + _EVENT_SIDE_SQL + """
SELECT variant, total_sent, delivered, pct(delivered, total_sent) AS sent_to_delivered,
       opened, pct(opened, delivered) AS delivered_to_opened, clicked, pct(clicked, opened) AS opened_to_clicked,
       purchases, pct(purchases, clicked) AS clicked_to_purchased, pct(purchases, total_sent) AS overall_conversion
FROM ev JOIN od USING (variant)
"""

REFERENCE_SQL = {
    "ab_engagement": ENGAGEMENT_SQL,
    "ab_revenue": REVENUE_SQL,
    "ab_click_to_purchase": CLICK_TO_PURCHASE_SQL,
    "ab_funnel": FUNNEL_SQL,
}
