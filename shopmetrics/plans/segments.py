"""Campaign rankings and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.functions.text import canon_key
from shopmetrics.plans.dq import union_all
from shopmetrics.plans.finance import _buyers_per_customer
from shopmetrics.plans.warehouse import Warehouse


def seg_campaign_ranking(w: Warehouse) -> DataFrame:
    """Campaigns with both e-mails and orders, ranked by revenue.

    The rank is a row number over the campaign list, which is one row per
    campaign (a dimension, not a fact), so ordering it in one task is cheap.
    """
    per_campaign = (
        w.event_stats
        .join(w.order_stats, "campaign_id")
        .join(w.email_campaigns.select("campaign_id", "campaign_name", "variant", "send_date"), "campaign_id")
    )
    c = F.col
    ranked = per_campaign.select(
        "campaign_id", "campaign_name", "variant", "send_date", "delivered",
        ratio(c("opened"), c("delivered")).alias("open_rate"),
        ratio(c("clicked"), c("opened")).alias("click_rate"),
        "purchases",
        c("revenue").cast("decimal(30,2)").alias("revenue"),
        ratio(c("revenue"), c("delivered"), scale=0, times=1).alias("revenue_per_email"),
    )
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("campaign_id"))
    return ranked.withColumn("rank_by_revenue", F.row_number().over(order).cast("int"))


TOP_N = 10
BOTTOM_N = 3


def seg_campaign_top_n(w: Warehouse, top_n: int = TOP_N, bottom_n: int = BOTTOM_N) -> DataFrame:
    """Top and bottom campaigns by revenue and top by revenue per delivered e-mail."""
    ranking = seg_campaign_ranking(w)
    cols = ["campaign_id", "campaign_name", "variant"]

    def listed(name: str, df: DataFrame, value: str, ascending: bool, n: int) -> DataFrame:
        v = F.col(value)
        top = df.filter(v.isNotNull()).orderBy(v.asc() if ascending else v.desc(), F.asc("campaign_id")).limit(n)
        order = Window.orderBy(v.asc() if ascending else v.desc(), F.asc("campaign_id"))
        return top.select(
            F.lit(name).alias("list"), F.row_number().over(order).cast("int").alias("position"), *cols,
            v.cast("double").alias("value"),
        )

    top_revenue = (
        ranking.filter(F.col("rank_by_revenue") <= top_n)
        .select(F.lit("top_revenue").alias("list"), F.col("rank_by_revenue").alias("position"), *cols,
                F.col("revenue").cast("double").alias("value"))
    )
    return union_all(
        [
            top_revenue,
            listed("bottom_revenue", ranking, "revenue", True, bottom_n),
            listed("top_revenue_per_email", ranking, "revenue_per_email", False, top_n),
        ]
    )


def seg_customer_segments(w: Warehouse) -> DataFrame:
    """Buyers, orders, revenue, LTV, order value and frequency per customer segment."""
    buyers = w.customers.select("customer_id", canon_key(F.col("customer_segment")).alias("_segment")).join(
        _buyers_per_customer(w.transactions), "customer_id"
    )
    per_segment = buyers.groupBy("_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("transactions"),
        F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"),
    )
    c = F.col
    shown = F.concat(F.upper(F.substring("_segment", 1, 1)), F.substring("_segment", 2, 1 << 30))
    return per_segment.select(
        shown.alias("customer_segment"), "customers", "transactions", "total_revenue",
        ratio(c("total_revenue"), c("customers"), times=1).alias("ltv"),
        ratio(c("total_revenue"), c("transactions"), times=1).alias("aov"),
        ratio(c("transactions"), c("customers"), times=1).alias("purchase_frequency"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the loaded tables; tests compare the reports with it.

CAMPAIGN_RANKING_SQL = """
WITH ev AS (
  SELECT campaign_id, count(*) FILTER (WHERE lower(trim(sent_status)) = 'delivered') AS delivered,
         count(*) FILTER (WHERE opened = 1) AS opened, count(*) FILTER (WHERE clicked = 1) AS clicked
  FROM email_events GROUP BY 1),
od AS (
  SELECT campaign_id, sum(revenue) AS revenue,
         count(*) FILTER (WHERE lower(trim(order_status)) = 'completed' AND lower(trim(source_channel)) = 'email') AS purchases
  FROM transactions WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, c.campaign_name, c.variant, c.send_date, ev.delivered,
       pct(ev.opened, ev.delivered) AS open_rate, pct(ev.clicked, ev.opened) AS click_rate,
       od.purchases, od.revenue, per0(od.revenue, ev.delivered) AS revenue_per_email,
       row_number() OVER (ORDER BY od.revenue DESC NULLS LAST, c.campaign_id) AS rank_by_revenue
FROM ev JOIN od USING (campaign_id) JOIN email_campaigns c USING (campaign_id)
"""

CUSTOMER_SEGMENTS_SQL = """
SELECT upper(substr(lower(trim(c.customer_segment)), 1, 1)) || substr(lower(trim(c.customer_segment)), 2) AS customer_segment,
       count(DISTINCT c.customer_id) AS customers, count(DISTINCT t.transaction_id) AS transactions,
       sum(t.revenue) AS total_revenue,
       per(sum(t.revenue), count(DISTINCT c.customer_id)) AS ltv,
       per(sum(t.revenue), count(DISTINCT t.transaction_id)) AS aov,
       per(count(DISTINCT t.transaction_id), count(DISTINCT c.customer_id)) AS purchase_frequency
FROM customers c JOIN transactions t USING (customer_id)
GROUP BY lower(trim(c.customer_segment))
"""

REFERENCE_SQL = {
    "seg_campaign_ranking": CAMPAIGN_RANKING_SQL,
    "seg_customer_segments": CUSTOMER_SEGMENTS_SQL,
}
