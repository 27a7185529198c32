"""Acquisition cost, lifetime value and return on ad spend.

Channels are matched on ``canon_key`` (trimmed, lower-cased) so labels that
differ only in case or spacing meet. Facts are reduced per channel (or per
customer) before any join; the channel list is a fixed eight-row table and is
the only side ever broadcast on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.functions.text import canon_key
from shopmetrics.params import DEFAULT_WINDOW, ReportWindow
from shopmetrics.plans.warehouse import Warehouse


def _in_window(c: str, window: ReportWindow):
    return F.col(c).between(F.lit(window.start), F.lit(window.end))


def spend_by_channel(spend: DataFrame, window: ReportWindow | None = None) -> DataFrame:
    """Exact spend per channel key, optionally within a date window."""
    df = spend if window is None else spend.filter(_in_window("spend_date", window))
    return df.groupBy(canon_key(F.col("channel")).alias("channel")).agg(
        F.sum("spend_amount").cast("decimal(30,2)").alias("total_spend")
    )


def fin_cac(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend over new sign-ups per channel present on both sides."""
    signed_up = _in_window("signup_date", window)
    # customer_id is the table's key, so plain counts are distinct counts and
    # the aggregate needs no Expand.
    customers = w.customers.groupBy(canon_key(F.col("acquisition_source")).alias("channel")).agg(
        F.count(F.lit(1)).alias("customers_per_source"),
        F.count_if(signed_up).alias("new_customers"),
    )
    joined = spend_by_channel(w.marketing_spend).join(customers, "channel")
    return joined.select(
        "channel", "total_spend", "customers_per_source", "new_customers",
        ratio(F.col("total_spend"), F.col("new_customers"), times=1).alias("cac"),
    )


def fin_cac_all_channels(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Acquisition cost for each reference channel, free channels included."""
    new_customers = (
        w.customers.filter(_in_window("signup_date", window))
        .groupBy(canon_key(F.col("acquisition_source")).alias("channel_name"))
        .agg(F.count_distinct("customer_id").alias("total_customers"))
    )
    spend = spend_by_channel(w.marketing_spend).withColumnRenamed("channel", "channel_name")
    out = w.channels.select("channel_name").join(spend, "channel_name", "left").join(new_customers, "channel_name", "left")
    customers = F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint")
    return out.select(
        "channel_name", "total_spend", customers.alias("total_customers"),
        ratio(F.col("total_spend"), customers, times=1).alias("cac"),
    )


def _buyers_per_customer(transactions: DataFrame) -> DataFrame:
    """Orders and revenue per customer: one row per buyer, so no distinct counting later."""
    return transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def fin_ltv_by_source(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Buyers, orders, revenue, order value, frequency and revenue per buyer by acquisition source."""
    buyers = w.customers.filter(_in_window("signup_date", window)).select(
        "customer_id", canon_key(F.col("acquisition_source")).alias("acquisition_source")
    ).join(_buyers_per_customer(w.transactions), "customer_id")
    per_source = buyers.groupBy("acquisition_source").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("transactions"),
        F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"),
    )
    c = F.col
    return per_source.select(
        "acquisition_source", "customers", "transactions", "total_revenue",
        ratio(c("total_revenue"), c("transactions"), times=1).alias("aov"),
        ratio(c("transactions"), c("customers"), times=1).alias("purchase_freq"),
        ratio(c("total_revenue"), c("customers"), times=1).alias("ltv"),
    )


def fin_ltv_cac(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Lifetime value over acquisition cost per buyer, per reference channel."""
    ltv = fin_ltv_by_source(w, window).withColumnRenamed("acquisition_source", "channel")
    channels = w.channels.select(F.col("channel_name").alias("channel"))
    spend = spend_by_channel(w.marketing_spend)
    joined = ltv.join(F.broadcast(channels), "channel").join(spend, "channel", "left")
    cac = ratio(F.col("total_spend"), F.col("customers"), times=1)
    return joined.select("channel", "ltv", cac.alias("cac_per_buyer")).select(
        "channel", "ltv", "cac_per_buyer", ratio(F.col("ltv"), F.col("cac_per_buyer"), times=1).alias("ltv_to_cac")
    )


def ltv_cac_band(ratio_col) -> F.Column:
    """Health band of an LTV:CAC ratio."""
    return (
        F.when(ratio_col.isNull(), F.lit("no acquisition cost"))
        .when(ratio_col < 1, F.lit("losing money"))
        .when(ratio_col <= 3, F.lit("breakeven to moderate"))
        .when(ratio_col <= 5, F.lit("healthy"))
        .otherwise(F.lit("underinvesting"))
    )


def fin_ltv_cac_band(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return fin_ltv_cac(w, window).select("channel", "ltv_to_cac", ltv_cac_band(F.col("ltv_to_cac")).alias("band"))


def revenue_by_channel(transactions: DataFrame, window: ReportWindow | None = None) -> DataFrame:
    """Exact revenue per order source channel key (synonyms already folded at load)."""
    df = transactions if window is None else transactions.filter(_in_window("transaction_date", window))
    return df.groupBy(canon_key(F.col("source_channel")).alias("channel")).agg(
        F.sum("revenue").cast("decimal(30,2)").alias("total_revenue")
    )


def fin_roas(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Attributed revenue over spend in the window, per reference channel."""
    revenue = revenue_by_channel(w.transactions, window).withColumnRenamed("channel", "channel_name")
    spend = spend_by_channel(w.marketing_spend, window).withColumnRenamed("channel", "channel_name")
    out = w.channels.select("channel_name").join(revenue, "channel_name", "left").join(spend, "channel_name", "left")
    return out.select(
        "channel_name", "total_revenue", "total_spend",
        ratio(F.col("total_revenue"), F.col("total_spend"), times=1).alias("roas"),
    )


def fin_customers_by_type(w: Warehouse) -> DataFrame:
    """Customers by channel type (owned, paid, organic, or NULL when unmatched)."""
    types = w.channels.select(F.col("channel_name").alias("_key"), "channel_type")
    keyed = w.customers.select("customer_id", canon_key(F.col("acquisition_source")).alias("_key"))
    joined = keyed.join(F.broadcast(types), "_key", "left")
    total = w.customers.select(F.count_distinct("customer_id")).scalar()
    return joined.groupBy("channel_type").agg(F.count_distinct("customer_id").alias("customer_count")).select(
        "channel_type", "customer_count", ratio(F.col("customer_count"), total).alias("pct_of_total")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the loaded tables for the default window
# (2023-01-01 .. 2024-12-30); tests compare the reports with it.

CAC_SQL = """
WITH s AS (SELECT lower(trim(channel)) AS channel, sum(spend_amount) AS total_spend FROM marketing_spend GROUP BY 1),
c AS (SELECT lower(trim(acquisition_source)) AS channel, count(DISTINCT customer_id) AS customers_per_source,
             count(DISTINCT customer_id) FILTER (WHERE signup_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30') AS new_customers
      FROM customers GROUP BY 1)
SELECT channel, total_spend, customers_per_source, new_customers, per(total_spend, new_customers) AS cac
FROM s JOIN c USING (channel)
"""

CAC_ALL_CHANNELS_SQL = """
WITH s AS (SELECT lower(trim(channel)) AS k, sum(spend_amount) AS total_spend FROM marketing_spend GROUP BY 1),
c AS (SELECT lower(trim(acquisition_source)) AS k, count(DISTINCT customer_id) AS n FROM customers
      WHERE signup_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30' GROUP BY 1)
SELECT ch.channel_name, s.total_spend, coalesce(c.n, 0) AS total_customers, per(s.total_spend, coalesce(c.n, 0)) AS cac
FROM channels ch LEFT JOIN s ON s.k = ch.channel_name LEFT JOIN c ON c.k = ch.channel_name
"""

LTV_BY_SOURCE_SQL = """
SELECT lower(trim(c.acquisition_source)) AS acquisition_source, count(DISTINCT c.customer_id) AS customers,
       count(*) AS transactions, sum(t.revenue) AS total_revenue,
       per(sum(t.revenue), count(*)) AS aov, per(count(*), count(DISTINCT c.customer_id)) AS purchase_freq,
       per(sum(t.revenue), count(DISTINCT c.customer_id)) AS ltv
FROM customers c JOIN transactions t USING (customer_id)
WHERE c.signup_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30'
GROUP BY 1
"""

ROAS_SQL = """
WITH r AS (SELECT lower(trim(source_channel)) AS k, sum(revenue) AS total_revenue FROM transactions
           WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30' GROUP BY 1),
s AS (SELECT lower(trim(channel)) AS k, sum(spend_amount) AS total_spend FROM marketing_spend
      WHERE spend_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30' GROUP BY 1)
SELECT ch.channel_name, r.total_revenue, s.total_spend, per(r.total_revenue, s.total_spend) AS roas
FROM channels ch LEFT JOIN r ON r.k = ch.channel_name LEFT JOIN s ON s.k = ch.channel_name
"""

CUSTOMERS_BY_TYPE_SQL = """
SELECT ch.channel_type, count(DISTINCT c.customer_id) AS customer_count,
       pct(count(DISTINCT c.customer_id), (SELECT count(DISTINCT customer_id) FROM customers)) AS pct_of_total
FROM customers c LEFT JOIN channels ch ON ch.channel_name = lower(trim(c.acquisition_source))
GROUP BY 1
"""

REFERENCE_SQL = {
    "fin_cac": CAC_SQL,
    "fin_cac_all_channels": CAC_ALL_CHANNELS_SQL,
    "fin_ltv_by_source": LTV_BY_SOURCE_SQL,
    "fin_roas": ROAS_SQL,
    "fin_customers_by_type": CUSTOMERS_BY_TYPE_SQL,
}
