"""Monthly and yearly trends of spend and revenue.

Facts are reduced to one row per month (or channel and year) before they are
joined; what reaches the joins and the month-over-month window is at most a
few hundred rows however large the facts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.functions.text import canon_key
from shopmetrics.params import DEFAULT_WINDOW, ReportWindow
from shopmetrics.plans.finance import _in_window
from shopmetrics.plans.warehouse import Warehouse


def ts_monthly(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend and revenue per calendar month with spend in the window."""
    spend = (
        w.marketing_spend.filter(_in_window("spend_date", window))
        .groupBy(F.date_format("spend_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("spend_amount").cast("decimal(30,2)").alias("total_spend"))
    )
    revenue = (
        w.transactions.filter(_in_window("transaction_date", window))
        .groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"))
    )
    return spend.join(revenue, "year_month", "left").select("year_month", "total_spend", "total_revenue")


def _pct_change(new, old):
    return ratio(new - old, old)


def ts_email_mom_yoy(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW, channel: str = "email") -> DataFrame:
    """E-mail spend and revenue by month for two years with MoM and YoY change.

    Sums are taken per (year, month) and pivoted on the two fixed years, so a
    month never mixes years. The month-over-month change compares each output
    row with the one before it (at most twelve rows).
    """
    y1, y2 = window.year_1, window.year_2
    years = [y1, y2]

    def monthly(df: DataFrame, date_col: str, key_col: str, value_col: str, prefix: str) -> DataFrame:
        scoped = df.filter(_in_window(date_col, window) & (canon_key(F.col(key_col)) == channel))
        return (
            scoped.withColumn("_year", F.year(date_col))
            .filter(F.col("_year").isin(years))
            .groupBy(F.month(date_col).alias("no_"))
            .agg(
                F.sum(F.when(F.col("_year") == y1, F.col(value_col))).cast("decimal(30,2)").alias(f"{prefix}_y1"),
                F.sum(F.when(F.col("_year") == y2, F.col(value_col))).cast("decimal(30,2)").alias(f"{prefix}_y2"),
            )
        )

    spend = monthly(w.marketing_spend, "spend_date", "channel", "spend_amount", "spend")
    revenue = monthly(w.transactions, "transaction_date", "source_channel", "revenue", "revenue")
    months = spend.join(revenue, "no_", "left")
    by_month = Window.orderBy("no_")
    c = F.col

    def mom(name: str):
        return _pct_change(c(name), F.lag(name, 1).over(by_month))

    return months.select(
        c("no_").cast("int").alias("no_"),
        F.date_format(F.make_date(F.lit(2000), c("no_"), F.lit(1)), "MMMM").alias("month_name"),
        "spend_y1",
        mom("spend_y1").alias("mom_spend_y1"),
        "spend_y2",
        mom("spend_y2").alias("mom_spend_y2"),
        "revenue_y1",
        mom("revenue_y1").alias("mom_revenue_y1"),
        "revenue_y2",
        mom("revenue_y2").alias("mom_revenue_y2"),
        _pct_change(c("spend_y2"), c("spend_y1")).alias("yoy_spend"),
        _pct_change(c("revenue_y2"), c("revenue_y1")).alias("yoy_revenue"),
    )


def ts_yearly_roas(w: Warehouse, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per channel and year: spend, revenue, ROAS and growth over the previous year."""
    spend = (
        w.marketing_spend.filter(_in_window("spend_date", window))
        .groupBy(canon_key(F.col("channel")).alias("channel"), F.year("spend_date").alias("year"))
        .agg(F.sum("spend_amount").cast("decimal(30,2)").alias("total_spend"))
    )
    revenue = (
        w.transactions.filter(_in_window("transaction_date", window))
        .groupBy(canon_key(F.col("source_channel")).alias("channel"), F.year("transaction_date").alias("year"))
        .agg(F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"))
    )
    both = spend.join(revenue, (spend.channel.eqNullSafe(revenue.channel)) & (spend.year == revenue.year), "full").select(
        F.coalesce(spend.channel, revenue.channel).alias("channel"),
        F.coalesce(spend.year, revenue.year).alias("year"),
        "total_spend",
        "total_revenue",
    )
    prev = both.select(
        F.col("channel").alias("_p_channel"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("total_spend").alias("_p_spend"),
        F.col("total_revenue").alias("_p_revenue"),
    )
    joined = both.join(
        prev, both.channel.eqNullSafe(prev._p_channel) & (both.year == prev._p_year), "left"
    )
    c = F.col
    return joined.select(
        "channel",
        c("year").cast("int").alias("year"),
        "total_spend",
        "total_revenue",
        ratio(c("total_revenue"), c("total_spend"), times=1).alias("roas"),
        _pct_change(c("total_spend"), c("_p_spend")).alias("spend_growth_pct"),
        _pct_change(c("total_revenue"), c("_p_revenue")).alias("revenue_growth_pct"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the loaded tables for the default window; tests compare with it.

MONTHLY_SQL = """
WITH s AS (SELECT strftime(spend_date, '%Y-%m') AS year_month, sum(spend_amount) AS total_spend FROM marketing_spend
           WHERE spend_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30' GROUP BY 1),
r AS (SELECT strftime(transaction_date, '%Y-%m') AS year_month, sum(revenue) AS total_revenue FROM transactions
      WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-30' GROUP BY 1)
SELECT year_month, total_spend, total_revenue FROM s LEFT JOIN r USING (year_month)
"""

REFERENCE_SQL = {"ts_monthly": MONTHLY_SQL}
