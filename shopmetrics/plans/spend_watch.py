"""Daily watch of each ad channel's cost and response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.plans.warehouse import Warehouse

USUAL_DAYS, LEAST_DAYS, ALERT_AT = 28, 7, 3


def monitor_ad_spend(w: Warehouse) -> DataFrame:
    """Per day and channel: response rates, the usual spend and an alert if the day lies far outside it.

    The usual range comes from the latest ``USUAL_DAYS`` earlier days that have
    an amount. Such days are numbered, so that a range of numbers picks them
    however many days lie between. The loaded table has one row per day and
    channel, so a channel's window stays small.
    """
    c, by_day = F.col, Window.partitionBy("channel").orderBy("spend_date")
    numbered = w.marketing_spend.withColumn("_n", F.count("spend_amount").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    usual = Window.partitionBy("channel").orderBy("_n").rangeBetween(-USUAL_DAYS, -1)
    amount = c("spend_amount")
    seen = numbered.select(
        "*", F.count(amount).over(usual).alias("_days"), F.sum(amount).over(usual).cast("double").alias("_sum"),
        F.stddev_pop(amount.cast("double")).over(usual).alias("_spread"), (F.min(amount).over(usual) < F.max(amount).over(usual)).alias("_varies"))
    enough = c("_days") >= LEAST_DAYS
    usual_spend = F.when(enough, c("_sum") / c("_days"))
    deviation = F.when(enough & c("_varies"), (amount.cast("double") - usual_spend) / c("_spread"))

    def per(top: str, bottom: str):
        return F.when(c(bottom) != 0, c(top).cast("double") / c(bottom))

    return seen.select(
        "spend_date", "channel", "spend_amount", (per("clicks", "impressions") * 100).alias("click_through_rate"),
        per("spend_amount", "clicks").alias("cost_per_click"), per("spend_amount", "conversions").alias("cost_per_conversion"),
        usual_spend.alias("usual_spend"), deviation.alias("deviation"), F.coalesce(F.abs(deviation) > ALERT_AT, F.lit(False)).alias("alert"))


# DuckDB SQL over the loaded tables; tests compare the report with it.
MONITOR_AD_SPEND_SQL = """
WITH past AS (
  SELECT d.spend_date, d.channel, p.spend_amount AS amount,
         row_number() OVER (PARTITION BY d.spend_date, d.channel ORDER BY p.spend_date DESC) AS back
  FROM marketing_spend d JOIN marketing_spend p ON p.channel = d.channel AND p.spend_date < d.spend_date AND p.spend_amount IS NOT NULL),
usual AS (
  SELECT spend_date, channel, avg(amount::DOUBLE) AS mean, CASE WHEN min(amount) < max(amount) THEN stddev_pop(amount::DOUBLE) END AS spread
  FROM past WHERE back <= 28 GROUP BY ALL HAVING count(*) >= 7)
SELECT spend_date, channel, spend_amount, clicks / nullif(impressions, 0) * 100 AS click_through_rate,
       spend_amount::DOUBLE / nullif(clicks, 0) AS cost_per_click, spend_amount::DOUBLE / nullif(conversions, 0) AS cost_per_conversion,
       mean AS usual_spend, (spend_amount::DOUBLE - mean) / spread AS deviation,
       coalesce(abs((spend_amount::DOUBLE - mean) / spread) > 3, false) AS alert
FROM marketing_spend LEFT JOIN usual USING (spend_date, channel)
"""

REFERENCE_SQL = {"monitor_ad_spend": MONITOR_AD_SPEND_SQL}
