"""Which e-mail campaigns brought orders that would not have come anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.profiles import delivered
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept

DAYS = 7


def orders_around(transactions: DataFrame, send_dates: DataFrame, days: int) -> DataFrame:
    """customer_id, send_date, before, after: a customer's orders in the ``days`` days before each send date and from it on.

    Orders are counted per customer and day, then each count is carried to the
    send dates within reach. This makes an equi-join of what would be a join
    on a range of dates.
    """
    daily = transactions.where("transaction_date is not null").groupBy("customer_id", "transaction_date").agg(count_rows().alias("n"))
    carried = daily.select("customer_id", "transaction_date", "n", F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("ahead")).select(
        "customer_id", F.date_add("transaction_date", F.col("ahead")).alias("send_date"), "n", "ahead").join(send_dates, "send_date", "left_semi")
    side = lambda here: F.sum(F.when(here, F.col("n")).otherwise(0))
    return carried.groupBy("customer_id", "send_date").agg(side(F.col("ahead") > 0).alias("before"), side(F.col("ahead") <= 0).alias("after"))


def measure_campaign_uplift(w: Warehouse, days: int = DAYS) -> DataFrame:
    """Per campaign, how much more its recipients' orders changed than those of all other customers (difference in differences).

    A recipient counts once, however often the campaign was delivered to them.
    Campaigns without a send date or a recipient are left out.
    """
    sent = w.email_campaigns.where("send_date is not null").select("campaign_id", "send_date")
    around = kept(orders_around(w.transactions, sent.select("send_date").distinct(), days), "orders-around")
    got_mail = w.email_events.where(delivered(w.email_events)).join(sent, "campaign_id").select("campaign_id", "send_date", "customer_id").distinct()
    orders = lambda side: F.coalesce(F.sum(side), F.lit(0))
    recipients = got_mail.join(around, ["customer_id", "send_date"], "left").groupBy("campaign_id", "send_date").agg(
        count_rows().alias("recipients"), orders("before").alias("orders_before"), orders("after").alias("orders_after"))
    everyone = around.groupBy("send_date").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
    compared = recipients.join(everyone, "send_date", "left").fillna(0, ["all_before", "all_after"]).select(
        "campaign_id", "recipients", (w.customers.select(count_rows()).scalar() - F.col("recipients")).alias("others"), "orders_before", "orders_after",
        (F.col("all_before") - F.col("orders_before")).alias("others_before"), (F.col("all_after") - F.col("orders_after")).alias("others_after"))
    # Over a common denominator, so that the quotient is rounded once.
    change = F.expr("cast(orders_after - orders_before as decimal(20,0)) * others - cast(recipients as decimal(20,0)) * (others_after - others_before)")
    return compared.withColumn("extra_orders", ratio(change, F.col("others"), times=1))


# DuckDB SQL over the loaded tables; tests compare the report with it.
MEASURE_CAMPAIGN_UPLIFT_SQL = """
WITH got AS (
  SELECT DISTINCT campaign_id, send_date, customer_id FROM email_campaigns JOIN email_events USING (campaign_id)
  WHERE lower(trim(sent_status)) = 'delivered' AND send_date IS NOT NULL),
sizes AS (SELECT campaign_id, send_date, count(*) AS recipients, (SELECT count(*) FROM customers) - count(*) AS others FROM got GROUP BY ALL),
near AS (
  SELECT s.campaign_id, t.transaction_date < s.send_date AS early, g.customer_id IS NOT NULL AS mailed
  FROM sizes s JOIN transactions t ON t.transaction_date BETWEEN s.send_date - 7 AND s.send_date + 6
  LEFT JOIN got g ON g.campaign_id = s.campaign_id AND g.customer_id = t.customer_id),
sums AS (
  SELECT s.campaign_id, recipients, others, count(*) FILTER (WHERE mailed AND early) AS orders_before, count(*) FILTER (WHERE mailed AND NOT early) AS orders_after,
         count(*) FILTER (WHERE NOT mailed AND early) AS others_before, count(*) FILTER (WHERE NOT mailed AND NOT early) AS others_after
  FROM sizes s LEFT JOIN near USING (campaign_id) GROUP BY ALL)
SELECT *, half_up_ratio((orders_after - orders_before) * others - recipients * (others_after - others_before), others, 2, 1) AS extra_orders FROM sums
"""

REFERENCE_SQL = {"measure_campaign_uplift": MEASURE_CAMPAIGN_UPLIFT_SQL}
