"""How often customers can be mailed before they stop responding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.profiles import delivered
from shopmetrics.plans.warehouse import Warehouse

RECENT_DAYS, MOST = 30, 10
RESPONSES = ["opened", "clicked", "unsubscribed"]


def email_frequency_effect(w: Warehouse, days: int = RECENT_DAYS) -> DataFrame:
    """Response by the number of e-mails that the customer got in the ``days`` days before; ``MOST`` stands for that many or more.

    E-mails are counted per customer and day first. So the running count goes
    over one row per day, however many e-mails a customer got. Others of the
    same day are not recent ones.
    """
    sent = w.email_campaigns.where("send_date is not null").select("campaign_id", "send_date")
    mail = w.email_events.where(delivered(w.email_events)).join(sent, "campaign_id")
    per_day = mail.groupBy("customer_id", "send_date").agg(
        count_rows().alias("emails"), *[F.count_if(F.col(c) == 1).alias(c) for c in RESPONSES])
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("send_date")).rangeBetween(-days, -1)
    recent = F.least(F.coalesce(F.sum("emails").over(before), F.lit(0)), F.lit(MOST)).cast("int")
    sums = [F.sum(c).alias(c) for c in ("emails", *RESPONSES)]
    # Per customer first, so that customers are counted without a distinct count.
    per_customer = per_day.withColumn("recent_emails", recent).groupBy("recent_emails", "customer_id").agg(*sums)
    return per_customer.groupBy("recent_emails").agg(count_rows().alias("customers"), *sums).select(
        "recent_emails", "emails", "customers", *RESPONSES,
        *[ratio(F.col(c), F.col("emails")).alias(name) for c, name in zip(RESPONSES, ("open_rate", "click_rate", "unsubscribe_rate"))])


# DuckDB SQL over the loaded tables; tests compare the report with it.
EMAIL_FREQUENCY_EFFECT_SQL = """
WITH mail AS (
  SELECT event_id, customer_id, send_date, opened, clicked, unsubscribed
  FROM email_events JOIN email_campaigns USING (campaign_id)
  WHERE lower(trim(sent_status)) = 'delivered' AND send_date IS NOT NULL),
counted AS (
  SELECT m.*, least(10, (SELECT count(*) FROM mail p WHERE p.customer_id = m.customer_id
                         AND p.send_date >= m.send_date - 30 AND p.send_date < m.send_date)) AS recent_emails
  FROM mail m)
SELECT recent_emails, count(*) AS emails, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE opened = 1) AS opened, count(*) FILTER (WHERE clicked = 1) AS clicked,
       count(*) FILTER (WHERE unsubscribed = 1) AS unsubscribed,
       pct(count(*) FILTER (WHERE opened = 1), count(*)) AS open_rate, pct(count(*) FILTER (WHERE clicked = 1), count(*)) AS click_rate,
       pct(count(*) FILTER (WHERE unsubscribed = 1), count(*)) AS unsubscribe_rate
FROM counted GROUP BY recent_emails
"""

REFERENCE_SQL = {"email_frequency_effect": EMAIL_FREQUENCY_EFFECT_SQL}
