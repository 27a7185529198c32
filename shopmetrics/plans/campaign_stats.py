"""Per-campaign aggregates of e-mail events and orders.

Facts are aggregated per campaign before they meet the campaign table: the
aggregate is combined on the map side (one campaign holding a tenth of all
e-mails costs nothing extra), and joining two facts only after each is
reduced to one row per campaign avoids multiplying rows between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key


def is_delivered(status: Column) -> Column:
    return canon_key(status) == "delivered"


def is_email_purchase(order_status: Column, source_channel: Column) -> Column:
    return (canon_key(order_status) == "completed") & (canon_key(source_channel) == "email")


def campaign_event_stats(events: DataFrame) -> DataFrame:
    """Per campaign_id: sent, delivered, opened, clicked and unsubscribed e-mails.

    ``opened``/``clicked`` count every status; ``delivered_opened`` and
    ``delivered_clicked`` only delivered e-mails.
    """
    delivered = is_delivered(F.col("sent_status"))
    opened = F.col("opened") == 1
    clicked = F.col("clicked") == 1
    return events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_sent"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(opened).alias("opened"),
        F.count_if(clicked).alias("clicked"),
        F.count_if(F.col("unsubscribed") == 1).alias("unsubscribed"),
        F.count_if(delivered & opened).alias("delivered_opened"),
        F.count_if(delivered & clicked).alias("delivered_clicked"),
    )


def campaign_order_stats(transactions: DataFrame) -> DataFrame:
    """Per campaign_id (non-NULL): orders, revenue and completed e-mail purchases."""
    return (
        transactions.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("revenue").alias("revenue"),
            F.count_if(is_email_purchase(F.col("order_status"), F.col("source_channel"))).alias("purchases"),
        )
    )


def by_variant(per_campaign: DataFrame, campaigns: DataFrame, sums: list[str]) -> DataFrame:
    """Roll per-campaign counts up to the campaigns' A/B variants."""
    joined = per_campaign.join(campaigns.select("campaign_id", "variant"), "campaign_id")
    return joined.groupBy("variant").agg(*[F.sum(c).alias(c) for c in sums])
