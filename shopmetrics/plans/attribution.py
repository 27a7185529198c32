"""Last-click attribution of orders to e-mail campaigns.

An order is credited to the campaign of its customer's latest e-mail click
on the order day or in the ``window_days`` days before it. Orders carry a
date, not a time, so every click on the order day counts. When two clicks
share the latest timestamp, the larger campaign id wins.

This is an as-of join written as an equi-join, so no customer's history is
ever held whole in one task: clicks are first reduced to the latest click
per (customer, day), an aggregate Spark combines on the map side (a customer
receiving a great share of all e-mail reaches the shuffle as one row per day
and task), and each order is matched on (customer, day) for each of its
``window_days + 1`` candidate days. The work grows with orders times the
window, never with pairs of rows inside a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.plans.warehouse import Warehouse

ATTRIBUTION_DAYS = 7


def last_click_per_day(events: DataFrame) -> DataFrame:
    """``customer_id, click_day, last_click`` (struct ``at, campaign_id``): each customer's latest click of a day."""
    clicks = events.filter(F.col("click_timestamp").isNotNull() & F.col("customer_id").isNotNull())
    return clicks.groupBy("customer_id", F.to_date("click_timestamp").alias("click_day")).agg(
        F.max(F.struct(F.col("click_timestamp").alias("at"), F.col("campaign_id").alias("campaign_id"))).alias("last_click")
    )


def attribute_orders(transactions: DataFrame, events: DataFrame, window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Orders with a click in their window, one row each, with the credited click.

    Returns ``transaction_id, customer_id, transaction_date, revenue,
    tagged_campaign_id`` (the campaign id written on the order),
    ``clicked_campaign_id`` and ``click_timestamp``.
    """
    orders = transactions.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "transaction_id", "customer_id", "transaction_date", "revenue", F.col("campaign_id").alias("tagged_campaign_id")
    )
    days = F.sequence(F.date_sub("transaction_date", window_days), F.col("transaction_date"))
    candidates = orders.select("*", F.explode(days).alias("click_day"))
    matched = candidates.join(last_click_per_day(events), ["customer_id", "click_day"])
    # Every candidate row of an order repeats the order's own columns.
    order_cols = ["customer_id", "transaction_date", "revenue", "tagged_campaign_id"]
    best = matched.groupBy("transaction_id").agg(
        F.max("last_click").alias("click"), *[F.max(c).alias(c) for c in order_cols]
    )
    return best.select(
        "transaction_id", *order_cols,
        F.col("click.campaign_id").alias("clicked_campaign_id"), F.col("click.at").alias("click_timestamp"),
    )


def campaign_attribution_window(w: Warehouse, window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Per campaign: orders and revenue by the written campaign id and by last click.

    ``agreeing_orders`` counts orders whose written campaign is also the
    last-clicked one. Campaigns with neither kind of order are left out.
    """
    credited = attribute_orders(w.transactions, w.email_events, window_days)
    by_click = credited.groupBy(F.col("clicked_campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("last_click_orders"),
        F.sum("revenue").alias("last_click_revenue"),
        F.count_if(F.col("tagged_campaign_id") == F.col("clicked_campaign_id")).alias("agreeing_orders"),
    )
    by_tag = (
        w.transactions.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("tagged_orders"), F.sum("revenue").alias("tagged_revenue"))
    )
    both = by_tag.join(by_click, "campaign_id", "full")
    zero = F.lit(0).cast("bigint")
    return w.email_campaigns.select("campaign_id", "campaign_name", "variant").join(both, "campaign_id").select(
        "campaign_id", "campaign_name", "variant",
        F.coalesce("tagged_orders", zero).alias("tagged_orders"),
        F.coalesce("tagged_revenue", F.lit(0)).cast("decimal(20,2)").alias("tagged_revenue"),
        F.coalesce("last_click_orders", zero).alias("last_click_orders"),
        F.coalesce("last_click_revenue", F.lit(0)).cast("decimal(20,2)").alias("last_click_revenue"),
        F.coalesce("agreeing_orders", zero).alias("agreeing_orders"),
    )
