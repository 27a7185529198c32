"""How long new customers take to place their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.text import blank_to_null, canon_key
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.warehouse import Warehouse


def time_to_first_order(w: Warehouse) -> DataFrame:
    """Per acquisition source and day since sign-up: first orders, customers still waiting, and the share without an order.

    Customers who haven't bought yet count as waiting until the last day of any
    order (the Kaplan-Meier estimate). Customers are counted per source and day
    first, so the running figures go over one row per day.
    """
    last = w.transactions.select(F.max("transaction_date")).scalar()
    signed = w.customers.select("customer_id", "signup_date", canon_key(blank_to_null(F.col("acquisition_source"))).alias("acquisition_source"))
    signed = signed.withColumn("last", last).where("signup_date <= last")
    first = w.transactions.join(signed.select("customer_id", "signup_date"), "customer_id").where("transaction_date >= signup_date").groupBy(
        "customer_id").agg(F.min("transaction_date").alias("first"))
    followed = signed.join(first, "customer_id", "left")
    ends = followed.groupBy("acquisition_source", F.datediff(F.coalesce("first", "last"), "signup_date").alias("days")).agg(
        F.count("first").alias("first_orders"), count_rows().alias("n"))
    since = Window.partitionBy("acquisition_source").orderBy(F.desc("days"))
    ends = ends.withColumn("waiting", F.sum("n").over(since)).where("first_orders > 0")
    until = Window.partitionBy("acquisition_source").orderBy("days")
    share = F.product(1 - F.col("first_orders") / F.col("waiting")).over(until)
    return ends.select("acquisition_source", "days", "first_orders", "waiting", share.alias("share_without_order"))
