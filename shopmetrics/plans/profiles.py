"""One wide row per customer, scored by recency, frequency and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key
from shopmetrics.operators.running_totals import with_totals_before
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept, new_version_name, read_table, write_version

# What each score ranks by.
SCORED = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "revenue"}


def order_summary(w: Warehouse) -> DataFrame:
    """Per customer with orders: how many, the last date, the revenue and the category of most orders."""
    per_category = w.transactions.groupBy("customer_id", "product_category").agg(
        count_rows().alias("n"), F.max("transaction_date").alias("last_date"), F.sum("revenue").alias("revenue"))
    favourite = F.min(F.when(F.col("product_category").isNotNull(), F.struct((-F.col("n")).alias("n"), "product_category")))
    return per_category.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.max("last_date").alias("last_order_date"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"), favourite["product_category"].alias("top_category"))


def delivered(events: DataFrame) -> Column:
    return canon_key(events["sent_status"]) == "delivered"


def fifths(customers: DataFrame, value: str, score: str) -> DataFrame:
    """``value`` and its ``score`` from 1 to 5: the fifth that the share of customers with a lower value falls in.

    Customers are counted per value first, so ties share a score and however
    many customers there are, no task ranks them all.
    """
    counts = customers.groupBy(value).agg(count_rows().alias("n"))
    below = with_totals_before(counts, [value], ["n"])
    total = customers.select(count_rows()).scalar()
    return below.select(F.col(value).alias(f"_{value}"), (F.floor(F.col("n_before") * 5 / total) + 1).cast("int").alias(score))


def build_customer_profiles(w: Warehouse, out_dir: str) -> DataFrame:
    """Write the profile of every loaded customer to ``out_dir/customer_profiles`` and return it.

    Orders, e-mails and visits are each summed per customer before they meet,
    so none multiplies another. Scores are NULL without orders.
    """
    buyers = kept(order_summary(w), "buyers")
    scored = buyers
    for score, value in SCORED.items():
        ranks = fifths(buyers, value, score)
        scored = scored.join(ranks, F.col(value).eqNullSafe(F.col(f"_{value}"))).drop(f"_{value}")
    mail = w.email_events.where(delivered(w.email_events)).groupBy("customer_id").agg(
        count_rows().alias("emails_delivered"), F.count_if(F.col("clicked") == 1).alias("emails_clicked"))
    visits = w.website_sessions.where("customer_id is not null").groupBy("customer_id").agg(count_rows().alias("sessions"))
    profiles = w.customers.select("customer_id")
    for part in (scored, mail, visits):
        profiles = profiles.join(part, "customer_id", "left")
    counted = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("orders", "emails_delivered", "emails_clicked", "sessions")}
    profiles = profiles.withColumns({**counted, "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(30,2)")})
    version = new_version_name()
    write_version(profiles.select("customer_id", "orders", "revenue", "last_order_date", "top_category", "emails_delivered", "emails_clicked",
                                  "sessions", *SCORED), f"{out_dir}/customer_profiles", version)
    return read_table(buyers.sparkSession, f"{out_dir}/customer_profiles", version)


# DuckDB SQL over the loaded tables; tests compare the profiles with it.
CUSTOMER_PROFILES_SQL = """
WITH o AS (SELECT customer_id, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue, max(transaction_date) AS last_order_date FROM transactions GROUP BY 1),
c AS (SELECT customer_id, product_category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) AS r
      FROM transactions WHERE product_category IS NOT NULL GROUP BY 1, 2),
e AS (SELECT customer_id, count(*) AS n, count(*) FILTER (clicked = 1) AS k FROM email_events WHERE lower(trim(sent_status)) = 'delivered' GROUP BY 1),
s AS (SELECT customer_id, count(*) AS n FROM website_sessions GROUP BY 1),
r AS (SELECT customer_id, 1 + (5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1)) // count(*) OVER () AS a,
             1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS b,
             1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS c FROM o)
SELECT customer_id, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, last_order_date, c.product_category AS top_category,
       coalesce(e.n, 0) AS emails_delivered, coalesce(e.k, 0) AS emails_clicked, coalesce(s.n, 0) AS sessions, r.a AS recency_score, r.b AS frequency_score, r.c AS monetary_score
FROM customers LEFT JOIN o USING (customer_id) LEFT JOIN (SELECT * FROM c WHERE r = 1) c USING (customer_id)
LEFT JOIN e USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN r USING (customer_id)
"""
REFERENCE_SQL = {"build_customer_profiles": CUSTOMER_PROFILES_SQL}
