"""Order revenue credited to the visits before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key
from shopmetrics.plans.warehouse import Warehouse

VISIT_DAYS = 30


def attribute_revenue_to_visits(w: Warehouse, days: int = VISIT_DAYS) -> DataFrame:
    """Per traffic source: orders it touched, and revenue by first visit, last visit and equal shares.

    Visits are first counted per customer, day and source; each order then
    meets them by equality on (customer, day) for its ``days + 1`` days. So a
    customer with very many visits adds a few rows per day, not one per pair of
    order and visit. Orders without visits form the source ``(none)``.
    """
    orders = w.transactions.where("revenue is not null and transaction_date is not null").select("transaction_id", "customer_id", "transaction_date", "revenue")
    seen = w.website_sessions.where("customer_id is not null and session_date is not null and trim(traffic_source) != ''")
    moment = F.struct("session_date", "session_start_time", "session_id")
    visits = seen.groupBy("customer_id", F.col("session_date").alias("day"), canon_key(F.col("traffic_source")).alias("channel")).agg(
        F.count("*").alias("touches"), F.min(moment).alias("first"), F.max(moment).alias("last"))
    each_day = orders.withColumn("day", F.explode(F.sequence(F.date_sub("transaction_date", days), F.col("transaction_date"))))
    touched = each_day.join(visits, ["customer_id", "day"]).groupBy("transaction_id", "channel").agg(
        F.sum("touches").alias("touches"), F.min("first").alias("first"), F.max("last").alias("last"))
    # An order has few sources, so its list of them is short.
    per_order = touched.groupBy("transaction_id").agg(
        F.sum("touches").alias("all"), F.min(F.struct("first", "channel"))["channel"].alias("first_channel"),
        F.max(F.struct("last", "channel"))["channel"].alias("last_channel"), F.collect_list(F.struct("channel", "touches")).alias("sources"))
    nothing = F.array(F.struct(F.lit("(none)").alias("channel"), F.lit(1).cast("bigint").alias("touches")))
    credited = orders.join(per_order, "transaction_id", "left").select(
        "revenue", F.coalesce("all", F.lit(1)).alias("all"), F.coalesce("first_channel", F.lit("(none)")).alias("first_channel"),
        F.coalesce("last_channel", F.lit("(none)")).alias("last_channel"), F.inline(F.coalesce("sources", nothing)))

    def credit(side: str):
        return F.coalesce(F.sum(F.when(F.col(side) == F.col("channel"), F.col("revenue"))), F.lit(0)).cast("decimal(30,2)")

    return credited.groupBy("channel").agg(
        F.count("*").alias("orders"), credit("first_channel").alias("first_touch_revenue"), credit("last_channel").alias("last_touch_revenue"),
        F.sum(F.col("revenue").cast("double") * F.col("touches") / F.col("all")).alias("linear_revenue"))


# DuckDB SQL over the loaded tables; tests compare the report with it.
REVENUE_TO_VISITS_SQL = """
WITH t AS (
  SELECT o.transaction_id, o.revenue, coalesce(lower(trim(s.traffic_source)), '(none)') AS channel,
         row_number() OVER (PARTITION BY transaction_id ORDER BY session_date, session_start_time NULLS FIRST, session_id) AS nth,
         count(*) OVER (PARTITION BY transaction_id) AS n
  FROM transactions o LEFT JOIN website_sessions s
    ON s.customer_id = o.customer_id AND s.session_date BETWEEN o.transaction_date - 30 AND o.transaction_date AND trim(s.traffic_source) <> ''
  WHERE o.revenue IS NOT NULL AND o.transaction_date IS NOT NULL)
SELECT channel, count(DISTINCT transaction_id) AS orders, coalesce(sum(revenue) FILTER (WHERE nth = 1), 0) AS first_touch_revenue,
       coalesce(sum(revenue) FILTER (WHERE nth = n), 0) AS last_touch_revenue, sum(revenue::DOUBLE / n) AS linear_revenue
FROM t GROUP BY channel
"""

REFERENCE_SQL = {"attribute_revenue_to_visits": REVENUE_TO_VISITS_SQL}
