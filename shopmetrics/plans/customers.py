"""What to do with each customer: who may be mailed, and how sign-up months keep buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.functions.text import canon_key
from shopmetrics.operators.clean import email_invalid
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import new_version_name, read_table, write_version


def mailing_decisions(w: Warehouse) -> DataFrame:
    """customer_id, email and status of every customer: ``mail`` or the first reason against it.

    Events are reduced to one row per customer before the join. Of several
    customers who share an address and may be mailed, the smallest id is.
    """
    sent = w.email_events.join(w.email_campaigns.select("campaign_id", "send_date"), "campaign_id")
    bounced = canon_key(F.col("sent_status")) == "bounced"
    history = sent.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("unsubscribed") == 1, F.lit(False))).alias("left"),
        F.max(F.struct("send_date", "event_id", F.coalesce(bounced, F.lit(False)).alias("bounced"))).alias("latest"),
    )
    reason = (
        F.when((F.col("email") == "") | email_invalid(F.col("email")), "invalid_email")
        .when(F.coalesce("is_subscribed", F.lit(0)) == 0, "not_subscribed")
        .when(F.col("left"), "unsubscribed")
        .when(F.col("latest.bounced"), "undeliverable")
    )
    judged = w.customers.join(history, "customer_id", "left").select("customer_id", "email", reason.alias("reason"))
    first = judged.where("reason is null").groupBy("email").agg(F.min("customer_id").alias("customer_id")).select("customer_id", F.lit(True).alias("first"))
    status = F.coalesce("reason", F.when(F.col("first"), "mail").otherwise("duplicate_email"))
    return judged.join(first, "customer_id", "left").select("customer_id", "email", status.alias("status"))


def build_mailing_list(w: Warehouse, out_dir: str) -> DataFrame:
    """Write the decisions, the list of those to mail and the customers per status; return the decisions."""
    version = new_version_name()
    write_version(mailing_decisions(w), f"{out_dir}/decisions", version)
    decisions = read_table(w.customers.sparkSession, f"{out_dir}/decisions", version)
    write_version(decisions.where("status = 'mail'").select("customer_id", "email"), f"{out_dir}/mailing_list", version)
    write_version(decisions.groupBy("status").agg(count_rows().alias("customers")), f"{out_dir}/status_counts", version)
    return decisions


def _month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def cohort_retention(w: Warehouse) -> DataFrame:
    """Per sign-up month and month since: customers who bought, revenue, and revenue per customer so far.

    Orders are summed per customer and month first, so that counting rows
    counts customers. The running total is over one cohort's months.
    """
    signed = w.customers.where("signup_date is not null").select("customer_id", _month(F.col("signup_date")).alias("cohort"))
    last = w.transactions.select(F.max(_month(F.col("transaction_date")))).scalar()
    sizes = signed.groupBy("cohort").agg(count_rows().alias("cohort_size")).withColumn("last", last).where("last >= cohort")
    months = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("month_number"))
    bought = w.transactions.groupBy("customer_id", _month(F.col("transaction_date")).alias("month")).agg(F.sum("revenue").alias("revenue"))
    active = bought.join(signed, "customer_id").where("month >= cohort").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_number")).agg(
        count_rows().alias("active_customers"), F.sum("revenue").alias("revenue"))
    rows = months.join(active, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "cohort_size", F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(30,2)").alias("revenue"))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month_number"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return rows.withColumn("so_far", so_far).select(
        label.alias("cohort_month"), "month_number", "cohort_size", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"), "revenue",
        ratio(F.col("so_far"), F.col("cohort_size"), times=1).alias("revenue_per_customer"))


# DuckDB SQL over the loaded tables; tests compare the reports with it.
COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', signup_date) AS m FROM customers WHERE signup_date IS NOT NULL),
sizes AS (SELECT m, count(*) AS n FROM c GROUP BY m),
grid AS (SELECT m, n, unnest(range(0, datediff('month', m, (SELECT max(transaction_date) FROM transactions)) + 1)) AS k FROM sizes),
o AS (SELECT m, datediff('month', m, transaction_date) AS k, count(DISTINCT customer_id) AS active, sum(revenue) AS revenue
      FROM c JOIN transactions USING (customer_id) WHERE transaction_date >= m GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS cohort_month, k AS month_number, n AS cohort_size, coalesce(active, 0) AS active_customers,
       pct(coalesce(active, 0), n) AS retention_rate, coalesce(revenue, 0) AS revenue,
       per(sum(coalesce(revenue, 0)) OVER (PARTITION BY m ORDER BY k), n) AS revenue_per_customer
FROM grid LEFT JOIN o USING (m, k)
"""

MAILING_DECISIONS_SQL = r"""
WITH latest AS (
  SELECT customer_id, bool_or(coalesce(unsubscribed = 1, false)) AS gone,
         last(lower(trim(sent_status)) ORDER BY coalesce(send_date, DATE '0001-01-01'), event_id) AS status
  FROM email_events JOIN email_campaigns USING (campaign_id) GROUP BY customer_id),
judged AS (
  SELECT c.customer_id, c.email,
         CASE WHEN regexp_matches(c.email, '^$|@(test|example|fake)\.com$|^(test|fake|noemail|none|na|abc|123)@|^(na|none|n/a)$') THEN 'invalid_email'
              WHEN coalesce(is_subscribed, 0) = 0 THEN 'not_subscribed' WHEN gone THEN 'unsubscribed'
              WHEN status = 'bounced' THEN 'undeliverable' END AS reason
  FROM customers c LEFT JOIN latest USING (customer_id))
SELECT customer_id, email, coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY email, reason IS NULL ORDER BY customer_id) = 1
                                                 THEN 'mail' ELSE 'duplicate_email' END) AS status
FROM judged
"""

REFERENCE_SQL = {"cohort_retention": COHORT_RETENTION_SQL, "mailing_decisions": MAILING_DECISIONS_SQL}
