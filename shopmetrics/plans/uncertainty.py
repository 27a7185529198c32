"""How sure the revenue per delivered e-mail of the A/B variants is."""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.plans.profiles import delivered
from shopmetrics.plans.warehouse import Warehouse

DRAWS = 500
# Chances of at most 0, 1, 2, ... occurrences where one is expected.
_AT_MOST = list(accumulate(exp(-1) / factorial(k) for k in range(10)))


def times_drawn(customer: Column, draw: Column) -> Column:
    """How often a customer is drawn: a Poisson number of mean 1, always the same for the same ids.

    That is what drawing as many customers as there are, with replacement, comes
    to for each of them; no draw needs to know the others.
    """
    chance = F.pmod(F.xxhash64(customer, draw), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return sum(((chance >= limit).cast("int") for limit in _AT_MOST), F.lit(0))


def ab_revenue_uncertainty(w: Warehouse, draws: int = DRAWS) -> DataFrame:
    """Revenue per delivered e-mail of variants A and B and their difference, each with its 95% bootstrap interval.

    Customers are drawn with all their orders and e-mails. Sums are in whole
    cents, so that bounds don't depend on the order of rows. Without delivered
    e-mails a variant, and the difference, is NULL.
    """
    variants = w.email_campaigns.where(F.col("variant").isin("A", "B")).select("campaign_id", "variant")
    cents = (F.col("revenue").cast("decimal(12,2)") * 100).cast("bigint")
    orders = w.transactions.where("revenue is not null").select("customer_id", "campaign_id", cents.alias("cents"), F.lit(0).cast("bigint").alias("mails"))
    mails = w.email_events.where(delivered(w.email_events)).select("customer_id", "campaign_id", F.lit(0).cast("bigint").alias("cents"), F.lit(1).cast("bigint").alias("mails"))
    sums = [F.sum(F.when(F.col("variant") == v, F.col(c))).alias(f"{c}_{v}") for v in "AB" for c in ("cents", "mails")]
    columns = [f"{c}_{v}" for v in "AB" for c in ("cents", "mails")]
    customers = orders.union(mails).join(variants, "campaign_id").groupBy("customer_id").agg(*sums).fillna(0)

    # Draw 0 takes every customer once: the value itself.
    drawn = customers.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    times = F.when(F.col("draw") == 0, 1).otherwise(times_drawn(F.col("customer_id"), F.col("draw")))
    totals = drawn.withColumn("times", times).where("times > 0").groupBy("draw").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in columns])
    per_mail = {v: F.try_divide(F.col(f"cents_{v}") / 100, F.col(f"mails_{v}")) for v in "AB"}
    values = totals.select("draw", per_mail["A"].alias("A"), per_mail["B"].alias("B"), (per_mail["B"] - per_mail["A"]).alias("B-A"))
    middle = lambda c: F.percentile(F.when(F.col("draw") > 0, F.col(f"`{c}`")), F.array(F.lit(0.025), F.lit(0.975)))
    bounds = values.agg(*[F.struct(F.lit(c).alias("comparison"), F.max(F.when(F.col("draw") == 0, F.col(f"`{c}`"))).alias("value"), middle(c).alias("range")).alias(c)
                          for c in ("A", "B", "B-A")])
    rows = bounds.select(F.explode(F.array("A", "B", "`B-A`")).alias("row"))
    known = F.col("row.value").isNotNull()
    return rows.select("row.comparison", "row.value", F.when(known, F.col("row.range")[0]).alias("lower"), F.when(known, F.col("row.range")[1]).alias("upper"))
