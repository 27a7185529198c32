"""Whether the variants of an A/B test really differ in open and click rate."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopmetrics.plans.warehouse import Warehouse

ALPHA = 0.05


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Normal probability of a value at least as far from 0 as ``z``; one value per test, so few rows."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def ab_test_significance(w: Warehouse) -> DataFrame:
    """Two-proportion z test per A/B test and metric, and for all campaigns together.

    A test is the campaign name without its ending ``_A`` or ``_B``; ``(all)``
    holds every campaign. Only delivered e-mails count. Without a difference to
    measure (nobody or everybody opened or clicked) z and p are NULL.
    """
    name = F.col("campaign_name")
    test = F.when(name.endswith("_A") | name.endswith("_B"), name.substr(F.lit(1), F.length(name) - 2))
    tests = F.array_compact(F.array(test, F.lit("(all)")))
    sent = w.event_stats.join(w.email_campaigns.select("campaign_id", "variant", F.explode(tests).alias("test_name")), "campaign_id")

    def of(variant: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("variant") == variant, F.col(column))), F.lit(0))

    sides = sent.groupBy("test_name").agg(
        of("A", "delivered").alias("delivered_a"), of("B", "delivered").alias("delivered_b"),
        *[F.struct(of("A", c).alias("a"), of("B", c).alias("b")).alias(m) for m, c in (("open", "delivered_opened"), ("click", "delivered_clicked"))],
    ).where("delivered_a > 0 and delivered_b > 0")
    long = sides.unpivot(["test_name", "delivered_a", "delivered_b"], ["open", "click"], "metric", "hits")
    a, b, na, nb = F.col("hits.a"), F.col("hits.b"), F.col("delivered_a"), F.col("delivered_b")
    pooled = (a + b) / (na + nb)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb))
    z = F.when((a + b > 0) & (a + b < na + nb), (b / nb - a / na) / spread)
    tested = long.select("*", a.alias("hits_a"), b.alias("hits_b"), z.alias("z_score")).withColumn("p", two_sided_p("z_score"))
    better = F.when(F.col("z_score") > 0, "B").otherwise("A")
    return tested.select(
        "test_name", "metric", "delivered_a", "delivered_b", "hits_a", "hits_b", "z_score", F.round("p", 6).alias("p_value"),
        F.when(F.col("p") < ALPHA, better).otherwise("none").alias("winner"),
    )
