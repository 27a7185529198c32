"""Web session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.functions.text import canon_key
from shopmetrics.plans.warehouse import Warehouse


def session_conversion(w: Warehouse) -> DataFrame:
    """Sessions, bounce and conversion per traffic source and landing page.

    ``traffic_source`` is compared with case and surrounding spaces ignored
    and shown lower-cased (blank sources become NULL); ``landing_page`` is the
    loaded page name (NULL for unknown paths). ``conversion_value`` sums the
    value of converted sessions only, so a value recorded on a session that
    did not convert is not counted as revenue.
    """
    source = F.when(F.trim(F.col("traffic_source")) != "", canon_key(F.col("traffic_source")))
    converted = F.col("converted") == 1
    per_group = w.website_sessions.groupBy(source.alias("traffic_source"), "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_bounce") == 1).alias("bounces"),
        F.count_if(converted).alias("conversions"),
        F.sum(F.when(converted, F.col("conversion_value"))).cast("decimal(30,2)").alias("conversion_value"),
    )
    c = F.col
    return per_group.select(
        "traffic_source",
        "landing_page",
        "sessions",
        ratio(c("bounces"), c("sessions")).alias("bounce_rate"),
        "conversions",
        ratio(c("conversions"), c("sessions")).alias("conversion_rate"),
        "conversion_value",
        ratio(c("conversion_value"), c("sessions"), times=1).alias("value_per_session"),
    )


# DuckDB SQL over the loaded tables; tests compare the report with it.
SESSION_CONVERSION_SQL = """
SELECT CASE WHEN trim(traffic_source) <> '' THEN lower(trim(traffic_source)) END AS traffic_source, landing_page,
       count(*) AS sessions, pct(count(*) FILTER (WHERE is_bounce = 1), count(*)) AS bounce_rate,
       count(*) FILTER (WHERE converted = 1) AS conversions,
       pct(count(*) FILTER (WHERE converted = 1), count(*)) AS conversion_rate,
       sum(conversion_value) FILTER (WHERE converted = 1) AS conversion_value,
       per(sum(conversion_value) FILTER (WHERE converted = 1), count(*)) AS value_per_session
FROM website_sessions GROUP BY 1, 2
"""

REFERENCE_SQL = {"session_conversion": SESSION_CONVERSION_SQL}
