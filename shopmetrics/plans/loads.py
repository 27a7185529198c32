"""Loads of the six warehouse tables from the raw exports.

Each load is: clean (one projection) -> keep rule -> parent checks (semi
joins) -> keep one row per key. The keep rule of every load is written once as
a ``reject_reason`` column (NULL when the row is kept), so the loads, the
quarantine of rejected rows and the load reconciliation can never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import is_blank
from shopmetrics.operators.clean import (
    CAMPAIGN_COLUMNS,
    CUSTOMER_COLUMNS,
    EVENT_COLUMNS,
    SESSION_COLUMNS,
    TRANSACTION_COLUMNS,
    clean_campaigns,
    clean_customers,
    clean_events,
    clean_sessions,
    clean_spend,
    clean_transactions,
)
from shopmetrics.operators.dedupe import asc, desc, keep_one_per_key
from shopmetrics.operators.parents import null_unknown_parent

# Rejection reasons, in the order they are checked.
REJECT_REASONS = [
    "missing_id", "bad_id", "missing_email", "incomplete_name", "missing_date",
    "missing_channel", "bot", "orphan_campaign", "orphan_customer",
]


def _id_reason(pairs: list[tuple[str, str]]) -> Column:
    """missing_id when any raw id is blank, else bad_id when any does not parse."""
    missing = None
    bad = None
    for raw_col, parsed_col in pairs:
        m = is_blank(F.col(raw_col))
        b = F.col(parsed_col).isNull()
        missing = m if missing is None else (missing | m)
        bad = b if bad is None else (bad | b)
    return F.when(missing, F.lit("missing_id")).when(bad, F.lit("bad_id"))


# ---------------------------------------------------------------- customers


def customer_reject_reason() -> Column:
    return (
        F.when(is_blank(F.col("raw_customer_id")), F.lit("missing_id"))
        .when(F.col("customer_id").isNull(), F.lit("bad_id"))
        .when(F.col("email").isNull(), F.lit("missing_email"))
        .when(F.col("name_incomplete"), F.lit("incomplete_name"))
    )


def cleaned_customers(raw_customers: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_customers(raw_customers, carry).withColumn("reject_reason", customer_reject_reason())


def load_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer_id with an id, an e-mail and a complete name.

    Placeholder e-mails are flagged by the cleaning but still loaded. When one
    id has different cleaned rows, the smallest (email, first_name, last_name)
    wins.
    """
    return keep_smallest_customer(cleaned_customers(raw_customers).filter(F.col("reject_reason").isNull()).select(CUSTOMER_COLUMNS))


def keep_smallest_customer(customers: DataFrame) -> DataFrame:
    """One row per customer_id: smallest email, then first_name, then last_name."""
    return keep_one_per_key(
        customers, ["customer_id"], [F.col("email"), F.col("first_name"), F.col("last_name")], prefer_smallest=True
    ).select(CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- campaigns


def cleaned_campaigns(raw_campaigns: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_campaigns(raw_campaigns, carry).withColumn(
        "reject_reason", _id_reason([("raw_campaign_id", "campaign_id")])
    )


def load_email_campaigns(raw_campaigns: DataFrame) -> DataFrame:
    """One row per integer campaign_id; on conflict the smallest name, then subject line."""
    return keep_smallest_campaign(cleaned_campaigns(raw_campaigns).filter(F.col("reject_reason").isNull()).select(CAMPAIGN_COLUMNS))


def keep_smallest_campaign(campaigns: DataFrame) -> DataFrame:
    """One row per campaign_id: smallest name, then subject line; missing ones last."""
    name, subject = F.col("campaign_name"), F.col("subject_line")
    return keep_one_per_key(
        campaigns, ["campaign_id"], [name.isNull(), name, subject.isNull(), subject], prefer_smallest=True
    ).select(CAMPAIGN_COLUMNS)


# ---------------------------------------------------------------- e-mail events

EVENT_ID_PAIRS = [("raw_event_id", "event_id"), ("raw_campaign_id", "campaign_id"), ("raw_customer_id", "customer_id")]


def cleaned_events(raw_events: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_events(raw_events, carry).withColumn("reject_reason", _id_reason(EVENT_ID_PAIRS))


def keep_latest_event(events: DataFrame, *parents: str, also: Sequence[str] = ()) -> DataFrame:
    """One row per event_id (and ``parents``): latest ingested_at, then smallest open_timestamp."""
    return keep_one_per_key(
        events.select(*EVENT_COLUMNS, "ingested_at", *also),
        ["event_id", *parents],
        [desc(F.col("ingested_at")), asc(F.col("open_timestamp"), "timestamp")],
    )


def load_email_events(raw_events: DataFrame, campaigns: DataFrame, customers: DataFrame, keep_time: bool = False) -> DataFrame:
    """Events whose three ids parse and whose campaign and customer were loaded.

    Re-sends under new event_ids are all kept; repeats of one event_id keep the
    latest arrival. ``keep_time`` adds ``opened_at``, the opening to the second
    where it was written so.
    """
    also = ["opened_at"] if keep_time else []
    valid = cleaned_events(raw_events).filter(F.col("reject_reason").isNull())
    with_parents = valid.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    return keep_latest_event(with_parents, also=also).select(*EVENT_COLUMNS, *also)


# ---------------------------------------------------------------- transactions

TRANSACTION_ID_PAIRS = [("raw_transaction_id", "transaction_id"), ("raw_customer_id", "customer_id")]


def cleaned_transactions(raw_transactions: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_transactions(raw_transactions, carry=carry).withColumn("reject_reason", _id_reason(TRANSACTION_ID_PAIRS))


def keep_latest_transaction(transactions: DataFrame, *parents: str) -> DataFrame:
    """One row per transaction_id (and ``parents``): latest ingested_at, then largest revenue."""
    return keep_one_per_key(
        transactions.select(*TRANSACTION_COLUMNS, "ingested_at"),
        ["transaction_id", *parents],
        [desc(F.col("ingested_at")), desc(F.col("revenue"))],
    )


def load_transactions(raw_transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of loaded customers; campaign ids are kept even when unknown."""
    valid = cleaned_transactions(raw_transactions).filter(F.col("reject_reason").isNull())
    known = valid.join(customers.select("customer_id"), "customer_id", "left_semi")
    return keep_latest_transaction(known).select(TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- marketing spend

SPEND_COLUMNS = ["spend_id", "spend_date", "channel", "spend_amount", "impressions", "clicks", "conversions"]


def spend_reject_reason() -> Column:
    return F.when(F.col("spend_date").isNull(), F.lit("missing_date")).when(
        F.col("channel").isNull(), F.lit("missing_channel")
    )


def cleaned_spend(raw_spend: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_spend(raw_spend, carry).withColumn("reject_reason", spend_reject_reason())


def spend_key_text(date: Column, channel: Column) -> Column:
    """'yyyy-MM-dd|channel', the natural key of a daily channel spend row."""
    return F.concat(F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("")), F.lit("|"), F.coalesce(channel, F.lit("")))


def spend_partial_sums(lines: DataFrame) -> DataFrame:
    """Sums per (spend_date, channel) that later batches can add to.

    The counts stay as one-decimal sums; they are rounded to whole numbers
    only when the table is shown, so adding a batch later gives the same
    result as summing every line at once.
    """
    return lines.groupBy("spend_date", "channel").agg(
        F.sum("spend_amount").cast("decimal(20,2)").alias("spend_amount"),
        F.sum("impressions").cast("decimal(25,1)").alias("impressions_sum"),
        F.sum("clicks").cast("decimal(25,1)").alias("clicks_sum"),
        F.sum("conversions").cast("decimal(25,1)").alias("conversions_sum"),
    )


def spend_from_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.md5(spend_key_text(F.col("spend_date"), F.col("channel"))).alias("spend_id"),
        "spend_date",
        "channel",
        F.col("spend_amount").cast("decimal(20,2)").alias("spend_amount"),
        F.round("impressions_sum", 0).cast("bigint").alias("impressions"),
        F.round("clicks_sum", 0).cast("bigint").alias("clicks"),
        F.round("conversions_sum", 0).cast("bigint").alias("conversions"),
    )


def load_marketing_spend(raw_spend: DataFrame) -> DataFrame:
    """One row per (spend_date, channel): every line summed, exact repeats included."""
    kept = cleaned_spend(raw_spend).filter(F.col("reject_reason").isNull())
    return spend_from_partial_sums(spend_partial_sums(kept))


# ---------------------------------------------------------------- web sessions


def session_reject_reason() -> Column:
    return (
        F.when(is_blank(F.col("raw_session_id")), F.lit("missing_id"))
        .when(F.col("session_id").isNull(), F.lit("bad_id"))
        .when(F.coalesce(F.col("is_bot"), F.lit(0)) != 0, F.lit("bot"))
    )


def cleaned_sessions(raw_sessions: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return clean_sessions(raw_sessions, carry).withColumn("reject_reason", session_reject_reason())


def keep_latest_session(sessions: DataFrame, *parents: str) -> DataFrame:
    """One row per session_id (and ``parents``): latest ingested_at, then most pages viewed."""
    return keep_one_per_key(
        sessions.select(*SESSION_COLUMNS, "ingested_at"),
        ["session_id", *parents],
        [desc(F.col("ingested_at")), desc(F.col("pages_viewed"))],
    )


def load_web_sessions(raw_sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Human sessions; unknown customers become anonymous, unknown campaigns are kept."""
    return sessions_of_known_customers(cleaned_sessions(raw_sessions).filter(F.col("reject_reason").isNull()), customers).select(SESSION_COLUMNS)


def sessions_of_known_customers(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per session_id; customers who aren't loaded become NULL."""
    resolved = null_unknown_parent(sessions.select(*SESSION_COLUMNS, "ingested_at"), "customer_id", customers.select("customer_id"))
    return keep_latest_session(resolved)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw exports (views named after them); tests compare the
# load with it. The cleaned spend lines come from the data-quality module.


def marketing_spend_sql(spend_lines_sql: str) -> str:
    """One row per (spend_date, channel) of the cleaned lines in ``spend_lines_sql``, every line summed."""
    return f"""
SELECT md5(strftime(spend_date, '%Y-%m-%d') || '|' || channel) AS spend_id, spend_date, channel,
       CAST(sum(spend_amount) AS DECIMAL(20,2)) AS spend_amount,
       CAST(round(sum(impressions), 0) AS BIGINT) AS impressions,
       CAST(round(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(round(sum(conversions), 0) AS BIGINT) AS conversions
FROM ({spend_lines_sql})
WHERE spend_date IS NOT NULL AND channel IS NOT NULL
GROUP BY spend_date, channel
"""


def email_campaigns_sql(cleaned_sql: str) -> str:
    """One row per campaign id of the cleaned rows in ``cleaned_sql``: smallest name, then subject line.

    The other columns break remaining ties with NULL first, as ``keep_one_per_key`` orders them.
    """
    rest = ["variant", "send_date", "send_time", "campaign_type", "discount_percent", "total_sent", "marketing_cost"]
    order = ", ".join(
        ["campaign_name IS NULL", "campaign_name", "subject_line IS NULL", "subject_line"] + [f"{c} NULLS FIRST" for c in rest]
    )
    return f"""
SELECT campaign_id, campaign_name, variant, subject_line, send_date, send_time, campaign_type, discount_percent,
       total_sent, marketing_cost
FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY {order}) AS pick
  FROM ({cleaned_sql}) WHERE campaign_id IS NOT NULL
) WHERE pick = 1
"""
