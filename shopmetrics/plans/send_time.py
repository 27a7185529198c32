"""When to send: response by weekday and hour of sending, and how soon people open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.numbers import ratio
from shopmetrics.operators.running_totals import with_totals_before
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.profiles import delivered
from shopmetrics.sources.tables import kept


def exact_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """``group`` and ``median``: the middle value of each group, or the mean of the middle two; NULLs are left out.

    Equal values are counted first. The middle is found where the count of
    smaller ones passes half, so a group of any size is spread over many tasks.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(count_rows().alias("n"))
    ranked = with_totals_before(counts, [value], ["n"], within=group)
    total = ranked.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(F.sum("n").alias("total"))
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    # The middle two places, which are the same one in a group of odd size.
    covers = lambda place: F.expr(f"int(n_before < {place} and {place} <= n_before + n)")
    middle = ranked.join(total, same).withColumn("_times", covers("(total + 1) div 2") + covers("(total div 2 + 1)")).where("_times > 0")
    return middle.groupBy(*group).agg((F.sum(F.col(value) * F.col("_times")) / 2).alias("median"))


def email_send_time(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Per weekday and hour of sending: delivered mail, how much was opened and clicked, and the median hours to opening.

    ``events`` are loaded with ``opened_at``, the time of opening to the second.
    Mail without a send time forms a group of its own, without a median, since
    nothing is known about how long it waited. Openings before the sending are ignored.
    """
    sent_at = F.concat_ws(" ", F.col("send_date").cast("string"), "send_time").cast("timestamp_ntz")
    times = campaigns.where("send_date is not null").select(
        "campaign_id", (F.weekday("send_date") + 1).alias("send_weekday"), F.substring("send_time", 1, 2).cast("int").alias("send_hour"),
        F.when(F.col("send_time").isNotNull(), sent_at).alias("sent_at"))
    seconds = F.timestamp_diff("SECOND", F.col("sent_at"), F.col("opened_at"))
    mail = kept(events.where(delivered(events)).join(times, "campaign_id").select(
        "campaign_id", "send_weekday", "send_hour", "opened", "clicked", F.when((F.col("opened") == 1) & (seconds >= 0), seconds).alias("seconds")), "mail")

    group = ["send_weekday", "send_hour"]
    per_campaign = mail.groupBy(*group, "campaign_id").agg(
        count_rows().alias("delivered"), F.count_if(F.col("opened") == 1).alias("opened"), F.count_if(F.col("clicked") == 1).alias("clicked"))
    rates = per_campaign.groupBy(*group).agg(count_rows().alias("campaigns"), *[F.sum(c).alias(c) for c in ("delivered", "opened", "clicked")])
    medians = exact_medians(mail, group, "seconds").select(*[F.col(g).alias(f"_{g}") for g in group], "median")
    same = F.col("send_weekday").eqNullSafe(F.col("_send_weekday")) & F.col("send_hour").eqNullSafe(F.col("_send_hour"))
    return rates.join(medians, same, "left").select(
        *group, "campaigns", "delivered", "opened", "clicked", ratio(F.col("opened"), F.col("delivered")).alias("open_rate"),
        ratio(F.col("clicked"), F.col("delivered")).alias("click_rate"), (F.col("median") / 3600).alias("median_hours_to_open"))
