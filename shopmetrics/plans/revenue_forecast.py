"""Weekly revenue of each channel in the next quarter, for planning budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept, new_version_name, write_version

CUTOFF = dt.date(2024, 10, 2)
WEEKS, PAST_WEEKS = 13, 52
DOUBT = 9  # a trend is followed half-way if its slope is three standard errors from 0


def weekly_revenue(transactions: DataFrame, cutoff: dt.date) -> DataFrame:
    """channel, week, revenue. Week 1 starts on the cutoff, week 0 is the last one before it; weeks without an order have no row."""
    week = F.floor(F.datediff("transaction_date", F.lit(cutoff)) / 7).cast("int") + 1
    dated = transactions.where("transaction_date is not null and source_channel is not null")
    return dated.groupBy(canon_key(F.col("source_channel")).alias("channel"), week.alias("week")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"))


def learn(weekly: DataFrame) -> DataFrame:
    """channel, usual, level, growth: the model of every channel with orders before the cutoff.

    ``usual`` is the mean of the last PAST_WEEKS weeks. A straight line is
    fitted over as many of them as the channel has existed, and followed as far
    as its slope stands out from the weeks' scatter; otherwise the usual week
    counts. ``level`` is what this gives for week 0, ``growth`` what each
    further week adds. Weeks without a row are zeros and add nothing to the sums.
    """
    c, recent = F.col, F.col("week") > -PAST_WEEKS
    y = F.when(recent, c("revenue").cast("double")).otherwise(0.0)
    sums = weekly.where("week <= 0").groupBy("channel").agg(
        F.least(1 - F.min("week"), F.lit(PAST_WEEKS)).cast("double").alias("n"), F.sum(y).alias("y"), F.sum(y * c("week")).alias("xy"), F.sum(y * y).alias("yy"))
    centre = (1 - c("n")) / 2
    spread = c("n") * (c("n") * c("n") - 1) / 12
    line = sums.withColumn("slope", F.coalesce(F.try_divide(c("xy") - centre * c("y"), spread), F.lit(0.0)))
    explained = c("slope") * c("slope") * spread
    scatter = F.greatest(c("yy") - c("y") * c("y") / c("n") - explained, F.lit(0.0)) / (c("n") - 2)
    trust = F.when(c("n") > 2, F.try_divide(explained, explained + DOUBT * scatter))
    usual = c("y") / PAST_WEEKS
    return line.withColumn("trust", F.coalesce(trust, F.lit(0.0))).select(
        "channel", usual.alias("usual"), (usual + c("trust") * (c("y") / c("n") - c("slope") * centre - usual)).alias("level"), (c("trust") * c("slope")).alias("growth"))


def forecast(model: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Add week (from 1) and forecast (to the cent, at least 0) to each channel of ``model``."""
    ahead = model.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return ahead.withColumn("forecast", F.greatest(F.round(F.col("level") + F.col("growth") * F.col("week"), 2), F.lit(0.0)))


def forecast_channel_revenue(w: Warehouse, out_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecast the WEEKS weeks from ``cutoff`` on from earlier orders alone, beside the revenue that came.

    The fitted model is written to ``out_dir/model``, the error per channel to
    ``out_dir/errors``, beside that of forecasting the usual week.
    """
    version = new_version_name()
    weekly = kept(weekly_revenue(w.transactions, cutoff), "weekly-revenue")
    model = kept(learn(weekly), "model")
    write_version(model.withColumn("cutoff", F.lit(cutoff)), f"{out_dir}/model", version)
    compared = kept(forecast(model).join(weekly, ["channel", "week"], "left").fillna(0, ["revenue"]), "forecast")
    miss = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("revenue")) ** 2))
    errors = compared.groupBy("channel").agg(
        F.avg(F.col("forecast") - F.col("revenue")).alias("mean_error"), miss("forecast").alias("root_mean_square_error"), miss("usual").alias("usual_week_error"))
    write_version(errors, f"{out_dir}/errors", version)
    return compared.select("channel", "week", F.date_add(F.lit(cutoff), (F.col("week") - 1) * 7).alias("week_start"), "forecast", "revenue")
