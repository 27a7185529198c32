"""Which customers will order in the next 90 days, learned from what they did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.running_totals import with_totals_before
from shopmetrics.plans.dq import count_rows, union_all
from shopmetrics.plans.profiles import delivered
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept, new_version_name, write_version

DAYS = 90
CUTOFF = dt.date(2024, 10, 2)
RECENT = 180
FEATURES = ["yearly_orders", "recent_orders", "last_orders", "days_since_order", "yearly_revenue", "recent_visits", "recent_mail", "recent_clicks"]


def _since(day: Column, start: dt.date) -> Column:
    return F.count_if(day >= F.lit(start))


def customer_features(w: Warehouse, cutoff: dt.date) -> DataFrame:
    """customer_id, n_orders and FEATURES of every customer who may have signed up before ``cutoff``.

    Only orders, visits, mail and clicks dated before ``cutoff`` count, so what
    comes later can't shape them. Totals are per year since the first order of
    anyone, so that features of different cutoffs are alike.
    """
    before = F.lit(cutoff)
    recent, last = cutoff - dt.timedelta(days=RECENT), cutoff - dt.timedelta(days=DAYS)
    day = F.col("transaction_date")
    past = w.transactions.where(day < before)
    # A plain number: a subquery would become part of what a model's functions take to the executors.
    first_day = past.agg(F.min("transaction_date")).first()[0]
    years = max((cutoff - first_day).days if first_day else 0, DAYS) / 365
    orders = past.groupBy("customer_id").agg(
        count_rows().alias("n_orders"), _since(day, recent).alias("recent_orders"), _since(day, last).alias("last_orders"),
        F.datediff(before, F.max(day)).alias("days_since_order"), F.sum("revenue").cast("double").alias("revenue"))
    visits = w.website_sessions.where((F.col("session_date") < before) & (F.col("session_date") >= F.lit(recent)) & F.col("customer_id").isNotNull())
    visits = visits.groupBy("customer_id").agg(count_rows().alias("recent_visits"))
    sent = w.email_campaigns.where((F.col("send_date") < before) & (F.col("send_date") >= F.lit(recent))).select("campaign_id")
    mail = w.email_events.join(sent, "campaign_id").groupBy("customer_id").agg(
        F.count_if(delivered(w.email_events)).alias("recent_mail"), F.count_if(F.col("click_timestamp") < before.cast("timestamp_ntz")).alias("recent_clicks"))
    customers = w.customers.where(F.col("signup_date").isNull() | (F.col("signup_date") < before)).select("customer_id")
    for part in (orders, visits, mail):
        customers = customers.join(part, "customer_id", "left")
    counted = customers.withColumns({"days_since_order": F.least(F.coalesce("days_since_order", F.lit(730)), F.lit(730))}).fillna(0)
    return counted.select(
        "customer_id", "n_orders", F.log1p(F.col("n_orders") / years).alias("yearly_orders"), F.log1p("recent_orders").alias("recent_orders"),
        F.log1p("last_orders").alias("last_orders"), (F.col("days_since_order") / 365).alias("days_since_order"),
        F.log1p(F.col("revenue") / years).alias("yearly_revenue"), *[F.log1p(c).alias(c) for c in FEATURES[5:]])


def with_outcome(customers: DataFrame, w: Warehouse, start: dt.date) -> DataFrame:
    """Add ``ordered``: whether the customer placed an order in the DAYS days from ``start`` on."""
    day = F.col("transaction_date")
    buyers = w.transactions.where((day >= F.lit(start)) & (day < F.lit(start + dt.timedelta(days=DAYS)))).select("customer_id").distinct()
    return customers.join(buyers.withColumn("ordered", F.lit(True)), "customer_id", "left").fillna(False, ["ordered"])


def learn(w: Warehouse, cutoff: dt.date) -> PipelineModel:
    """Fit a logistic regression on the DAYS days before ``cutoff``, with features from before those.

    Half a customer of either outcome is added, so that the model is defined
    also where all or none have ordered.
    """
    start = cutoff - dt.timedelta(days=DAYS)
    rows = with_outcome(customer_features(w, start), w, start).select(*FEATURES, F.col("ordered").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    halves = w.customers.sparkSession.createDataFrame([(*[0.0] * len(FEATURES), outcome, 0.5) for outcome in (0.0, 1.0)], rows.schema)
    regression = LogisticRegression(weightCol="weight", regParam=0.05, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(kept(rows.union(halves), "learning"))


def score(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability of an order, to customers with FEATURES."""
    return model.transform(customers).select(*customers.columns, F.round(vector_to_array("probability")[1], 6).alias("score"))


def pairs_in_order(rows: DataFrame, value: str) -> DataFrame:
    """One row, ``share``: of all pairs of a buyer and a non-buyer, those where the buyer has the higher ``value`` (ties half)."""
    counts = rows.groupBy(value).agg(F.count_if("ordered").cast("double").alias("buyers"), F.count_if(~F.col("ordered")).cast("double").alias("others"))
    below = with_totals_before(counts, [value], ["others"])
    won = F.sum(F.col("buyers") * (F.col("others_before") + F.col("others") / 2))
    return below.agg(F.try_divide(won, F.sum("buyers") * F.sum("others")).alias("share"))


def quality(scored: DataFrame) -> DataFrame:
    """measure, value: how well ``score`` foretold ``ordered``, beside what is reached without a model."""
    hit = F.col("ordered").cast("double")
    errors = scored.agg(F.avg((F.col("score") - hit) ** 2).alias("squared error"), F.var_pop(hit).alias("squared error of the share of buyers"))
    errors = errors.unpivot([], errors.columns, "measure", "value")
    return union_all([errors, *[pairs_in_order(scored, column).select(F.lit(name).alias("measure"), F.col("share").alias("value"))
                                for name, column in (("pairs in order", "score"), ("pairs in order by number of orders", "n_orders"))]])


def predict_next_orders(w: Warehouse, out_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Score every customer as of ``cutoff`` and tell who did order in the DAYS days from then.

    The fitted model is saved under ``out_dir/model`` for later scoring, the
    scores' quality is written to ``out_dir/quality``.
    """
    version = new_version_name()
    model = learn(w, cutoff)
    model.save(f"{out_dir}/model/v={version}")
    scored = kept(with_outcome(score(customer_features(w, cutoff), model), w, cutoff).select("customer_id", "n_orders", "score", "ordered"), "scores")
    write_version(quality(scored), f"{out_dir}/quality", version)
    return scored.select("customer_id", "score", "ordered")
