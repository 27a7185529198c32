"""Analyses of customers, journeys, baskets and sending times, on made-up rows worked out by hand or by plain code."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopmetrics.operators.running_totals import with_previous, with_totals_before
from shopmetrics.plans import next_orders
from shopmetrics.plans.baskets import categories_bought_together
from shopmetrics.plans.first_orders import time_to_first_order
from shopmetrics.plans.journeys import attribute_revenue_to_journeys
from shopmetrics.plans.send_time import email_send_time, exact_medians
from shopmetrics.plans.uncertainty import ab_revenue_uncertainty
from shopmetrics.plans.warehouse import Warehouse, refresh_warehouse

DAY = dt.date(2024, 1, 1)


def warehouse(spark, **tables):
    return Warehouse({n: (lambda rows=rows, schema=schema: spark.createDataFrame(rows, schema)) for n, (rows, schema) in tables.items()})


def after(days):
    return None if days is None else DAY + dt.timedelta(days=days)


def test_totals_and_neighbours_over_parts(spark):
    rng = random.Random(2)
    rows = [(g, i, rng.randrange(50)) for g in (None, "a", "b") for i in rng.sample(range(5000), 400 if g != "a" else 3000)]
    df = spark.createDataFrame(rows, "g string, at int, n int")
    got = {(r.g, r.at): r.n_before for r in with_totals_before(df, ["at"], ["n"], within=["g"]).collect()}
    previous = {(r.g, r.at): r.previous and r.previous.n for r in with_previous(df, ["at"], ["n"], within=["g"]).collect()}
    for g in (None, "a", "b"):
        total, last = 0, None
        for _, at, n in sorted(r for r in rows if r[0] == g):
            assert (got[g, at], previous[g, at]) == (total, last)
            total, last = total + n, n
    assert len(got) == len(previous) == len(rows)


def test_waiting_for_the_first_order(spark):
    customers = [(1, after(0), " Email "), (2, after(0), "email"), (3, after(2), "EMAIL"), (4, after(5), "email"), (5, after(1), ""), (6, None, "email"), (7, after(11), "email")]
    orders = [(1, after(0)), (1, after(3)), (2, after(4)), (2, after(-3)), (3, None), (5, after(3)), (9, after(10))]
    w = warehouse(spark, customers=(customers, "customer_id long, signup_date date, acquisition_source string"), transactions=(orders, "customer_id long, transaction_date date"))
    got = sorted(map(tuple, time_to_first_order(w).collect()), key=repr)
    # Customer 1 bought at once, 2 after four days; 3 and 4 were watched for eight and five days.
    assert got == [("email", 0, 1, 4, 0.75), ("email", 4, 1, 3, 0.75 * (1 - 1 / 3)), (None, 2, 1, 1, 0.0)]


def test_journeys_of_three_channels(spark):
    visits = [(1, 1, after(0), "10:00:00", "Ads"), (2, 1, after(0), "11:00:00", "mail "), (3, 1, after(2), None, "ads"), (4, 2, after(1), None, "mail"), (5, 3, after(1), None, "web"),
              (6, None, after(1), None, "web"), (7, 3, None, None, "web"), (8, 3, after(1), None, " ")]
    orders = [(1, after(0), 10.0), (1, after(0), 20.0), (2, after(1), 6.0), (2, after(1), None), (4, after(1), 5.0), (4, None, 99.0)]
    w = warehouse(spark, website_sessions=(visits, "session_id long, customer_id long, session_date date, session_start_time string, traffic_source string"),
                  transactions=(orders, "customer_id long, transaction_date date, revenue double"))
    got = {r.channel: (r.visits, r.removal_effect, r.revenue) for r in attribute_revenue_to_journeys(w).collect()}
    # Journeys: ads mail purchase; ads; mail purchase; web. From ads half go on to mail, mail always buys:
    # 1/2 * 1/2 + 1/4 = 1/2 reach a purchase. Without ads 1/4 do, without mail none.
    assert got["ads"][:2] == (2, pytest.approx(0.5)) and got["mail"][:2] == (2, pytest.approx(1.0)) and got["web"][:2] == (1, pytest.approx(0.0))
    assert got["ads"][2] == pytest.approx(12) and got["mail"][2] == pytest.approx(24) and got["web"][2] == pytest.approx(0)
    assert got["(none)"] == (0, None, 5.0)


def test_rules_equal_counts_of_all_sets(spark):
    rng = random.Random(6)
    baskets = {c: {k for k in "abcde" if rng.random() < 0.4} for c in range(300)}
    orders = [(c, rng.choice([" ", ""]) + rng.choice([k, k.upper()])) for c, items in baskets.items() for k in items for _ in range(2)] + [(1, None), (999, None)]
    baskets = [b for b in baskets.values() if b]
    n = Counter("".join(s) for b in baskets for k in range(1, 6) for s in combinations(sorted(b), k))
    least = 0.05 * len(baskets)
    want = {(" + ".join(s.replace(y, "")), y): (n[s], n[s] / len(baskets), n[s] / n[s.replace(y, "")], n[s] / n[s.replace(y, "")] / (n[y] / len(baskets)))
            for s in n if len(s) > 1 and n[s] >= least for y in s}
    got = categories_bought_together(warehouse(spark, transactions=(orders, "customer_id long, product_category string")), "0.05").collect()
    assert {(r.bought, r.also_bought): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert max(r.bought.count("+") for r in got) >= 1 and len(got) == len(want)


def test_bootstrap_bounds_are_those_of_drawing_customers(spark):
    rng = np.random.default_rng(1)
    n = 400
    mails, spent = rng.integers(1, 9, (n, 2)), rng.gamma(1, 20, (n, 2)).round(2) * (rng.random((n, 2)) < 0.5)
    campaigns, customers = [(1, "A"), (2, "B"), (3, None)], range(n)
    events = [(c, v + 1, " Delivered") for c in customers for v in (0, 1) for _ in range(mails[c, v])] + [(1, 1, "Bounced"), (1, 3, "Delivered")]
    orders = [(c, v + 1, float(spent[c, v])) for c in customers for v in (0, 1)] + [(1, 1, None), (1, None, 500.0)]

    def run(orders, events):
        w = warehouse(spark, email_campaigns=(campaigns, "campaign_id long, variant string"), email_events=(events, "customer_id long, campaign_id long, sent_status string"),
                      transactions=(orders, "customer_id long, campaign_id long, revenue double"))
        return {r.comparison: tuple(r)[1:] for r in ab_revenue_uncertainty(w).collect()}

    got = run(orders, events)
    times = rng.multinomial(n, [1 / n] * n, 20000)
    a, b = ((times @ spent[:, v]) / (times @ mails[:, v]) for v in (0, 1))
    for name, draws in {"A": a, "B": b, "B-A": b - a}.items():
        low, high = np.quantile(draws, [0.025, 0.975])
        assert got[name][1:] == (pytest.approx(low, abs=0.15 * (high - low)), pytest.approx(high, abs=0.15 * (high - low)))
    assert got["A"][0] == pytest.approx(spent[:, 0].sum() / mails[:, 0].sum())
    assert run(orders[::-1], events[::-1]) == got
    assert run(orders, [e for e in events if e[1] != 2]) == {"A": got["A"], "B": (None,) * 3, "B-A": (None,) * 3}


def test_medians_of_odd_even_and_tied_groups(spark):
    rng = random.Random(9)
    groups = {("x", 1): [5], ("x", None): [1, 2], (None, 1): [3] * 7 + [9] * 7, ("y", 2): [rng.randrange(40) for _ in range(999)], ("y", 3): [rng.randrange(9999) for _ in range(1000)]}
    rows = [(*g, v) for g, values in groups.items() for v in [*values, None]]
    got = exact_medians(spark.createDataFrame(rows, "a string, b int, v long"), ["a", "b"], "v").collect()
    assert {(r.a, r.b): r.median for r in got} == {g: median(v) for g, v in groups.items()}


def test_send_time_report(spark):
    # 1 January 2024 was a Monday.
    campaigns = [(1, after(0), "09:30:00"), (2, after(7), "09:00:00"), (3, after(6), None), (4, None, "09:00:00")]
    at = lambda text: text and dt.datetime.fromisoformat(text)
    events = [(1, "DELIVERED ", 1, 0, at("2024-01-01 10:30:00")), (1, "delivered", 1, 1, at("2024-01-01 09:00:00")), (1, "Delivered", 0, 0, at("2024-01-01 23:00:00")),
              (2, "Delivered", 1, 1, at("2024-01-08 12:00:00")), (2, "Bounced", 1, 1, at("2024-01-08 09:01:00")), (2, "Delivered", None, None, None),
              (3, "Delivered", 1, 0, at("2024-01-08 12:00:00")), (4, "Delivered", 1, 0, None)]
    got = email_send_time(spark.createDataFrame(campaigns, "campaign_id long, send_date date, send_time string"),
                          spark.createDataFrame(events, "campaign_id long, sent_status string, opened int, clicked int, opened_at timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [(1, 9, 2, 5, 3, 2, 60.0, 40.0, 2.0), (7, None, 1, 1, 1, 0, 100.0, 0.0, None)]


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    from shopmetrics.session import new_run_dir

    path = new_run_dir(spark, "next-orders-test")
    refresh_warehouse(spark, f"{data_root}/sf0.1", path)
    return Warehouse.read(spark, path)


def test_model_functions_take_no_subquery_along(spark, capsys):
    day = next_orders.CUTOFF - dt.timedelta(days=730)
    w = warehouse(
        spark, customers=([(1, None), (2, day)], "customer_id long, signup_date date"), website_sessions=([], "customer_id long, session_date date"),
        transactions=([(1, day, 20.0), (1, after(0), 5.0)], "customer_id long, transaction_date date, revenue double"),
        email_campaigns=([], "campaign_id long, send_date date"),
        email_events=([], "campaign_id long, customer_id long, sent_status string, click_timestamp timestamp_ntz"))
    features = next_orders.customer_features(w, next_orders.CUTOFF)
    assert {r.customer_id: r.yearly_orders for r in features.collect()} == {1: pytest.approx(np.log(2)), 2: 0}
    scored = next_orders.score(features, next_orders.learn(w, next_orders.CUTOFF))
    capsys.readouterr()
    scored.explain()
    plan = capsys.readouterr().out
    assert "UDF(" in plan and "subquery" not in plan.lower()


def test_predictions_keep_their_quality_and_ignore_the_future(spark, loaded, scratch):
    scores = next_orders.predict_next_orders(loaded, scratch).cache()
    quality = {r.measure: r.value for r in spark.read.parquet(f"{scratch}/quality/*").collect()}
    assert quality["squared error"] <= 1.1 * quality["squared error of the share of buyers"]
    assert scores.where("ordered").count() >= 1000
    assert quality["pairs in order"] >= quality["pairs in order by number of orders"] - 0.02

    saved = PipelineModel.load(spark.read.text(f"{scratch}/model/*/metadata").select(F.input_file_name()).first()[0].rpartition("/metadata/")[0])
    again = next_orders.score(next_orders.customer_features(loaded, next_orders.CUTOFF), saved)
    assert again.select("customer_id", "score").exceptAll(scores.select("customer_id", "score")).count() == 0

    start = F.lit(next_orders.CUTOFF)
    other = loaded.replaced({
        "transactions": loaded.transactions.where(F.col("transaction_date") < start),
        "website_sessions": loaded.website_sessions.where(F.col("session_date") < start),
        "email_events": loaded.email_events.withColumn("click_timestamp", F.when(F.col("click_timestamp") < start.cast("timestamp_ntz"), F.col("click_timestamp"))),
    })
    unaware = next_orders.predict_next_orders(other, f"{scratch}/other")
    assert unaware.where("ordered").count() == 0
    assert unaware.select("customer_id", "score").exceptAll(scores.select("customer_id", "score")).count() == 0
