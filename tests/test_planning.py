"""Forecasts, comparisons of warehouses and raw-data reports, on made-up rows worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import  revenue_forecast
from shopmetrics.plans.compare import KEYS, compare_warehouse_versions, row_differences
from shopmetrics.plans.mail_frequency import email_frequency_effect
from shopmetrics.plans.uplift import measure_campaign_uplift
from shopmetrics.plans.warehouse import Warehouse, build_warehouse
from shopmetrics.sources.tables import read_table

CUTOFF = revenue_forecast.CUTOFF


def warehouse(spark, **tables):
    return Warehouse({n: (lambda rows=rows, schema=schema: spark.createDataFrame(rows, schema)) for n, (rows, schema) in tables.items()})


def weeks_before(n, extra=0):
    return CUTOFF - dt.timedelta(days=7 * n - extra)


def forecasts(spark, orders, out_dir):
    w = warehouse(spark, transactions=(orders, "transaction_date date, source_channel string, revenue double"))
    return {(r.channel, r.week): r for r in revenue_forecast.forecast_channel_revenue(w, out_dir).collect()}


def test_forecast_follows_lines_and_usual_weeks(spark, scratch):
    rng = random.Random(1)
    orders = [(weeks_before(n, n % 7), " Ads", 5000.0 - 40 * n) for n in range(1, 90)]       # rises by 40 a week
    orders += [(weeks_before(n), "new", 300.0 - 10 * n) for n in range(1, 21)]                # began 20 weeks ago
    orders += [(weeks_before(n), "Mail", 1000.0 + rng.uniform(-300, 300)) for n in range(1, 60)]
    orders += [(weeks_before(1), "once", 520.0), (weeks_before(90), "old", 10.0), (weeks_before(5), "blank", None), (None, "mail", 9.0), (weeks_before(2), None, 9.0)]
    later = [(CUTOFF, "ads", 7.0), (CUTOFF + dt.timedelta(days=6), "ADS", 2.0), (CUTOFF + dt.timedelta(days=7), "ads", 4.0), (CUTOFF, "unseen", 4.0)]
    got = forecasts(spark, orders + later, scratch)
    assert sorted({c for c, _ in got}) == ["ads", "blank", "mail", "new", "old", "once"] and len(got) == 6 * 13
    for week in range(1, 14):
        assert got["ads", week].forecast == pytest.approx(5000 + 40 * (week - 1), rel=0.01)
        assert got["new", week].forecast == pytest.approx(300 + 10 * (week - 1), rel=0.01)
        assert got["mail", week].forecast == pytest.approx(1000, rel=0.15)
        assert (got["once", week].forecast, got["old", week].forecast, got["blank", week].forecast) == (10, 0, 0)
    assert [float(got["ads", week].revenue) for week in (1, 2, 3)] == [9, 4, 0]
    assert got["ads", 2].week_start == CUTOFF + dt.timedelta(days=7)

    # Later orders change no forecast; the saved model gives the same ones.
    again = forecasts(spark, orders, scratch)
    assert {k: r.forecast for k, r in again.items()} == {k: r.forecast for k, r in got.items()}
    saved = revenue_forecast.forecast(read_table(spark, f"{scratch}/model"))
    assert {(r.channel, r.week): r.forecast for r in saved.collect()} == {k: r.forecast for k, r in got.items()}
    errors = {r.channel: r for r in read_table(spark, f"{scratch}/errors").collect()}
    assert errors["once"].root_mean_square_error == errors["once"].usual_week_error == errors["once"].mean_error == 10


def test_forecast_is_as_good_as_the_usual_week(spark, small_dir, scratch):
    rows = revenue_forecast.forecast_channel_revenue(build_warehouse(spark, small_dir), scratch).join(
        read_table(spark, f"{scratch}/model").select("channel", "usual"), "channel").collect()
    miss = lambda guess: sum((r[guess] - float(r.revenue)) ** 2 for r in rows)
    assert rows and miss("forecast") <= 1.2 * miss("usual")


def test_differing_rows_carry_old_and_new_values(spark):
    schema = "id int, name string, size double"
    before = spark.createDataFrame([(1, "x", 1.0), (2, "y", None), (3, "z", 3.0), (4, None, None)], schema)
    after = spark.createDataFrame([(1, "x", 1.0), (2, "Y", 2.0), (4, None, None), (5, None, None)], schema)
    got = {r.id: (r.change, r.changed_columns, r.old and tuple(r.old), r.new and tuple(r.new)) for r in row_differences(before, after, ["id"]).collect()}
    assert got == {2: ("changed", ["name", "size"], ("y", None), ("Y", 2.0)), 3: ("removed", None, ("z", 3.0), None), 5: ("added", None, None, (None, None))}


def test_versions_of_a_warehouse(spark, odd_dir, scratch):
    after = build_warehouse(spark, odd_dir).write_once(*KEYS)
    tables = {name: after.table(name) for name in ("channels", *KEYS)}
    tables["customers"] = tables["customers"].where("customer_id % 5 != 0").withColumn("country", F.when(F.col("customer_id") % 5 != 1, F.col("country")))
    before = Warehouse({name: (lambda df=df: df) for name, df in tables.items()})
    there, back, same = ({(r.table_name, r.column_name): r[2:] for r in compare_warehouse_versions(*pair, f"{scratch}/{i}").collect()}
                         for i, pair in enumerate([(before, after), (after, before), (after, after)]))
    assert set(there) == {(t, c) for t, key in KEYS.items() for c in after.table(t).columns if c not in key}
    assert {k: (r, a, c, u) for k, (a, r, c, u) in back.items()} == there
    assert all(v[:3] == (0, 0, 0) and v[3] == after.table(t).count() for (t, _), v in same.items())
    rows = after.customers.collect()
    added = sum(r.customer_id % 5 == 0 for r in rows)
    blanked = sum(r.customer_id % 5 == 1 and r.country is not None for r in rows)
    assert added and blanked
    assert there["customers", "country"] == (added, 0, blanked, len(rows) - added - blanked)
    assert there["customers", "email"] == (added, 0, 0, len(rows) - added)


def test_uplift_and_frequency_by_hand(spark):
    day = lambda n: dt.date(2024, 3, 10) + dt.timedelta(days=n)
    w = warehouse(
        spark, customers=([(i,) for i in range(1, 6)], "customer_id long"),
        email_campaigns=([(1, day(0)), (2, None), (3, day(3)), (4, day(33))], "campaign_id long, send_date date"),
        email_events=([(1, 1, " delivered", 1, 1, None), (1, 1, "Delivered", 0, None, 1), (1, 2, "DELIVERED", 1, 0, 0), (1, 3, "Bounced", 1, 1, 1), (2, 3, "Delivered", 1, 1, 1),
                       (3, 1, "Delivered", None, None, None), (4, 1, "Delivered", 1, 0, 0)],
                      "campaign_id long, customer_id long, sent_status string, opened int, clicked int, unsubscribed int"),
        transactions=([(1, day(-8)), (1, day(-7)), (1, day(0)), (2, day(6)), (2, day(7)), (3, day(-1)), (4, day(1)), (4, day(2)), (5, None)], "customer_id long, transaction_date date"))
    got = {r.campaign_id: tuple(r)[1:] for r in measure_campaign_uplift(w).collect()}
    assert got[1] == (2, 3, 1, 2, 1, 2, 0.33)  # 1 - 2 * 1 / 3
    assert got[4] == (1, 4, 0, 0, 0, 0, 0.0) and set(got) == {1, 3, 4}
    # Campaign 3 follows two e-mails to customer 1; campaign 4 comes 30 days after 3, and 33 after 1.
    assert {tuple(r)[:6] for r in email_frequency_effect(w).collect()} == {(0, 3, 2, 2, 1, 1), (2, 1, 1, 0, 0, 0), (1, 1, 1, 1, 0, 0)}
