"""Last-click attribution against literal edge cases and a brute-force search over every click."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from shopmetrics.plans.attribution import attribute_orders, campaign_attribution_window
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.raw import RawExports

EVENTS_SCHEMA = "event_id bigint, campaign_id bigint, customer_id bigint, click_timestamp timestamp_ntz"
ORDERS_SCHEMA = "transaction_id bigint, customer_id bigint, transaction_date date, revenue decimal(10,2), campaign_id bigint"


def ts(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def test_window_bounds_ties_and_nulls(spark):
    events = spark.createDataFrame(
        [
            (1, 100, 1, ts("2024-01-01 10:00:00")),
            (2, 101, 1, ts("2024-01-05 09:00:00")),
            (3, 200, 2, ts("2024-02-01 08:00:00")),
            (4, 201, 2, ts("2024-02-01 08:00:00")),  # same instant as event 3: larger campaign wins
            (5, 300, 3, ts("2024-03-02 00:00:01")),  # the day after customer 3's order
            (6, 400, 4, None),  # sent, never clicked
            (7, 500, None, ts("2024-04-01 12:00:00")),
        ],
        EVENTS_SCHEMA,
    )
    orders = spark.createDataFrame(
        [
            (10, 1, d("2024-01-08"), Decimal("5.00"), 100),
            (11, 1, d("2024-01-12"), Decimal("6.00"), None),  # click of 01-05 is exactly seven days back
            (12, 1, d("2024-01-13"), Decimal("7.00"), 101),  # eight days back: no credit
            (13, 2, d("2024-02-01"), Decimal("8.00"), 200),  # click later the same day still counts
            (14, 3, d("2024-03-01"), Decimal("9.00"), 300),
            (15, 4, d("2024-04-01"), Decimal("1.00"), None),
            (16, None, d("2024-04-01"), Decimal("1.00"), None),
            (17, 1, None, Decimal("1.00"), None),
        ],
        ORDERS_SCHEMA,
    )
    got = {r.transaction_id: (r.clicked_campaign_id, r.tagged_campaign_id) for r in attribute_orders(orders, events, 7).collect()}
    assert got == {10: (101, 100), 11: (101, None), 13: (201, 200)}

    w = Warehouse(
        {
            "transactions": lambda: orders,
            "email_events": lambda: events,
            "email_campaigns": lambda: spark.createDataFrame(
                [(c, f"c{c}", "A" if c % 2 == 0 else "B") for c in (100, 101, 200, 201, 300, 400, 500)],
                "campaign_id bigint, campaign_name string, variant string",
            ),
        }
    )
    report = {r.campaign_id: tuple(r)[3:] for r in campaign_attribution_window(w, 7).collect()}
    assert report == {
        100: (1, Decimal("5.00"), 0, Decimal("0.00"), 0),
        101: (1, Decimal("7.00"), 2, Decimal("11.00"), 0),
        200: (1, Decimal("8.00"), 0, Decimal("0.00"), 0),
        201: (0, Decimal("0.00"), 1, Decimal("8.00"), 0),
        300: (1, Decimal("9.00"), 0, Decimal("0.00"), 0),
    }


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_dir):
    return Warehouse.from_raw(spark, RawExports.read(spark, odd_dir))


@pytest.mark.parametrize("window_days", [0, 7])
def test_against_every_click(odd_warehouse, window_days):
    w = odd_warehouse
    clicks = defaultdict(list)
    for r in w.email_events.select("customer_id", "campaign_id", "click_timestamp").collect():
        if r.click_timestamp is not None and r.customer_id is not None:
            clicks[r.customer_id].append((r.click_timestamp, r.campaign_id))
    want = {}
    for o in w.transactions.select("transaction_id", "customer_id", "transaction_date").collect():
        if o.customer_id is None or o.transaction_date is None:
            continue
        first_day = o.transaction_date - dt.timedelta(days=window_days)
        inside = [c for c in clicks[o.customer_id] if first_day <= c[0].date() <= o.transaction_date]
        if inside:
            want[o.transaction_id] = max(inside)[1]
    got = {
        r.transaction_id: r.clicked_campaign_id
        for r in attribute_orders(w.transactions, w.email_events, window_days).collect()
    }
    assert want
    assert got == want
