"""Reports checked against brute-force Python versions computed from their inputs."""

import calendar
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shopmetrics.plans import ab, export, finance, segments, trends
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.raw import RawExports

MONTHS = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir)
    return raw, Warehouse.from_raw(spark, raw)


def half_up(value, places=2):
    if value is None:
        return None
    q = Decimal(1).scaleb(-places)
    return float(Decimal(str(value)).quantize(q, rounding=ROUND_HALF_UP))


def pct_change(new, old):
    if new is None or old is None or old == 0:
        return None
    return half_up((Decimal(str(new)) - Decimal(str(old))) / Decimal(str(old)) * 100)


def py_date(text, month_names=True):
    """The date rule written plainly in Python."""
    if text is None:
        return None
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) or re.fullmatch(r"\d{4}/\d{2}/\d{2}", text):
            return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        m = re.fullmatch(r"(\d{2})([-/])(\d{2})\2(\d{4})", text)
        if m:
            a, b, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
            return dt.date(y, b, a) if a > 12 else dt.date(y, a, b)
        if month_names:
            m = re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", text)
            if m and m.group(1).lower() in MONTHS:
                return dt.date(int(m.group(3)), MONTHS[m.group(1).lower()], int(m.group(2)))
            m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", text)
            if m and m.group(2).lower() in MONTHS:
                return dt.date(int(m.group(3)), MONTHS[m.group(2).lower()], int(m.group(1)))
    except ValueError:
        return None
    return None


def py_id(text):
    m = re.fullmatch(r"(\d+)(\.0)?", text or "")
    return int(m.group(1)) if m and int(m.group(1)) < 2**63 else None


def test_lift_winner_and_dropoff(odd):
    _, w = odd
    eng = {r.variant: r for r in ab.ab_engagement(w).collect()}
    for r in ab.ab_lift(w).collect():
        a, b = getattr(eng["A"], r.metric), getattr(eng["B"], r.metric)
        assert (r.a_value, r.b_value) == (a, b)
        want = None if not a else half_up((Decimal(str(b)) - Decimal(str(a))) / Decimal(str(a)) * 100, 1)
        assert r.lift_pct == want
    funnel = {r.variant: r for r in ab.ab_funnel(w).collect()}
    for r in ab.ab_stage_winner(w).collect():
        a, b = getattr(funnel["A"], r.stage), getattr(funnel["B"], r.stage)
        want = None if a is None or b is None else ("A" if a > b else "B" if b > a else "tie")
        assert r.winner == want
    drops = ab.ab_funnel_dropoff(w).collect()
    assert len(drops) == 2 * len(ab.FUNNEL_STAGES)
    for r in drops:
        assert r.rate == getattr(funnel[r.variant], r.stage)
        assert r.dropoff == (None if r.rate is None else half_up(100 - Decimal(str(r.rate))))


def test_ltv_to_cac_and_bands(odd):
    _, w = odd
    ltv = {r.acquisition_source: r for r in finance.fin_ltv_by_source(w).collect()}
    spend = {r.channel: r.total_spend for r in finance.spend_by_channel(w.marketing_spend).collect()}
    rows = finance.fin_ltv_cac(w).collect()
    channels = {r.channel_name for r in w.channels.collect()}
    assert {r.channel for r in rows} == channels & set(ltv)
    bands = {r.channel: r.band for r in finance.fin_ltv_cac_band(w).collect()}
    for r in rows:
        s, buyers = spend.get(r.channel), ltv[r.channel].customers
        cac = None if s is None or not buyers else half_up(Decimal(s) / buyers)
        assert r.cac_per_buyer == cac
        want = None if not cac else half_up(Decimal(str(ltv[r.channel].ltv)) / Decimal(str(cac)))
        assert r.ltv_to_cac == want
        v = r.ltv_to_cac
        band = ("no acquisition cost" if v is None else "losing money" if v < 1 else "breakeven to moderate" if v <= 3
                else "healthy" if v <= 5 else "underinvesting")
        assert bands[r.channel] == band


def _in_window(d):
    return d is not None and dt.date(2023, 1, 1) <= d <= dt.date(2024, 12, 30)


def test_email_mom_yoy_against_python(odd):
    _, w = odd
    spend, revenue = {}, {}
    for r in w.marketing_spend.collect():
        if _in_window(r.spend_date) and r.channel.strip().lower() == "email" and r.spend_amount is not None:
            k = (r.spend_date.year, r.spend_date.month)
            spend[k] = spend.get(k, Decimal(0)) + r.spend_amount
    months_with_spend = {
        r.spend_date.month for r in w.marketing_spend.collect()
        if _in_window(r.spend_date) and r.channel.strip().lower() == "email" and r.spend_date.year in (2023, 2024)
    }
    for r in w.transactions.collect():
        if _in_window(r.transaction_date) and (r.source_channel or "").strip().lower() == "email" and r.revenue is not None:
            k = (r.transaction_date.year, r.transaction_date.month)
            revenue[k] = revenue.get(k, Decimal(0)) + r.revenue
    rows = trends.ts_email_mom_yoy(w).orderBy("no_").collect()
    assert [r.no_ for r in rows] == sorted(months_with_spend)
    prev = None
    for r in rows:
        assert r.month_name == calendar.month_name[r.no_]
        assert r.spend_y1 == spend.get((2023, r.no_)) and r.revenue_y2 == revenue.get((2024, r.no_))
        assert r.yoy_spend == pct_change(r.spend_y2, r.spend_y1)
        if prev is not None:
            assert r.mom_spend_y2 == pct_change(r.spend_y2, prev.spend_y2)
            assert r.mom_revenue_y1 == pct_change(r.revenue_y1, prev.revenue_y1)
        else:
            assert r.mom_spend_y1 is None
        prev = r


def test_yearly_roas_against_python(odd):
    _, w = odd
    spend, revenue = {}, {}
    for r in w.marketing_spend.collect():
        if _in_window(r.spend_date):
            k = (r.channel.strip().lower(), r.spend_date.year)
            spend[k] = (spend.get(k) or Decimal(0)) + r.spend_amount if r.spend_amount is not None else spend.get(k)
    for r in w.transactions.collect():
        if _in_window(r.transaction_date):
            k = ((r.source_channel or "").strip().lower() or None, r.transaction_date.year)
            revenue[k] = (revenue.get(k) or Decimal(0)) + r.revenue if r.revenue is not None else revenue.get(k)
    rows = {(r.channel, r.year): r for r in trends.ts_yearly_roas(w).collect()}
    assert set(rows) == set(spend) | set(revenue)
    for (channel, year), r in rows.items():
        assert r.total_spend == spend.get((channel, year)) and r.total_revenue == revenue.get((channel, year))
        s, v = r.total_spend, r.total_revenue
        assert r.roas == (None if not s or v is None else half_up(v / s))
        assert r.spend_growth_pct == pct_change(s, spend.get((channel, year - 1)))
        assert r.revenue_growth_pct == pct_change(v, revenue.get((channel, year - 1)))


def test_top_n_lists(odd):
    _, w = odd
    ranking = segments.seg_campaign_ranking(w).collect()
    rows = segments.seg_campaign_top_n(w).collect()
    by_rev = sorted(ranking, key=lambda r: (r.revenue is None, -(r.revenue or 0), r.campaign_id))
    top = [r.campaign_id for r in rows if r.list == "top_revenue"]
    assert top == [r.campaign_id for r in by_rev[:10]]
    assert [r.rank_by_revenue for r in by_rev] == list(range(1, len(by_rev) + 1))
    bottom = [r.campaign_id for r in sorted((r for r in rows if r.list == "bottom_revenue"), key=lambda r: r.position)]
    nonnull = sorted((r for r in ranking if r.revenue is not None), key=lambda r: (r.revenue, r.campaign_id))
    assert bottom == [r.campaign_id for r in nonnull[:3]]
    per_email = [r for r in rows if r.list == "top_revenue_per_email"]
    want = sorted((r for r in ranking if r.revenue_per_email is not None), key=lambda r: (-r.revenue_per_email, r.campaign_id))
    assert [r.campaign_id for r in sorted(per_email, key=lambda r: r.position)] == [r.campaign_id for r in want[:10]]


def test_export_round_trip(spark, odd, scratch):
    _, w = odd
    report = {r.table_name: r.rows_written for r in export.export_clean_csv(w, scratch).collect()}
    assert report["channels"] == 8
    back = export.read_csv(spark, f"{scratch}/marketing_spend", w.marketing_spend)
    assert back.exceptAll(w.marketing_spend).count() == 0 and w.marketing_spend.exceptAll(back).count() == 0
    assert report["transactions"] == w.transactions.count()
    text = spark.read.text(f"{scratch}/channels", wholetext=True).collect()
    body = "".join(r.value for r in text)
    assert body.startswith('"channel_id";"channel_name";"channel_type"\r\n')
    assert '"1";"email";"owned"\r\n' in body
