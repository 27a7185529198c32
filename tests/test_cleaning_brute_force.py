"""Each export's cleaning against a plain-Python version of the same rules, row by row."""

import datetime as dt
import re
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import clean as C
from shopmetrics.sources.raw import RawExports

from test_reports import py_date

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return RawExports.read(spark, odd_dir)


def blank(s):
    return s is None or s.strip(" ") == ""


def sentence(s):
    return None if s is None else (s[:1].upper() + s[1:].lower()).lstrip(" ")


def nullify_blank(s):
    return None if s is None or s.strip(" ") == "" else s


def py_id(s, trim=False):
    if s is None:
        return None
    s = s.strip(" ") if trim else s
    m = re.fullmatch(r"([0-9]+)(\.0)?", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**63 else None


def num(s):
    return Decimal(s) if s is not None and NUMBER.fullmatch(s) else None


def q(d, places):
    return None if d is None else d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def fits(d, precision, scale):
    return d is not None and abs(d) < Decimal(10) ** (precision - scale)


def flag(s, trim=False):
    if s is None:
        return None
    k = (s.strip(" ") if trim else s).lower()
    return 1 if k in ("yes", "true", "1") else 0 if k in ("no", "false", "0") else None


def compare(spark_df, raw_cols, py_fn, out_cols):
    rows = spark_df.collect()
    assert rows
    for r in rows:
        want = py_fn(r["raw_row"])
        got = {c: r[c] for c in out_cols}
        assert got == {c: want[c] for c in out_cols}, (r["raw_row"], got, want)


def whole(df):
    return [F.struct(*[F.col(c) for c in df.columns]).alias("raw_row")]


def py_customer(r):
    e = r["email"]
    if e is not None:
        e = e.strip(" ").replace(" ", "").replace("..", "").strip(".").lower()
        for wrong, right in C.EMAIL_DOMAIN_FIXES:
            if e.endswith(wrong):
                e = e[: -len(wrong)] + right
                break
    invalid = e is None or e in ("na", "none", "n/a") or any(e.endswith(x) for x in ("@test.com", "@example.com", "@fake.com")) or any(
        e.startswith(x) for x in ("test@", "fake@", "noemail@", "none@", "na@", "abc@", "123@"))
    incomplete = blank(r["first_name"]) or blank(r["last_name"])
    a = r["age"]
    age = 25 if a is not None and a.lower() == "twenty-five" else (int(q(num(a), 0)) if num(a) is not None else None)
    age = age if age is not None and 0 < age <= 120 else None
    g = (r["gender"] or "").upper()
    gender = "Male" if g in ("M", "MALE") else "Female" if g in ("F", "FEMALE") else None
    c = (r["country"] or "").upper()
    country = ("United Kingdom" if c in ("GB", "UK", "UNITED KINGDOM") else "United States" if c in ("USA", "U.S.A", "US", "UNITED STATES")
               else "Canada" if c in ("CA", "CANADA") else None)
    seg = r["customer_segment"]
    return {
        "customer_id": py_id(r["customer_id"], trim=True), "email": e, "email_invalid": invalid,
        "first_name": None if incomplete else sentence(r["first_name"]),
        "last_name": None if incomplete else sentence(r["last_name"]),
        "name_incomplete": incomplete, "age": age, "age_invalid": age is None, "gender": gender, "country": country,
        "acquisition_source": r["acquisition_source"], "signup_date": py_date(r["signup_date"]),
        "is_subscribed": flag(r["is_subscribed"], trim=True),
        "customer_segment": "Unassigned" if blank(seg) else sentence(seg),
    }


def test_customers(raw):
    out = ["customer_id", "email", "email_invalid", "first_name", "last_name", "name_incomplete", "age", "age_invalid",
           "gender", "country", "acquisition_source", "signup_date", "is_subscribed", "customer_segment"]
    compare(C.clean_customers(raw.customers, whole(raw.customers)), None, py_customer, out)


def py_time(t):
    if t is None:
        return None
    if re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]", t):
        return t + ":00"
    if re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
        return t[:5] + ":00"
    m = re.fullmatch(r"(0?[1-9]|1[0-2]):([0-5][0-9]) ?([AaPp][Mm])", t)
    if m:
        h = int(m.group(1)) % 12 + (12 if m.group(3).upper() == "PM" else 0)
        return f"{h:02d}:{m.group(2)}:00"
    return None


def py_campaign(r):
    d = (r["discount_offered"] or "").lower()
    m = re.fullmatch(r"(10|15|20|25)(%| percent)?", d)
    subject = r["subject_line"]
    if subject is not None:
        subject = subject.replace("\U0001F525", "").replace("ðŸ”¥", "").lstrip(" ")
    cost = q(num(r["marketing_cost"]), 0)
    sent = r["total_sent"]
    return {
        "campaign_id": py_id(r["campaign_id"]), "campaign_name": r["campaign_name"],
        "variant": None if r["variant"] is None else r["variant"].strip(" ").upper(), "subject_line": subject,
        "send_date": py_date(r["send_date"]), "send_time": py_time(r["send_time"]),
        "campaign_type": sentence(r["campaign_type"]), "discount_percent": int(m.group(1)) if m else 0,
        "total_sent": int(sent) if sent is not None and re.fullmatch(r"-?[0-9]+", sent) and abs(int(sent)) < 2**31 else None,
        "marketing_cost": cost if fits(cost, 10, 2) else None,
    }


def test_campaigns(raw):
    compare(C.clean_campaigns(raw.email_campaigns, whole(raw.email_campaigns)), None, py_campaign, C.CAMPAIGN_COLUMNS)


def py_event(r):
    d = py_date(r["open_timestamp"])
    click = r["click_timestamp"]
    click_ts = None
    if click is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", click):
        try:
            click_ts = dt.datetime.strptime(click, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            click_ts = None
    return {
        "event_id": py_id(r["event_id"]), "campaign_id": py_id(r["campaign_id"]), "customer_id": py_id(r["customer_id"]),
        "email": None if r["email"] is None else r["email"].replace(" ", ""), "sent_status": sentence(r["sent_status"]),
        "opened": flag(r["opened"]), "open_timestamp": None if d is None else dt.datetime(d.year, d.month, d.day),
        "clicked": flag(r["clicked"]), "click_timestamp": click_ts, "unsubscribed": flag(r["unsubscribed"]),
        "device_type": nullify_blank(sentence(r["device_type"])), "email_client": nullify_blank(sentence(r["email_client"])),
    }


def test_events(raw):
    compare(C.clean_events(raw.email_events, whole(raw.email_events)), None, py_event, C.EVENT_COLUMNS)


def py_transaction(r):
    rev = num(r["revenue"])
    rev = q(rev, 2) if rev is not None and rev >= 0 else None
    qty = num(r["quantity"])
    qty = None if qty is None else int(q(qty, 1).to_integral_value(rounding=ROUND_FLOOR))
    disc = num(r["discount_applied"])
    disc = q(disc, 2) if disc is not None and disc > 0 else None
    channel = nullify_blank(sentence(r["source_channel"]))
    channel = {"Organic": "Organic_search", "Social": "Social_media"}.get(channel, channel)
    return {
        "transaction_id": py_id(r["transaction_id"]), "customer_id": py_id(r["customer_id"]),
        "transaction_date": py_date(r["transaction_date"], month_names=False),
        "revenue": rev if fits(rev, 10, 2) else None, "quantity": qty if qty is not None and qty > 0 else None,
        "product_category": nullify_blank(sentence(r["product_category"])), "discount_applied": disc if fits(disc, 5, 2) else None,
        "payment_method": nullify_blank(sentence(r["payment_method"])), "order_status": nullify_blank(sentence(r["order_status"])),
        "source_channel": channel, "campaign_id": py_id(r["campaign_id"]),
    }


def test_transactions(raw):
    compare(C.clean_transactions(raw.transactions, carry=whole(raw.transactions)), None, py_transaction, C.TRANSACTION_COLUMNS)


def py_spend(r):
    a = r["spend_amount"]
    amount = None
    if not blank(a):
        digits = re.sub(r"[^0-9.]", "", a)
        amount = q(Decimal(digits), 2) if NUMBER.fullmatch(digits) else None

    def count(s):
        return None if blank(s) or num(s) is None else q(num(s), 1)

    return {
        "spend_date": py_date(r["date"], month_names=False),
        "channel": None if r["channel"] is None else r["channel"].strip(" ").lower(),
        "spend_amount": amount if fits(amount, 10, 2) else None,
        "impressions": count(r["impressions"]), "clicks": count(r["clicks"]), "conversions": count(r["conversions"]),
    }


def test_spend(raw):
    compare(C.clean_spend(raw.marketing_spend, whole(raw.marketing_spend)), None, py_spend, C.SPEND_LINE_COLUMNS)


def py_session(r):
    t = r["traffic_source"]
    pages = num(r["pages_viewed"])
    duration = num(r["session_duration_seconds"])
    value = Decimal("0.00") if r["converted"] == "0" else q(num(r["conversion_value"]), 2)
    bot = r["is_bot"]
    if bot is None:
        is_bot = None
    elif bot.strip(" ") == "":
        is_bot = 0
    else:
        is_bot = None if num(bot) is None else int(num(bot).to_integral_value(rounding=ROUND_FLOOR))
    start = r["session_start_time"]
    return {
        "session_id": py_id(r["session_id"]), "customer_id": py_id(r["customer_id"]),
        "session_date": py_date(r["session_date"], month_names=False),
        "session_start_time": start if start is not None and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", start) else None,
        "traffic_source": t if blank(t) else sentence(t),
        "landing_page": C.LANDING_PAGES.get(r["landing_page"]),
        "pages_viewed": None if pages is None else int(q(pages, 0)),
        "session_duration_seconds": None if duration is None or duration < 0 else int(duration.to_integral_value(rounding=ROUND_FLOOR)),
        "device": sentence(nullify_blank(r["device"])), "browser": sentence(nullify_blank(r["browser"])),
        "converted": None if num(r["converted"]) is None else int(num(r["converted"])),
        "conversion_value": value if fits(value, 10, 2) else None, "campaign_id": py_id(r["campaign_id"]),
        "is_bounce": None if num(r["is_bounce"]) is None else int(num(r["is_bounce"])), "is_bot": is_bot,
    }


def test_sessions(raw):
    compare(C.clean_sessions(raw.web_sessions, whole(raw.web_sessions)), None, py_session, [*C.SESSION_COLUMNS, "is_bot"])

