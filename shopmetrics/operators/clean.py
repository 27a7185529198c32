"""Row-level cleaning of each raw export.

Each ``clean_*`` function is a single projection over a raw export: no joins,
no shuffles, only built-in expressions, so it fuses with the scan into one
code-generated stage and scales with the number of input splits. Raw columns a
later step still needs (ids as written, keep-rule inputs) are carried under a
``raw_`` prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.dates import parse_date_any, parse_date_numeric
from shopmetrics.functions.numbers import decimal_or_null, is_number, parse_id
from shopmetrics.functions.text import blank_to_null, is_blank, sentence_case, yes_no_flag

# ---------------------------------------------------------------- customers

# Domain typos repaired in e-mail addresses: (wrong ending, right ending).
EMAIL_DOMAIN_FIXES = [
    ("@gmial.com", "@gmail.com"),
    ("@gmal.com", "@gmail.com"),
    ("@gamil.com", "@gmail.com"),
    ("@yaho.com", "@yahoo.com"),
    ("@yahooo.com", "@yahoo.com"),
    ("@hotmal.com", "@hotmail.com"),
    ("@outlok.com", "@outlook.com"),
]
# Placeholder addresses: endings, beginnings and whole values.
PLACEHOLDER_EMAIL_ENDINGS = ["@test.com", "@example.com", "@fake.com"]
PLACEHOLDER_EMAIL_STARTS = ["test@", "fake@", "noemail@", "none@", "na@", "abc@", "123@"]
PLACEHOLDER_EMAIL_VALUES = ["na", "none", "n/a"]


def email_base(raw: Column) -> Column:
    """Trim, drop every space, drop '..' pairs (an odd run keeps one dot), strip edge dots, lower-case."""
    e = F.replace(F.replace(F.trim(raw), F.lit(" "), F.lit("")), F.lit(".."), F.lit(""))
    return F.lower(F.btrim(e, F.lit(".")))


def fix_email_domain(e: Column) -> Column:
    """Repair the first matching misspelt domain ending."""
    fixed = None
    for wrong, right in EMAIL_DOMAIN_FIXES:
        repaired = F.concat(e.substr(F.lit(1), F.length(e) - F.lit(len(wrong))), F.lit(right))
        fixed = F.when(e.endswith(wrong), repaired) if fixed is None else fixed.when(e.endswith(wrong), repaired)
    return fixed.otherwise(e)


def with_clean_email(df: DataFrame, raw_col: str) -> DataFrame:
    """Add ``email`` and ``email_invalid`` from ``raw_col``.

    Each step is its own projection so the cleaned address is computed once
    and then referenced, instead of repeating the whole expression inside
    every typo and placeholder test.
    """
    staged = df.withColumn("_email_base", email_base(F.col(raw_col)))
    staged = staged.withColumn("email", fix_email_domain(F.col("_email_base")))
    return staged.withColumn("email_invalid", email_invalid(F.col("email"))).drop("_email_base")


def email_invalid(email: Column) -> Column:
    """True for placeholder or missing cleaned addresses."""
    cond = email.isNull() | email.isin(PLACEHOLDER_EMAIL_VALUES)
    for end in PLACEHOLDER_EMAIL_ENDINGS:
        cond = cond | email.endswith(end)
    for start in PLACEHOLDER_EMAIL_STARTS:
        cond = cond | email.startswith(start)
    return F.coalesce(cond, F.lit(True))


def name_incomplete(first: Column, last: Column) -> Column:
    return is_blank(first) | is_blank(last)


def clean_name(name: Column, incomplete: Column) -> Column:
    return F.when(~incomplete, sentence_case(name))


def clean_age(raw: Column) -> Column:
    """'twenty-five' is 25, numbers rounded half away from zero, kept when 1..120."""
    value = F.when(F.lower(raw) == "twenty-five", F.lit(25)).when(
        is_number(raw), raw.try_cast("decimal(38,0)").try_cast("int")
    )
    return F.when((value > 0) & (value <= 120), value)


# Gender spellings (upper-cased) mapped to the loaded value.
GENDER_VALUES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country spellings (upper-cased, spaces kept) mapped to the loaded country name.
COUNTRY_VALUES = {
    "GB": "United Kingdom", "UK": "United Kingdom", "UNITED KINGDOM": "United Kingdom",
    "USA": "United States", "U.S.A": "United States", "US": "United States", "UNITED STATES": "United States",
    "CA": "Canada", "CANADA": "Canada",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)


def clean_gender(raw: Column) -> Column:
    return _lookup(GENDER_VALUES, F.upper(raw))


def clean_country(raw: Column) -> Column:
    return _lookup(COUNTRY_VALUES, F.upper(raw))


def clean_segment(raw: Column) -> Column:
    return F.when(is_blank(raw), F.lit("Unassigned")).otherwise(sentence_case(raw))


def clean_customers(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Typed customer columns plus the keep-rule inputs.

    ``carry`` columns (for example the whole raw row) are passed through unchanged;
    every ``clean_*`` function takes them.
    """
    first = raw.select(
        *carry,
        F.col("customer_id").alias("raw_customer_id"),
        parse_id(F.col("customer_id"), trim=True).alias("customer_id"),
        F.col("email").alias("_raw_email"),
        F.col("first_name").alias("_raw_first"),
        F.col("last_name").alias("_raw_last"),
        name_incomplete(F.col("first_name"), F.col("last_name")).alias("name_incomplete"),
        clean_age(F.col("age")).alias("age"),
        clean_gender(F.col("gender")).alias("gender"),
        clean_country(F.col("country")).alias("country"),
        F.col("acquisition_source"),
        parse_date_any(F.col("signup_date")).alias("signup_date"),
        yes_no_flag(F.col("is_subscribed"), trim=True).alias("is_subscribed"),
        clean_segment(F.col("customer_segment")).alias("customer_segment"),
    )
    staged = with_clean_email(first, "_raw_email")
    incomplete = F.col("name_incomplete")
    return staged.select(
        *[c for c in staged.columns if c not in _CUSTOMER_STAGED],
        "customer_id",
        "email",
        "email_invalid",
        clean_name(F.col("_raw_first"), incomplete).alias("first_name"),
        clean_name(F.col("_raw_last"), incomplete).alias("last_name"),
        "name_incomplete",
        "age",
        F.col("age").isNull().alias("age_invalid"),
        "gender",
        "country",
        "acquisition_source",
        "signup_date",
        "is_subscribed",
        "customer_segment",
    )


_CUSTOMER_STAGED = {
    "customer_id", "_raw_email", "_raw_first", "_raw_last", "name_incomplete", "age", "gender", "country",
    "acquisition_source", "signup_date", "is_subscribed", "customer_segment", "email", "email_invalid",
}


CUSTOMER_COLUMNS = [
    "customer_id", "email", "first_name", "last_name", "age", "gender", "country",
    "acquisition_source", "signup_date", "is_subscribed", "customer_segment",
]

# ---------------------------------------------------------------- campaigns

# The fire emoji and the way it reads when its UTF-8 bytes are decoded as Windows-1252.
FIRE_EMOJI = "\U0001F525"
FIRE_EMOJI_MISDECODED = "ðŸ”¥"

_HHMM = r"^([01][0-9]|2[0-3]):([0-5][0-9])\z"
_HHMMSS = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
_AMPM = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])\z"
# Discounts on offer, in percent; other values load as 0.
DISCOUNT_LEVELS = [10, 15, 20, 25]


def clean_subject(raw: Column) -> Column:
    s = F.replace(F.replace(raw, F.lit(FIRE_EMOJI), F.lit("")), F.lit(FIRE_EMOJI_MISDECODED), F.lit(""))
    return F.ltrim(s)


def clean_send_time(raw: Column) -> Column:
    """Time text as 24-hour HH:mm:00; seconds are dropped, other shapes NULL."""
    hour12 = F.regexp_extract(raw, _AMPM, 1).cast("int") % 12
    pm = F.upper(F.regexp_extract(raw, _AMPM, 3)) == "PM"
    hour24 = hour12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return (
        F.when(raw.rlike(_HHMM), F.concat(raw, F.lit(":00")))
        .when(raw.rlike(_HHMMSS), F.concat(F.substring(raw, 1, 5), F.lit(":00")))
        .when(
            raw.rlike(_AMPM),
            F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), F.regexp_extract(raw, _AMPM, 2), F.lit(":00")),
        )
    )


def clean_discount(raw: Column) -> Column:
    levels = "|".join(str(d) for d in DISCOUNT_LEVELS)
    pattern = rf"^({levels})(%| percent)?\z"
    low = F.lower(raw)
    return F.when(low.rlike(pattern), F.regexp_extract(low, pattern, 1).cast("int")).otherwise(F.lit(0))


def clean_campaigns(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return raw.select(
        *carry,
        F.col("campaign_id").alias("raw_campaign_id"),
        parse_id(F.col("campaign_id")).alias("campaign_id"),
        F.col("campaign_name"),
        F.upper(F.trim(F.col("variant"))).alias("variant"),
        clean_subject(F.col("subject_line")).alias("subject_line"),
        parse_date_any(F.col("send_date")).alias("send_date"),
        clean_send_time(F.col("send_time")).alias("send_time"),
        sentence_case(F.col("campaign_type")).alias("campaign_type"),
        clean_discount(F.col("discount_offered")).alias("discount_percent"),
        F.when(F.col("total_sent").rlike(r"^-?[0-9]+\z"), F.col("total_sent").try_cast("int")).alias("total_sent"),
        F.when(
            is_number(F.col("marketing_cost")),
            F.col("marketing_cost").try_cast("decimal(38,0)").try_cast("decimal(10,2)"),
        ).alias("marketing_cost"),
    )


CAMPAIGN_COLUMNS = [
    "campaign_id", "campaign_name", "variant", "subject_line", "send_date", "send_time",
    "campaign_type", "discount_percent", "total_sent", "marketing_cost",
]

# ---------------------------------------------------------------- e-mail events

_CLICK_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def clean_events(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    click = F.col("click_timestamp")
    return raw.select(
        *carry,
        F.col("event_id").alias("raw_event_id"),
        F.col("campaign_id").alias("raw_campaign_id"),
        F.col("customer_id").alias("raw_customer_id"),
        parse_id(F.col("event_id")).alias("event_id"),
        parse_id(F.col("campaign_id")).alias("campaign_id"),
        parse_id(F.col("customer_id")).alias("customer_id"),
        F.replace(F.col("email"), F.lit(" "), F.lit("")).alias("email"),
        sentence_case(F.col("sent_status")).alias("sent_status"),
        yes_no_flag(F.col("opened")).alias("opened"),
        parse_date_any(F.col("open_timestamp")).cast("timestamp_ntz").alias("open_timestamp"),
        yes_no_flag(F.col("clicked")).alias("clicked"),
        F.when(click.rlike(_CLICK_TS), click.try_cast("timestamp_ntz")).alias(
            "click_timestamp"
        ),
        yes_no_flag(F.col("unsubscribed")).alias("unsubscribed"),
        blank_to_null(sentence_case(F.col("device_type"))).alias("device_type"),
        blank_to_null(sentence_case(F.col("email_client"))).alias("email_client"),
        F.col("ingested_at"),
        # The opening to the second, where the source wrote it so; ``open_timestamp`` holds bare dates only.
        F.when(F.col("open_timestamp").rlike(_CLICK_TS), F.col("open_timestamp").try_cast("timestamp_ntz")).alias("opened_at"),
    )


EVENT_COLUMNS = [
    "event_id", "campaign_id", "customer_id", "email", "sent_status", "opened", "open_timestamp",
    "clicked", "click_timestamp", "unsubscribed", "device_type", "email_client",
]

# ---------------------------------------------------------------- transactions

# Synonyms folded into canonical source channels after sentence casing.
CHANNEL_SYNONYMS = {"Organic": "Organic_search", "Social": "Social_media"}


def clean_label(raw: Column) -> Column:
    """Sentence case, then empty or blank to NULL."""
    return blank_to_null(sentence_case(raw))


def normalize_channel(raw: Column) -> Column:
    cleaned = clean_label(raw)
    out = None
    for synonym, canonical in CHANNEL_SYNONYMS.items():
        out = F.when(cleaned == synonym, F.lit(canonical)) if out is None else out.when(cleaned == synonym, F.lit(canonical))
    return out.otherwise(cleaned)


def clean_quantity(raw: Column) -> Column:
    q = F.floor(decimal_or_null(raw, 38, 1)).try_cast("int")
    return F.when(q > 0, q)


def clean_transactions(raw: DataFrame, fold_synonyms: bool = True, carry: Sequence[Column] = ()) -> DataFrame:
    revenue = decimal_or_null(F.col("revenue"), 10, 2)
    discount = decimal_or_null(F.col("discount_applied"), 5, 2)
    channel = normalize_channel(F.col("source_channel")) if fold_synonyms else clean_label(F.col("source_channel"))
    return raw.select(
        *carry,
        F.col("transaction_id").alias("raw_transaction_id"),
        F.col("customer_id").alias("raw_customer_id"),
        F.col("campaign_id").alias("raw_campaign_id"),
        parse_id(F.col("transaction_id")).alias("transaction_id"),
        parse_id(F.col("customer_id")).alias("customer_id"),
        parse_date_numeric(F.col("transaction_date")).alias("transaction_date"),
        # The sign counts as written, before rounding to cents.
        F.when(F.col("revenue").try_cast("double") >= 0, revenue).alias("revenue"),
        clean_quantity(F.col("quantity")).alias("quantity"),
        clean_label(F.col("product_category")).alias("product_category"),
        F.when(F.col("discount_applied").try_cast("double") > 0, discount).alias("discount_applied"),
        clean_label(F.col("payment_method")).alias("payment_method"),
        clean_label(F.col("order_status")).alias("order_status"),
        channel.alias("source_channel"),
        parse_id(F.col("campaign_id")).alias("campaign_id"),
        F.col("ingested_at"),
    )


TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "revenue", "quantity", "product_category",
    "discount_applied", "payment_method", "order_status", "source_channel", "campaign_id",
]

# ---------------------------------------------------------------- marketing spend


def clean_spend_amount(raw: Column) -> Column:
    """Currency marks, signs and thousands separators removed; NULL when nothing numeric is left."""
    digits = F.regexp_replace(raw, r"[^0-9.]", "")
    return F.when(~is_blank(raw) & is_number(digits), digits.try_cast("decimal(10,2)"))


def clean_count(raw: Column) -> Column:
    return F.when(~is_blank(raw), decimal_or_null(raw, 15, 1))


def clean_spend(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    return raw.select(
        *carry,
        F.col("date").alias("raw_date"),
        parse_date_numeric(F.col("date")).alias("spend_date"),
        F.lower(F.trim(F.col("channel"))).alias("channel"),
        clean_spend_amount(F.col("spend_amount")).alias("spend_amount"),
        clean_count(F.col("impressions")).alias("impressions"),
        clean_count(F.col("clicks")).alias("clicks"),
        clean_count(F.col("conversions")).alias("conversions"),
        F.col("ingested_at"),
    )


SPEND_LINE_COLUMNS = ["spend_date", "channel", "spend_amount", "impressions", "clicks", "conversions"]

# ---------------------------------------------------------------- web sessions

# Known landing paths and the page names they load as; other paths load as NULL.
LANDING_PAGES = {"/home": "Home", "/products": "Products", "/sale": "Sale", "/category/electronics": "Electronics"}
_SESSION_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def whole_part(raw: Column) -> Column:
    """The largest whole number not above a plain number, read from its text, however many decimals it has."""
    whole = F.split_part(raw, F.lit("."), F.lit(1)).try_cast("int")
    below = raw.startswith("-") & F.split_part(raw, F.lit("."), F.lit(2)).rlike("[1-9]")
    return F.when(is_number(raw), F.when(below, F.try_subtract(whole, F.lit(1))).otherwise(whole))


def clean_sessions(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    traffic = F.col("traffic_source")
    duration = F.col("session_duration_seconds")
    bot = F.col("is_bot")
    return raw.select(
        *carry,
        F.col("session_id").alias("raw_session_id"),
        F.col("customer_id").alias("raw_customer_id"),
        F.col("campaign_id").alias("raw_campaign_id"),
        parse_id(F.col("session_id")).alias("session_id"),
        parse_id(F.col("customer_id")).alias("customer_id"),
        parse_date_numeric(F.col("session_date")).alias("session_date"),
        F.when(F.col("session_start_time").rlike(_SESSION_TIME), F.col("session_start_time")).alias("session_start_time"),
        F.when(is_blank(traffic), traffic).otherwise(sentence_case(traffic)).alias("traffic_source"),
        _lookup(LANDING_PAGES, F.col("landing_page")).alias("landing_page"),
        decimal_or_null(F.col("pages_viewed"), 38, 0).try_cast("int").alias("pages_viewed"),
        F.when(is_number(duration) & (duration.try_cast("double") >= 0), F.split_part(duration, F.lit("."), F.lit(1)).try_cast("int")).alias("session_duration_seconds"),
        sentence_case(blank_to_null(F.col("device"))).alias("device"),
        sentence_case(blank_to_null(F.col("browser"))).alias("browser"),
        decimal_or_null(F.col("converted"), 38, 6).try_cast("int").alias("converted"),
        F.when(F.col("converted") == "0", F.lit(0).cast("decimal(10,2)"))
        .otherwise(decimal_or_null(F.col("conversion_value"), 10, 2))
        .alias("conversion_value"),
        parse_id(F.col("campaign_id")).alias("campaign_id"),
        decimal_or_null(F.col("is_bounce"), 38, 6).try_cast("int").alias("is_bounce"),
        F.when(bot.isNull(), F.lit(None).cast("int"))
        .when(F.trim(bot) == "", F.lit(0))
        .otherwise(whole_part(bot))
        .alias("is_bot"),
        F.col("ingested_at"),
    )


SESSION_COLUMNS = [
    "session_id", "customer_id", "session_date", "session_start_time", "traffic_source", "landing_page",
    "pages_viewed", "session_duration_seconds", "device", "browser", "converted", "conversion_value",
    "campaign_id", "is_bounce",
]
