"""Cleaning expressions on literal rows: valid, blank, NULL, odd case, spacing and malformed values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmetrics.functions import parse_date_any, parse_date_numeric, parse_id, ratio, sentence_case, yes_no_flag
from shopmetrics.operators import clean as C


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_numeric_shapes(spark):
    values = ["2024-02-29", "2023/08/20", "05-06-2024", "13-05-2024", "05/13/2024", "31/02/2024", "2024-02-31"]
    assert one_col(spark, values, parse_date_numeric) == [
        dt.date(2024, 2, 29), dt.date(2023, 8, 20), dt.date(2024, 5, 6), dt.date(2024, 5, 13),
        dt.date(2024, 5, 13), None, None,
    ]


def test_dates_month_names_and_rejects(spark):
    values = ["May 3, 2023", "MAY 13, 2023", "10 July 2024", "1 august 2023", "Sep 3, 2023",
              "2023-01-01 18:51:25", " 2023-01-01", "not a date", "", None, "00-12-2024", "2024-1-05"]
    assert one_col(spark, values, parse_date_any) == [
        dt.date(2023, 5, 3), dt.date(2023, 5, 13), dt.date(2024, 7, 10), dt.date(2023, 8, 1),
        None, None, None, None, None, None, None, None,
    ]
    assert one_col(spark, ["May 3, 2023", "10 July 2024"], parse_date_numeric) == [None, None]


def test_parse_id(spark):
    values = ["123", "123.0", " 123", "123.5", "abc", "", None, "-5", "99999999999999999999"]
    assert one_col(spark, values, parse_id) == [123, 123, None, None, None, None, None, None, None]
    assert one_col(spark, [" 123 ", "7.0 "], lambda c: parse_id(c, trim=True)) == [123, 7]


def test_sentence_case_keeps_the_leading_space_quirk(spark):
    values = [" JOHN", "mary ann", "ÉLODIE", "x  ", "", None]
    assert one_col(spark, values, sentence_case) == ["john", "Mary ann", "Élodie", "X  ", "", None]


def test_yes_no_flags(spark):
    values = ["Yes", "NO", "1", "0", "true", "False", " yes ", "maybe", "", None]
    assert one_col(spark, values, yes_no_flag) == [1, 0, 1, 0, 1, 0, None, None, None, None]
    assert one_col(spark, [" yes ", " No"], lambda c: yes_no_flag(c, trim=True)) == [1, 0]


def test_email_cleaning(spark):
    rows = [
        (" Ann..Lee@GMIAL.com ",), ("bob @yaho.com",), ("...x...y@outlok.com.",), ("test@shop.com",),
        ("someone@example.com",), ("N/A",), ("",), (None,), ("ok@hotmal.com",),
    ]
    df = C.with_clean_email(spark.createDataFrame(rows, "raw string"), "raw")
    got = [(r.email, r.email_invalid) for r in df.collect()]
    assert got == [
        ("annlee@gmail.com", False), ("bob@yahoo.com", False), ("x.y@outlook.com", False), ("test@shop.com", True),
        ("someone@example.com", True), ("n/a", True), ("", False), (None, True), ("ok@hotmail.com", False),
    ]


def test_age_gender_country(spark):
    ages = ["42", "42.5", "0", "150", "120", "121", "twenty-five", "Twenty-Five", "abc", "", None, "0.4"]
    assert one_col(spark, ages, C.clean_age) == [42, 43, None, None, 120, None, 25, 25, None, None, None, None]
    assert one_col(spark, ["m", "FEMALE", "Other", "", None, " M"], C.clean_gender) == [
        "Male", "Female", None, None, None, None]
    assert one_col(spark, ["uk", "U.S.A", "U.S.A.", " usa ", "canada", "Germany"], C.clean_country) == [
        "United Kingdom", "United States", None, None, "Canada", None]


def test_campaign_fields(spark):
    times = ["7:45 PM", "12:00 AM", "12:30 PM", "08:15", "21:45:30", "", None, "25:00"]
    assert one_col(spark, times, C.clean_send_time) == [
        "19:45:00", "00:00:00", "12:30:00", "08:15:00", "21:45:00", None, None, None]
    discounts = ["15", "15%", "20 PERCENT", "30%", "none", "", None, " 10"]
    assert one_col(spark, discounts, C.clean_discount) == [15, 15, 20, 0, 0, 0, 0, 0]
    # Subject lines with the fire emoji and its mis-decoded form, made up for the test.
    subjects = ["\U0001F525 Hot deals", "ðŸ”¥ Members save more", "  Free delivery"]
    assert one_col(spark, subjects, C.clean_subject) == ["Hot deals", "Members save more", "Free delivery"]


def test_money_and_counts(spark):
    amounts = ["12.30", "$12.30", "USD 12.30", "1,012.30", "-12.30", "N/A", "", None, "1.2.3"]
    assert one_col(spark, amounts, C.clean_spend_amount) == [
        Decimal("12.30"), Decimal("12.30"), Decimal("12.30"), Decimal("1012.30"), Decimal("12.30"),
        None, None, None, None]
    quantities = ["3", "3.0", "3.96", "0", "-1", "two", "", None, "0.4"]
    assert one_col(spark, quantities, C.clean_quantity) == [3, 3, 4, None, None, None, None, None, None]


def test_channel_synonyms(spark):
    values = ["organic", " Social", "Organic_search", "EMAIL  ", "", None]
    assert one_col(spark, values, C.normalize_channel) == [
        "Organic_search", "social", "Organic_search", "Email  ", None, None]


@pytest.mark.parametrize(
    "n,d,expected",
    [(1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (1, 0, None), (0, 5, 0.0), (5, 4, 125.0), (1, 200, 0.5)],
)
def test_ratio_rounds_half_away_from_zero(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(ratio(F.col("n"), F.col("d"))).first()[0] == expected


def test_ratio_exact_at_half_way(spark):
    # 0.125 * 100 = 12.5 exactly; 2.675 as a double would round down, decimals do not.
    df = spark.createDataFrame([(Decimal("2.675"), Decimal("1"))], "n decimal(10,3), d decimal(10,0)")
    assert df.select(ratio(F.col("n"), F.col("d"), times=1)).first()[0] == 2.68
