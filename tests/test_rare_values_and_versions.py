"""Values that are rare in exports, and what written tables promise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmetrics.functions import parse_id
from shopmetrics.operators import clean as C
from shopmetrics.operators.clean import whole_part
from shopmetrics.plans import incremental
from shopmetrics.plans.export import read_csv, write_csv
from shopmetrics.sources.raw import RawExports
from shopmetrics.sources.tables import committed_in_run, new_version_name, read_table, write_version


def cleaned(raw, clean, column, **values):
    """The cleaned ``column`` of a raw row whose other fields are empty."""
    row = raw.sparkSession.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in raw.schema])
    return clean(row).first()[column]


@pytest.mark.parametrize("raw, expected", [("0.4999999", None), ("0.5", 1), ("120.4999999", 120), ("30\n", None)])
def test_age_is_rounded_once(spark, raw, expected):
    assert spark.range(1).select(C.clean_age(F.lit(raw))).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [("7:45PM", None), ("7:45 PM", "19:45:00"), ("08:15\n", None), ("08:15", "08:15:00")])
def test_send_time_shapes(spark, raw, expected):
    assert spark.range(1).select(C.clean_send_time(F.lit(raw))).first()[0] == expected


def test_line_breaks_are_not_part_of_ids_and_discounts(spark):
    assert spark.range(1).select(parse_id(F.lit("123\n")), C.clean_discount(F.lit("15%\n"))).first()[:] == (None, 0)


def test_signs_count_before_rounding(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir).transactions
    assert cleaned(raw, C.clean_transactions, "revenue", revenue="-0.001") is None
    assert cleaned(raw, C.clean_transactions, "revenue", revenue="0.001") == 0
    assert cleaned(raw, C.clean_transactions, "discount_applied", discount_applied="0.001") == 0
    assert cleaned(raw, C.clean_transactions, "discount_applied", discount_applied="0") is None


def test_durations_are_cut_and_pages_rounded_once(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir).web_sessions
    assert cleaned(raw, C.clean_sessions, "session_duration_seconds", session_duration_seconds="119.99999999") == 119
    assert cleaned(raw, C.clean_sessions, "session_duration_seconds", session_duration_seconds="-0.5") is None
    assert cleaned(raw, C.clean_sessions, "pages_viewed", pages_viewed="3.4999999") == 3


def test_click_time_does_not_depend_on_the_session_time_zone(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir).email_events
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = cleaned(raw, C.clean_events, "click_timestamp", click_timestamp="2023-03-12 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2023, 3, 12, 2, 30)


def test_export_reads_back_equal(spark, scratch):
    # Made-up values that text files tend to change.
    rows = [(1, " edge spaces "), (2, 'a "quoted" ; one'), (3, "two\nlines"), (4, "two\r\nlines"), (5, None)]
    df = spark.createDataFrame(rows, "id int, label string")
    write_csv(df, scratch)
    assert sorted(map(tuple, read_csv(spark, scratch, df).collect())) == rows


def test_the_newest_version_is_read_whatever_the_run_is_called(spark, scratch):
    for n, run in enumerate(["r1", None, "a.b", "0"]):
        write_version(spark.range(n), scratch, new_version_name(run))
        assert read_table(spark, scratch).count() == n
    assert committed_in_run(spark, scratch, "a.b") and not committed_in_run(spark, scratch, "a")


def test_a_bot_flag_is_floored_whatever_its_decimals(spark):
    raw = ["0.9999999", "1", "1.0", "-0.2", "-1.0", " ", "abc", None, "9" * 20]
    got = spark.createDataFrame([(v,) for v in raw], "v string").select(whole_part(F.col("v"))).collect()
    assert [r[0] for r in got] == [0, 1, 1, -1, -1, None, None, None, None]


def test_first_incremental_run_without_rows_gives_an_empty_table(spark, odd_dir, scratch):
    raw = RawExports.read(spark, odd_dir)
    assert incremental.incremental_load_spend(spark, scratch, raw.marketing_spend.where("false")).count() == 0
