"""Number and id parsing, and exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would let a trailing line break through.
# A plain number: optional minus, digits, optionally a dot and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# An id: digits, optionally written with a trailing '.0' by spreadsheet exports.
ID_PATTERN = r"^([0-9]+)(\.0)?\z"


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def decimal_or_null(c: Column, precision: int, scale: int) -> Column:
    """A plain number read as decimal(p, s), rounded half away from zero; else NULL."""
    return F.when(is_number(c), c.try_cast(f"decimal({precision},{scale})"))


def parse_id(c: Column, trim: bool = False) -> Column:
    """Integer id text, optionally ending '.0', as bigint; anything else NULL."""
    text = F.trim(c) if trim else c
    return F.when(text.rlike(ID_PATTERN), F.regexp_extract(text, ID_PATTERN, 1).try_cast("bigint"))


def ratio(numerator: Column, denominator: Column, scale: int = 2, times: int = 100) -> Column:
    """``numerator / denominator * times`` rounded half away from zero, as double.

    Computed in decimal so that the rounding is exact (no binary floating error
    at the half-way point); NULL when the denominator is NULL or zero.
    """
    # decimal(22,4) operands keep 12 digits after the point in the quotient,
    # far more than the rounding needs.
    num = numerator.cast("decimal(22,4)") * F.lit(times).cast("decimal(3,0)")
    den = denominator.cast("decimal(22,4)")
    return F.round(F.when(den != 0, num / den), scale).cast("double")


# The same rounding rule for DuckDB, as SQL macros used by the reference SQL
# that tests compare the reports with: ``half_up_ratio(x, y, s, t)`` is
# x / y * t rounded half away from zero to s decimals, computed on integers;
# ``pct(n, d)`` is a percentage of counts and ``per(a, b)`` a quotient of
# amounts with two decimals (either side may be a count).
RATIO_SQL_MACROS = """
CREATE OR REPLACE MACRO half_up_ratio(x, y, s, t) AS
  CASE WHEN x IS NULL OR y IS NULL OR y = 0 THEN NULL
       ELSE sign(x) * sign(y) * ((2 * abs(x) * t * CAST(10 ** s AS HUGEINT) + abs(y)) // (2 * abs(y))) / (10 ** s)
  END;
CREATE OR REPLACE MACRO pct(n, d) AS half_up_ratio(CAST(n AS HUGEINT), CAST(d AS HUGEINT), 2, 100);
CREATE OR REPLACE MACRO per(a, b) AS half_up_ratio(CAST(round(a * 100) AS HUGEINT), CAST(round(b * 100) AS HUGEINT), 2, 1);
CREATE OR REPLACE MACRO per0(a, b) AS half_up_ratio(CAST(round(a * 100) AS HUGEINT), CAST(round(b * 100) AS HUGEINT), 0, 1);
"""
