"""Parsing the date text written in the sources' many shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
_PAIR_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
_PAIR_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_MONTH_DAY_YEAR = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"


def _pair(c: Column, sep: str) -> Column:
    """NN?NN?yyyy: the first field is the day when above 12, else the month."""
    day_first = F.substring(c, 1, 2).cast("int") > 12
    return F.when(day_first, F.try_to_date(c, f"dd{sep}MM{sep}yyyy")).otherwise(F.try_to_date(c, f"MM{sep}dd{sep}yyyy"))


def parse_date(c: Column, month_names: bool = True) -> Column:
    """Date from text in the sources' shapes, else NULL.

    Shapes: ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``NN-NN-yyyy`` and ``NN/NN/yyyy``
    with two-digit fields (the first field is the day when above 12, else the
    month), and with ``month_names`` also ``Month d, yyyy`` and
    ``d Month yyyy`` with full English month names in any case. The whole
    text must match one shape (no trimming; text with a time part gives
    NULL); impossible dates such as 31 February give NULL. The month-first
    rule is kept even where the writer meant day-first, so results are stable.

    Each shape is recognised by a regular expression and parsed by Spark's
    strict, case-insensitive date parser, so the work stays in generated code.
    """
    result = (
        F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_ISO_SLASH), F.try_to_date(c, "yyyy/MM/dd"))
        .when(c.rlike(_PAIR_DASH), _pair(c, "-"))
        .when(c.rlike(_PAIR_SLASH), _pair(c, "/"))
    )
    if month_names:
        result = result.when(c.rlike(_MONTH_DAY_YEAR), F.try_to_date(c, "MMMM d, yyyy")).when(
            c.rlike(_DAY_MONTH_YEAR), F.try_to_date(c, "d MMMM yyyy")
        )
    return result


def parse_date_any(c: Column) -> Column:
    """All shapes, month names included."""
    return parse_date(c, month_names=True)


def parse_date_numeric(c: Column) -> Column:
    """Only the four numeric shapes."""
    return parse_date(c, month_names=False)
