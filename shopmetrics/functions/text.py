"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL, empty or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def blank_to_null(c: Column) -> Column:
    """Empty or all-space text becomes NULL; other values are kept as written."""
    return F.when(F.trim(c) != "", c)


def sentence_case(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased, then leading spaces removed.

    The order matters: ``' JOHN'`` upper-cases its leading space, lower-cases
    ``JOHN`` and then drops the space, giving ``'john'``. Trailing spaces stay.
    """
    return F.ltrim(F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30))))


def canon_key(c: Column) -> Column:
    """Matching key for labels compared with case and surrounding spaces ignored."""
    return F.lower(F.trim(c))


# Text read as true / false in yes-no flag columns (compared lower-cased).
TRUE_WORDS = ["yes", "true", "1"]
FALSE_WORDS = ["no", "false", "0"]


def yes_no_flag(c: Column, trim: bool = False) -> Column:
    """1 for yes/true/1, 0 for no/false/0 (any case), else NULL."""
    key = F.lower(F.trim(c)) if trim else F.lower(c)
    return F.when(key.isin(TRUE_WORDS), F.lit(1)).when(key.isin(FALSE_WORDS), F.lit(0))
