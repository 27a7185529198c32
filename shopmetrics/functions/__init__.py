"""Column-expression building blocks for cleaning raw marketing text.

Every function takes and returns a ``Column`` built from Spark's own functions,
so cleaning stays inside whole-stage code generation and never calls Python
per row.
"""

from shopmetrics.functions.dates import parse_date, parse_date_any, parse_date_numeric
from shopmetrics.functions.numbers import decimal_or_null, is_number, parse_id, ratio
from shopmetrics.functions.text import blank_to_null, canon_key, is_blank, sentence_case, yes_no_flag

__all__ = [
    "blank_to_null",
    "canon_key",
    "decimal_or_null",
    "is_blank",
    "is_number",
    "parse_date",
    "parse_date_any",
    "parse_date_numeric",
    "parse_id",
    "ratio",
    "sentence_case",
    "yes_no_flag",
]
