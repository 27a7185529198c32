"""Reusable DataFrame operators: row cleaning, keep-one-per-key, parent checks."""

from shopmetrics.operators.dedupe import keep_one_per_key
from shopmetrics.operators.parents import null_unknown_parent, with_parent_flag

__all__ = ["keep_one_per_key", "null_unknown_parent", "with_parent_flag"]
