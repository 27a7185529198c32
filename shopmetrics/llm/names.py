"""Column names that can't clash with those an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

OWN = ("doc_id", "text", "source", "n_chars")  # columns that operators read or change


def with_plain_names(docs: DataFrame, work: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, then those named in ``added``.

    While ``work`` runs, all columns but the operators' own have numbered names,
    so they pass through whatever they are called. A column of ``docs`` named
    like an added one is left out.
    """
    columns = [c for c in docs.columns if c not in added]
    plain = [c if c in OWN else f"other_{i}" for i, c in enumerate(docs.columns)]
    kept = [p for p, c in zip(plain, docs.columns) if c not in added]
    return work(docs.toDF(*plain)).select(*kept, *added).toDF(*columns, *added)
