"""Column helpers of the filters that run as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
BLANKS = " \t\n\x0b\x0c\r"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used.

    The optimizer may copy a column's expression to every place that refers to it; a lambda's
    argument stays one value.
    """
    return F.transform(F.array(value), use)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents: doc_id, text, ``columns``.

    Rows without one of the labels are left out. Which ones are taken depends on their ids
    alone, and a repeated label row counts once.
    """
    chosen = (
        labels.select("doc_id", *columns)
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
