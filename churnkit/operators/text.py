"""Word counting over text lines.

A word is a maximal run of characters other than ASCII white space; case, punctuation and
Unicode form are kept as written. Counting is a grouped count whose map-side partial
aggregation absorbs very frequent words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.numbers import non_blank_tokens


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence: word."""
    return lines.select(F.explode(non_blank_tokens(F.col(line_col))).alias("word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, count over all lines."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """One text line '(word,count)' per word."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """rank, word, count of the n most frequent words (ties by code point order).

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by one small merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # at most n rows remain, so an unpartitioned window is safe here
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def heavy_hitters(lines: DataFrame, support: float = 0.001, counters: int = 3999,
                  line_col: str = "line") -> DataFrame:
    """Frequent words with bounded count error, from one pass with a mergeable sketch.

    The sketch tracks four words per counter, which keeps the error of every count below
    T/(counters+1) for T words in all. Words whose count reaches ``support * T`` are reported.
    Columns: word, count_approx.
    """
    found = words(lines, line_col).agg(
        F.expr(f"approx_top_k(word, {counters}, {4 * counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.inline("top")).filter(F.col("count") >= F.lit(support) * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").alias("count_approx"))
