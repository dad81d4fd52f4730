"""Word-count jobs over text files held as lines (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import text
from churnkit.session import checkpoint_root, read_table, work_dir


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts(read_table(spark, data_dir, "text_lines"))


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word, write '(word,count)' lines to a folder, and return the counts."""
    path = out_dir or work_dir(spark, "word-count")
    checkpoint_root(spark)
    counts = word_counts(spark, data_dir).checkpoint()  # counted once, for the folder and the result
    text.format_counts(counts).write.mode("errorifexists").text(path)
    return counts


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(word_counts(spark, data_dir), 100)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.heavy_hitters(read_table(spark, data_dir, "text_lines"))
