"""Plain text files read as numbered lines, for word counts and numeric series.

Spark reads a text file in splits; a line's place in its file is recovered from the split's
start offset and a row id that grows in read order within a split. Line numbers are running
counts over that order per file, computed with ``running_totals`` so a very large file is not
numbered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.ordering import running_totals

VALUES_PER_LINE = 1000


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, line_no (from 0 within each file), line for every line of the text files."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("start"),
                 F.monotonically_increasing_id().alias("id")).alias("_order"),
        F.col("value").alias("line"),
        F.lit(1).alias("_one"),
    )
    numbered = running_totals(raw, ["file"], "_order", ["_one"], carried=["line"])
    return numbered.select("file", F.col("_one_before").cast("int").alias("line_no"), "line")


def read_series_files(spark: SparkSession, x_path: str, y_path: str,
                      pair_name: str) -> DataFrame:
    """Two text files of numbers (x side, y side) in the series-lines layout.

    Columns: pair_name, side, line_no, line; line numbers run across all files of a side in
    path order, so a side may span several files.
    """
    parts = []
    for side, path in (("x", x_path), ("y", y_path)):
        lines = read_text_lines(spark, path).withColumn("_one", F.lit(1))
        ordered = running_totals(lines.withColumn("_key", F.struct("file", "line_no")), [],
                                 "_key", ["_one"], carried=["line"])
        parts.append(ordered.select(
            F.lit(pair_name).alias("pair_name"), F.lit(side).alias("side"),
            F.col("_one_before").cast("int").alias("line_no"), "line",
        ))
    return parts[0].unionByName(parts[1])


def write_series_file(aligned: DataFrame, side: str, path: str) -> None:
    """Write column ``side`` of aligned series (pair_name, pos, ...) as one long series.

    The values stand in the order of pair and position, up to a thousand on a line.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", F.col(side).alias("value"))))
    line = F.array_join(F.transform(ordered, lambda s: s["value"].cast("string")), " ")
    (
        aligned.groupBy("pair_name", F.floor(F.col("pos") / VALUES_PER_LINE).alias("line_no"))
        .agg(line.alias("line"))
        .orderBy("pair_name", "line_no")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
