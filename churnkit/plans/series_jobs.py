"""Jobs over paired numeric series (table ``series_lines``): tokens, alignment, correlation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.stats import pearson, with_mean_ranks
from churnkit.session import read_table, work_dir
from churnkit.sources import series
from churnkit.sources.text import read_series_files, write_series_file


def series_tokens(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    return series.series_tokens(read_table(spark, data_dir, "series_lines"), pairs)


def _pair_status(tokens: DataFrame) -> DataFrame:
    """pair_name, n_x, n_y, status ('bad_token', 'unequal_length' or 'ok')."""
    return tokens.groupBy("pair_name").agg(
        F.count_if(F.col("side") == "x").alias("n_x"),
        F.count_if(F.col("side") == "y").alias("n_y"),
        F.count_if(F.col("value").isNull()).alias("n_bad"),
    ).select(
        "pair_name", "n_x", "n_y",
        F.when(F.col("n_bad") > 0, "bad_token")
        .when(F.col("n_x") != F.col("n_y"), "unequal_length")
        .otherwise("ok").alias("status"),
    )


def _pairs_with_lines(lines: DataFrame) -> DataFrame:
    # pairs whose lines are all blank still get a row
    return lines.select("pair_name").distinct()


def _usable_pairs(status: DataFrame) -> DataFrame:
    return status.filter(F.col("status") == "ok").select("pair_name")


def _aligned(tokens: DataFrame, status: DataFrame | None = None, value_col: str = "value") -> DataFrame:
    """pair_name, pos, x, y; without a status, the tokens must be those of usable pairs."""
    x = tokens.filter(F.col("side") == "x").select("pair_name", "pos", F.col(value_col).alias("x"))
    y = tokens.filter(F.col("side") == "y").select("pair_name", "pos", F.col(value_col).alias("y"))
    aligned = x.join(y, ["pair_name", "pos"])
    return aligned if status is None else aligned.join(_usable_pairs(status), "pair_name", "left_semi")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """pair_name, pos, x, y for every pair whose sides are all numbers and equally long."""
    status = _pair_status(series.series_values(read_table(spark, data_dir, "series_lines")))
    return _aligned(series_tokens(spark, data_dir, _usable_pairs(status)))


def series_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: n_x, n_y, status, Pearson, and Spearman (Pearson of mean ranks)."""
    lines = read_table(spark, data_dir, "series_lines")
    tokens = series.series_tokens(lines).persist(StorageLevel.MEMORY_AND_DISK)
    status = _pair_status(tokens)
    aligned = _aligned(tokens, status)
    pear = aligned.groupBy("pair_name").agg(pearson(F.col("x"), F.col("y")).alias("pearson"))
    numeric = tokens.join(_usable_pairs(status), "pair_name", "left_semi")
    ranked = with_mean_ranks(numeric, ["pair_name", "side"], "value")
    spear = _aligned(ranked, status, "rank").groupBy("pair_name").agg(
        pearson(F.col("x"), F.col("y")).alias("spearman")
    )
    every_pair = _pairs_with_lines(lines)
    return (
        every_pair.join(status, "pair_name", "left")
        .join(pear, "pair_name", "left")
        .join(spear, "pair_name", "left")
        .select(
            "pair_name",
            F.coalesce("n_x", F.lit(0)).cast("bigint").alias("n_x"),
            F.coalesce("n_y", F.lit(0)).cast("bigint").alias("n_y"),
            F.coalesce("status", F.lit("ok")).alias("status"),
            F.when(F.col("status") == "ok", F.col("pearson")).alias("pearson"),
            F.when(F.col("status") == "ok", F.col("spearman")).alias("spearman"),
        )
    )


def correlate_series_files(spark: SparkSession, x_path: str, y_path: str) -> DataFrame:
    """n_values, Pearson and Spearman of two text folders, each one series, value by value.

    Raises ValueError if the series differ in length or hold a token that is no number.
    """
    lines = read_series_files(spark, x_path, y_path, "files").withColumn("line_id", F.col("line_no"))
    tokens = series.series_tokens(lines).checkpoint()
    found = _pair_status(tokens).first()
    if found and found["status"] != "ok":
        raise ValueError(f"series of {found['n_x']} and {found['n_y']} values: {found['status']}")
    ranked = with_mean_ranks(tokens, ["side"], "value")
    x, y = (
        ranked.filter(F.col("side") == s).select("pos", F.col("value").alias(s), F.col("rank").alias(f"rank_{s}"))
        for s in ("x", "y")
    )
    return x.join(y, "pos").agg(
        F.count(F.lit(1)).alias("n_values"),
        pearson(F.col("x"), F.col("y")).alias("pearson"),
        pearson(F.col("rank_x"), F.col("rank_y")).alias("spearman"),
    )


def series_files_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all aligned pairs as two long series in text folders, and correlate the folders."""
    aligned = align_series(spark, data_dir).checkpoint()
    folders = {side: work_dir(spark, f"series-{side}") for side in ("x", "y")}
    for side, folder in folders.items():
        write_series_file(aligned, side, folder)
    return correlate_series_files(spark, folders["x"], folders["y"])
