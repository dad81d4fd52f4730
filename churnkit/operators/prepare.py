"""Turning raw customer exports (every column text) into labeled feature vectors.

A row is usable when its label text is exactly '0' or '1' and every feature parses as a finite
decimal number after trimming ASCII white space. Rows that are not usable are reported with the
first reason found rather than silently dropped, so the quarantine and the labeled vectors
always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.numbers import parse_decimal, parse_status

BINARY_TARGETS = ("0", "1")


def apply_schema(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns by position; fails when the width differs."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def check_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def binary_target_rows(df: DataFrame, label_col: str, view: str) -> DataFrame:
    """Rows whose label text is exactly '0' or '1', selected in SQL over a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM `{view}` WHERE `{label_col}` IN ('0', '1')")


def binary_target(label_col: str) -> F.Column:
    """True when the label text is exactly '0' or '1' (no trimming)."""
    return F.col(label_col).isin(*BINARY_TARGETS)


def labeled_vectors(raw: DataFrame, label_col: str, feature_cols: Sequence[str],
                    key_col: str = "uid") -> DataFrame:
    """key, label (0.0/1.0), features (parsed values in column order) of every usable row."""
    check_columns(raw, [key_col, label_col, *feature_cols])
    if label_col in feature_cols:
        raise ValueError("the label must not be among the features")
    parsed = [parse_decimal(F.col(c)) for c in feature_cols]
    # a conjunction of per-column checks compiles to generated code and is cheap to repeat
    # when Catalyst pushes it towards the scan
    usable = binary_target(label_col)
    for p in parsed:
        usable = usable & p.isNotNull()
    return raw.filter(usable).select(
        key_col, F.col(label_col).cast("double").alias("label"), F.array(*parsed).alias("features")
    )


def row_failures(raw: DataFrame, source: str, label_col: str, feature_cols: Sequence[str],
                 key_col: str = "uid") -> DataFrame:
    """source, uid, reason, column, value for every row that cannot become an example.

    reason is 'bad_target' (label not exactly '0' or '1'), else 'missing_feature' or
    'malformed_feature' for the first failing feature in table order.
    """
    check_columns(raw, [key_col, label_col, *feature_cols])
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                 parse_status(F.col(c)).alias("status"))
        for c in feature_cols
    ])
    first_bad = F.try_element_at(F.filter(cells, lambda s: s["status"] != "parsed"), F.lit(1))
    bad_target = ~binary_target(label_col) | F.col(label_col).isNull()
    return (
        raw.select(
            F.lit(source).alias("source"),
            F.col(key_col).alias("uid"),
            F.when(bad_target, F.lit("bad_target"))
            .when(first_bad.isNotNull(), F.concat(first_bad["status"], F.lit("_feature")))
            .alias("reason"),
            F.when(~bad_target, first_bad["column"]).alias("column"),
            F.when(bad_target, F.col(label_col)).otherwise(first_bad["value"]).alias("value"),
        )
        .filter(F.col("reason").isNotNull())
    )


def column_parse_profile(raw: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """Per column: n_rows, n_missing, n_malformed, n_parsed, n_distinct parsed values, min, max.

    Rows are unpivoted and counted by column, status and value in one pass; everything else is
    added up from these counts.
    """
    long = raw.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), parse_status(F.col(c)).alias("status"),
                     parse_decimal(F.col(c)).alias("v"))
            for c in columns
        ]))
    )
    values = long.groupBy("column", "status", "v").agg(F.count(F.lit(1)).alias("n"))

    def rows_with(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(F.lit(0))).alias(f"n_{status}")

    return values.groupBy("column").agg(
        F.sum("n").alias("n_rows"), rows_with("missing"), rows_with("malformed"), rows_with("parsed"),
        F.count("v").alias("n_distinct"), F.min("v").alias("min"), F.max("v").alias("max"),
    ).select(F.lit(source).alias("source"), "*")


def target_value_profile(raw: DataFrame, source: str, label_cols: Sequence[str]) -> DataFrame:
    """Per label column and raw value (null included): n_rows, kept, share of the table."""
    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in label_cols
    ])))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    table_rows = F.sum("n_rows").over(Window.partitionBy("column"))
    return counts.select(
        F.lit(source).alias("source"), "column", "value", "n_rows",
        F.coalesce(F.col("value").isin(*BINARY_TARGETS), F.lit(False)).alias("kept"),
        (F.col("n_rows") / table_rows).alias("share"),
    )


def duplicate_report(raw: DataFrame, source: str, key_col: str = "uid") -> DataFrame:
    """Keys occurring more than once: n_rows, n_distinct full rows (nulls equal), conflicting.

    Rows of a key are told apart by the SHA-256 of their values, which is much smaller to move than
    a wide row of texts. Each value stands behind its length, so that no two rows read the same.
    """
    values = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-"))
              for c in raw.columns if c != key_col]
    digest = F.unhex(F.sha2(F.concat(*values), 256)).alias("digest")
    distinct_rows = raw.select(key_col, digest).groupBy(key_col, "digest").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_key = distinct_rows.groupBy(key_col).agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.filter(F.col("n_rows") > 1).select(
        F.lit(source).alias("source"), F.col(key_col).alias("uid"),
        F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
        (F.col("n_distinct") > 1).alias("conflicting"),
    )


def agreeing_vectors(vectors: DataFrame, key_col: str = "uid") -> DataFrame:
    """One row per key: label, features, and whether the key's rows contradict each other.

    Rows contradict each other if they differ in the label or any feature, compared as numbers.
    The least and the greatest row decide, so a key with many rows costs one row per task.
    """
    row = F.struct("label", "features")
    sides = vectors.groupBy(key_col).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    return sides.select(key_col, "least.*", (F.col("least") != F.col("greatest")).alias("contradictory"))
