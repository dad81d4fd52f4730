"""LibSVM text: parse lines held in a table, and write or read LibSVM folders.

A line ``label i:v i:v ...`` is trimmed of spaces, tabs and carriage returns. An empty line or
one starting with ``#`` is *skipped*. Otherwise it is *valid* when its tokens (split on runs of
spaces and tabs) are a label equal to 0 or 1 followed by pairs ``i:v`` with ``i`` a decimal
integer in ``1..width``, strictly ascending, and ``v`` a finite decimal number. Any other line
is *invalid* and carries the first rule it breaks. Parsing is one projection of column
expressions over the lines: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.vectors import to_vector

from churnkit.functions.numbers import DECIMAL_PATTERN

LINE_TRIM = " \t\r"
_NUMBER_BODY = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
_PAIR_PATTERN = rf"^\d+:{_NUMBER_BODY}\z"


def _finite(v: Column) -> Column:
    return v.isNotNull() & (F.abs(v) < F.lit(float("inf")))


def _pairs(text: Column) -> Column:
    """The 'i:v' tokens after the label, parsed once: ok (well formed), i, v."""
    toks = F.split(text, "[ \t]+")
    pairs = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    return F.transform(
        pairs,
        lambda p: F.struct(
            p.rlike(_PAIR_PATTERN).alias("ok"),
            F.substring_index(p, ":", 1).try_cast("int").alias("i"),
            F.substring(p, F.instr(p, ":") + 1, 1 << 30).try_cast("double").alias("v"),
        ),
    )


def _label_token(text: Column) -> Column:
    return F.split(text, "[ \t]+")[0]


def _reason(text: Column, width: int) -> Column:
    """The first rule a non-blank line breaks, or null for a valid line.

    The label is checked first, then the pairs in order; the whole check is one ``aggregate``
    over the parsed pairs, so a filter on validity that Catalyst pushes towards the scan
    evaluates it once per line.
    """
    label_tok = _label_token(text)
    label_val = label_tok.try_cast("double")
    start = F.struct(
        F.lit(0).alias("prev"),
        F.when(~label_tok.rlike(DECIMAL_PATTERN), F.lit("label is not a number"))
        .when(~label_val.isin(0.0, 1.0), F.lit("label is not 0 or 1"))
        .alias("reason"),
    )

    def step(acc, s):
        broken = (
            F.when(~s["ok"], F.lit("token is not index:number"))
            .when(s["i"].isNull() | (s["i"] < 1) | (s["i"] > width), F.lit(f"index outside 1..{width}"))
            .when(s["i"] <= acc["prev"], F.lit("indices not strictly ascending"))
            .when(~_finite(s["v"]), F.lit("value is not a finite number"))
        )
        return F.struct(F.coalesce(s["i"], F.lit(0)).alias("prev"),
                        F.coalesce(acc["reason"], broken).alias("reason"))

    return F.aggregate(_pairs(text), start, step, lambda acc: acc["reason"])


def _dense(text: Column, width: int) -> Column:
    """Scatter the pairs of a valid line into ``width`` values, absent indices 0."""
    return F.aggregate(
        _pairs(text), F.array_repeat(F.lit(0.0), width),
        lambda acc, s: F.transform(acc, lambda x, k: F.when(k + 1 == s["i"], s["v"]).otherwise(x)),
    )


def _label(text: Column) -> Column:
    return _label_token(text).try_cast("double") + F.lit(0.0)


def _trimmed(line_col: str) -> Column:
    return F.trim(F.col(line_col), F.lit(LINE_TRIM))


def _kind(text: Column, width: int) -> Column:
    skipped = (text == "") | text.startswith("#")
    return (F.when(skipped, F.lit("skipped"))
            .when(_reason(text, width).isNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def classify_lines(lines: DataFrame, width: int = 12, line_col: str = "line") -> DataFrame:
    """Add ``kind`` ('valid', 'skipped', 'invalid'), ``reason``, ``label`` and ``features``.

    ``label`` and ``features`` (``width`` doubles, absent indices 0) are set on valid lines only.
    """
    text = _trimmed(line_col)
    valid = F.col("kind") == "valid"
    return (
        lines.withColumn("kind", _kind(text, width))
        .withColumn("reason", F.when(F.col("kind") == "invalid", _reason(text, width)))
        .withColumn("label", F.when(valid, _label(text)))
        .withColumn("features", F.when(valid, _dense(text, width)))
    )


def parse_libsvm_lines(lines: DataFrame, width: int = 12, key_col: str = "line_id") -> DataFrame:
    """Valid lines as ``key, label, features``; repeated lines give one row each."""
    text = _trimmed("line")
    return lines.filter(_kind(text, width) == "valid").select(
        key_col, _label(text).alias("label"), _dense(text, width).alias("features")
    )


def libsvm_quarantine(lines: DataFrame, width: int = 12) -> DataFrame:
    """Lines that are neither valid nor skipped, unchanged, with the rule they break."""
    text = _trimmed("line")
    return lines.filter(_kind(text, width) == "invalid").select(
        "line_id", "file", "line", _reason(text, width).alias("reason")
    )


def write_libsvm(df: DataFrame, path: str, label_col: str = "label",
                 features_col: str = "features") -> None:
    """Write ``label`` and an ``array<double>`` column as LibSVM part files.

    Values are written densely (indices from 1, zeros included), so the width survives a
    round trip even when trailing features are all zero.
    """
    (
        df.select(
            F.col(label_col).cast("double").alias("label"),
            to_vector(F.col(features_col)).alias("features"),
        )
        .write.format("libsvm")
        .mode("errorifexists")
        .save(path)
    )


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read a LibSVM folder with a fixed width into ``label, features array<double>``."""
    return (
        spark.read.format("libsvm")
        .option("numFeatures", str(width))
        .load(path)
        .select("label", vector_to_array("features").alias("features"))
    )
