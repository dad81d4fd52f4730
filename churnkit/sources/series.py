"""Numeric series written as text lines, flattened into ordered values.

Each line belongs to a pair and a side ('x' or 'y') and has a line number (ties broken by the
line id). Tokens are runs of
characters other than ASCII white space; a token's position counts the tokens of all earlier
lines of its pair and side (running totals that stay correct when one pair is very large) plus
its place in its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.numbers import non_blank_tokens, parse_decimal
from churnkit.operators.ordering import running_totals


def series_tokens(lines: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """pair_name, side, pos, token, value (null unless a finite decimal number).

    ``pairs`` (pair_name) limits the tokens to those of some pairs.
    """
    toks = non_blank_tokens(F.col("line"))
    # line_id breaks ties between lines that share a line number; a line is split again once it
    # is in place, as its text is much smaller to move than its tokens
    per_line = lines.select(
        "pair_name", "side", F.struct("line_no", "line_id").alias("_order"), "line",
        F.size(toks).alias("n"),
    )
    offsets = running_totals(per_line, ["pair_name", "side"], "_order", ["n"], groups=pairs)
    return offsets.select(
        "pair_name", "side", "n_before", F.posexplode(toks).alias("i", "token")
    ).select(
        "pair_name", "side", (F.col("n_before") + F.col("i")).cast("bigint").alias("pos"),
        "token", parse_decimal(F.col("token")).alias("value"),
    )


def series_values(lines: DataFrame) -> DataFrame:
    """pair_name, side and value of every token, without positions, so that no line is moved."""
    # series_tokens has no tokens of lines without a pair or side either
    return lines.dropna(subset=["pair_name", "side"]).select(
        "pair_name", "side", F.explode(non_blank_tokens(F.col("line"))).alias("token")
    ).select("pair_name", "side", parse_decimal(F.col("token")).alias("value"))
