"""Customers without a known label, with their predicted risk and what speaks for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.numbers import parse_decimal
from churnkit.functions.vectors import sigmoid
from churnkit.operators.linear import LinearModel
from churnkit.operators.prepare import binary_target, check_columns
from churnkit.operators.scaling import Standardizer


def churn_watchlist(raw: DataFrame, label_col: str, feature_cols: Sequence[str], scaler: Standardizer,
                    model: LinearModel, key_col: str = "uid", n_reasons: int = 3) -> DataFrame:
    """key, probability, n_missing and reasons of every customer none of whose rows has a label.

    A feature adds its weight times its standardized value to the score, and nothing if it is
    missing, malformed or constant in training. ``reasons`` names the features that add most, the
    greatest first. Of a customer's rows the one with the greatest score counts, then the one with
    the fewest missing features. Labelled and unlabelled rows meet in one grouped aggregation.
    """
    check_columns(raw, [key_col, label_col, *feature_cols])
    labelled = F.coalesce(binary_target(label_col), F.lit(False))
    values = F.array(*[parse_decimal(F.col(c)) for c in feature_cols])
    rows = raw.select(key_col, labelled.alias("labelled"), F.when(~labelled, values).alias("x"))
    parts = F.array(*[
        F.coalesce((F.col("x")[j] - F.lit(mean)) / F.lit(std) * F.lit(weight), F.lit(0.0)) if std > 0 else F.lit(0.0)
        for j, (mean, std, weight) in enumerate(zip(scaler.means, scaler.stds, model.weights, strict=True))
    ])
    rows = rows.select(key_col, "labelled", F.size(F.filter("x", F.isnull)).alias("n_missing"), parts.alias("parts"))
    named = F.array(*[F.struct((-F.col("parts")[j]).alias("order"), F.lit(j).alias("place"), F.lit(c).alias("name"))
                      for j, c in enumerate(feature_cols)])
    strongest = F.slice(F.array_sort(F.filter(named, lambda p: p["order"] < 0)), 1, n_reasons)
    judged = F.struct(
        F.aggregate("parts", F.lit(0.0), lambda total, part: total + part).alias("score"),
        (-F.col("n_missing")).alias("complete"),
        F.transform(strongest, lambda p: p["name"]).alias("reasons"),
    )
    customers = rows.groupBy(key_col).agg(
        F.max("labelled").alias("labelled"), F.max(F.when(~F.col("labelled"), judged)).alias("best"))
    return customers.where("not labelled").select(
        key_col, sigmoid(F.col("best.score")).alias("probability"),
        (-F.col("best.complete")).cast("int").alias("n_missing"), "best.reasons")
