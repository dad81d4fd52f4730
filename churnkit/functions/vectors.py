"""Vector arithmetic on ``array<double>`` columns with literal model parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(features: Column, weights: Sequence[float]) -> Column:
    """w . x written as a left-to-right sum of products, compiled into generated code."""
    total = F.lit(0.0)
    for j, w in enumerate(weights):
        total = total + features[j] * F.lit(float(w))
    return total


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def to_vector(features: Column) -> Column:
    """An ``array<double>`` as an ML vector; null stays null even when filters are reordered."""
    from pyspark.ml.functions import array_to_vector

    return F.when(features.isNotNull(), array_to_vector(features))
