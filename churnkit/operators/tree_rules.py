"""A fitted decision tree as rules: the bounds of each leaf in the units of the raw features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.operators.scaling import Standardizer


@dataclass(frozen=True)
class Leaf:
    """Rows with lower[i] < x[i] <= upper[i], where a bound is given, get ``prediction``."""

    lower: list[float | None]
    upper: list[float | None]
    prediction: float


def leaf_rules(model: DecisionTreeClassificationModel, scaling: Standardizer) -> list[Leaf]:
    """The leaves of a tree of continuous features that was fitted on scaled rows."""
    none: list[float | None] = [None] * scaling.width

    def leaves(node, lower, upper) -> list[Leaf]:
        if node.subtreeDepth() == 0:
            return [Leaf(lower, upper, node.prediction())]
        split = node.split()
        j = split.featureIndex()
        border = split.threshold() * scaling.stds[j] + scaling.means[j]
        below, above = [*upper], [*lower]
        below[j] = above[j] = border
        return leaves(node.leftChild(), lower, below) + leaves(node.rightChild(), above, upper)

    return leaves(model._call_java("rootNode"), none, none)


def leaf_id(leaves: list[Leaf], features: Column) -> Column:
    """The position of the leaf that a row reaches, by its bounds alone."""
    found = F.lit(None).cast("int")
    for k, leaf in enumerate(leaves):
        inside = F.lit(True)
        for j, (low, high) in enumerate(zip(leaf.lower, leaf.upper)):
            if low is not None:
                inside = inside & (features[j] > F.lit(low))
            if high is not None:
                inside = inside & (features[j] <= F.lit(high))
        found = F.when(inside, F.lit(k)).otherwise(found)
    return found
