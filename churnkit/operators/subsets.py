"""Several logistic models in the same passes, each on its own rows, scaling and features.

Cross-validation folds and feature ablation train many models on nearly the same rows. One
aggregation per step sums the gradients of all of them, so the rows are read once per step instead
of once per model and step. Each model follows the recurrence of ``operators.linear``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.linear import LinearModel, double_sql, step_weights
from churnkit.operators.scaling import Standardizer


@dataclass(frozen=True)
class Subset:
    """The training rows of one model, a condition on the table, and their scaling.

    A feature whose deviation is 0 takes no part.
    """

    rows: Column
    scaling: Standardizer

    def margin(self, features: Column, weights: Sequence[float]) -> Column:
        """w.z for the scaled features z, written on the unscaled ones."""
        terms = [(features[j] - F.lit(m)) * F.lit(w / s)
                 for j, (w, m, s) in enumerate(zip(weights, self.scaling.means, self.scaling.stds)) if s > 0]
        return sum(terms, F.lit(0.0))


def fold_scalings(df: DataFrame, features_col: str, fold_col: str, width: int) -> dict[int, Standardizer]:
    """For every fold, the means and sample deviations of the rows of all other folds.

    One pass sums each fold up; the rest of the folds are put together from these few rows.
    """
    f = F.posexplode(features_col).alias("pos", "x")
    x = F.col("x")
    parts = df.select(fold_col, f).groupBy(fold_col, "pos").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"),
        F.min(x).alias("low"), F.max(x).alias("high"),
    ).collect()
    scalings = {}
    for fold in sorted({r[fold_col] for r in parts}):
        means, stds = [], []
        for j in range(width):
            rest = [r for r in parts if r["pos"] == j and r[fold_col] != fold]
            n = sum(r["n"] for r in rest)
            mean = math.fsum(r["n"] * r["mean"] for r in rest) / n if n else 0.0
            squares = math.fsum(r["n"] * (r["variance"] + (r["mean"] - mean) ** 2) for r in rest)
            varies = n > 1 and min(r["low"] for r in rest) < max(r["high"] for r in rest)
            means.append(mean)
            stds.append(math.sqrt(squares / (n - 1)) if varies else 0.0)
        scalings[fold] = Standardizer(tuple(means), tuple(stds))
    return scalings


def train_subsets(df: DataFrame, subsets: Sequence[Subset], steps: Sequence[int], features_col: str = "features",
                  label_col: str = "label", tol: float = 0.001) -> list[dict[int, LinearModel]]:
    """Train a logistic model per subset; returns each model as it is after each of ``steps``.

    A shorter training is the beginning of a longer one. A model that has converged stops, and
    later entries repeat it. A subset without rows keeps weights of 0.
    """
    chosen = [s.rows.alias(f"in{k}") for k, s in enumerate(subsets)]
    data = df.select(F.col(features_col).alias("x"), F.col(label_col).cast("double").alias("y"), *chosen)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    # a column per feature and scaling, shared by the models that scale the feature alike; all is
    # SQL text, which takes a step two calls to Spark
    scaled: dict[tuple[int, float, float], str] = {}
    columns = [[(j, scaled.setdefault((j, m, sd), f"z{len(scaled)}"))
                for j, (m, sd) in enumerate(zip(s.scaling.means, s.scaling.stds)) if sd > 0] for s in subsets]
    rows = data.selectExpr("*", *[f"(x[{j}] - {double_sql(m)}) / {double_sql(sd)} AS {z}" for (j, m, sd), z in scaled.items()])
    models = [LinearModel("logistic", (0.0,) * s.scaling.width) for s in subsets]
    after: list[dict[int, LinearModel]] = [{} for _ in subsets]
    running = set(range(len(subsets)))
    try:
        for t in range(1, max(steps) + 1):
            if running:
                errors, sums = [], []
                for k in sorted(running):
                    margin = " + ".join(["0.0D", *(f"{z} * {double_sql(models[k].weights[j])}" for j, z in columns[k])])
                    errors.append(f"CASE WHEN in{k} THEN 1.0D / (1.0D + exp(-({margin}))) - y END AS e{k}")
                    sums += [f"count(e{k}) AS n{k}", *(f"sum(e{k} * {z}) AS g{k}_{j}" for j, z in columns[k])]
                row = rows.selectExpr(*scaled.values(), *errors).selectExpr(*sums).first().asDict()
                for k in sorted(running):
                    n = row[f"n{k}"]
                    if not n:
                        running.discard(k)
                        continue
                    gradient = [row.get(f"g{k}_{j}", 0.0) / n for j in range(subsets[k].scaling.width)]
                    weights, stop = step_weights(models[k].weights, gradient, t, tol=tol)
                    models[k] = LinearModel("logistic", tuple(weights.tolist()), t)
                    if stop:
                        running.discard(k)
            if t in steps:
                for k, model in enumerate(models):
                    after[k][t] = model
        return after
    finally:
        data.unpersist()


def holdout_quality(margin: Column, label: Column) -> Column:
    """n_test, accuracy and log_loss of a logistic model's margins, as one aggregate."""
    right = ((margin > 0) == (label == 1)).cast("double")
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    return F.struct(F.count(margin).alias("n_test"), F.avg(right).alias("accuracy"), F.avg(loss).alias("log_loss"))
