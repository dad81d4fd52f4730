"""Linear classifiers trained by full-batch gradient descent, one aggregation per step.

Each step sends the current weights to the executors as literals in a column expression and
brings back only the ``width`` gradient sums, so the plan never grows with the step count and
the table is scanned once per step from a persisted copy. The recurrence, with no intercept:

    w_0 = 0;  for t = 1..steps:  e = step_size / sqrt(t)
    w_t = (1 - reg * e) * w_(t-1) - e * mean(g(w_(t-1); x, y))

* logistic: g = (sigmoid(w.x) - y) x, reg 0; predicts 1 iff sigmoid(w.x) > 0.5
* hinge:    s = 2y - 1, g = -s x when s (w.x) < 1 else 0, reg 0.01; predicts 1 iff w.x > 0

From step 2 training stops once |w_t - w_(t-1)| < tol * max(|w_t|, 1).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.vectors import dot, sigmoid

LOGISTIC = "logistic"
HINGE = "hinge"


@dataclass(frozen=True)
class LinearModel:
    """Weights of a linear classifier without intercept, with its training trace."""

    kind: str
    weights: tuple[float, ...]
    steps_run: int = 0
    trace: tuple[dict, ...] = field(default=(), compare=False)

    @property
    def width(self) -> int:
        return len(self.weights)

    def margin(self, features: Column) -> Column:
        return dot(features, self.weights)

    def score(self, features: Column) -> Column:
        """Probability for logistic models, margin w.x for hinge models."""
        m = self.margin(features)
        return sigmoid(m) if self.kind == LOGISTIC else m

    def predict(self, features: Column) -> Column:
        threshold = 0.5 if self.kind == LOGISTIC else 0.0
        return F.when(self.score(features) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        f = F.col(features_col)
        name = "probability" if self.kind == LOGISTIC else "margin"
        return df.withColumn(name, self.score(f)).withColumn("prediction", self.predict(f))

    def save(self, spark: SparkSession, path: str) -> None:
        payload = json.dumps({"kind": self.kind, "weights": list(self.weights),
                              "steps_run": self.steps_run})
        spark.createDataFrame([(payload,)], "params string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        payload = json.loads(spark.read.text(path).first()[0])
        return LinearModel(payload["kind"], tuple(payload["weights"]), payload["steps_run"])


def _log_loss(margin: Column, y: Column) -> Column:
    # -(y log p + (1 - y) log(1 - p)) with p = sigmoid(margin), in a form that cannot overflow
    return F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - y * margin


def step_weights(weights, gradient, t: int, step_size: float = 1.0, reg: float = 0.0,
                 tol: float = 0.001) -> tuple[np.ndarray, bool]:
    """The weights after step ``t`` with the mean gradient, and whether training has converged."""
    e = step_size / math.sqrt(t)
    new = (1.0 - reg * e) * np.asarray(weights) - e * np.asarray(gradient)
    moved, norm = np.linalg.norm(new - weights), np.linalg.norm(new)
    return new, bool(t > 1 and moved < tol * max(norm, 1.0))


def train_gradient_descent(
    df: DataFrame,
    kind: str = LOGISTIC,
    steps: int = 20,
    width: int | None = None,
    features_col: str = "features",
    label_col: str = "label",
    step_size: float = 1.0,
    reg: float | None = None,
    tol: float = 0.001,
    with_trace: bool = False,
) -> LinearModel:
    """Fit a linear model by the full-batch recurrence described in the module docstring."""
    return train_gradient_descent_many(
        df, [kind], steps, width, features_col, label_col, step_size,
        None if reg is None else [reg], tol, with_trace,
    )[0]


def double_sql(v: float) -> str:
    """A double literal in Spark SQL that round-trips the Python float exactly."""
    return f"({float(v)!r}D)"


def _dot_sql(col: str, weights) -> str:
    terms = " + ".join(f"{col}[{j}] * {double_sql(w)}" for j, w in enumerate(weights))
    return f"(0.0D + {terms})" if terms else "0.0D"


def _coef_sql(kind: str, margin: str) -> str:
    """The per-row factor of the gradient: sigmoid(m) - y, or -s when s m < 1 for hinge."""
    if kind == LOGISTIC:
        return f"(1.0D / (1.0D + exp(-{margin})) - y)"
    return f"(CASE WHEN (2.0D * y - 1.0D) * {margin} < 1.0D THEN -(2.0D * y - 1.0D) ELSE 0.0D END)"


def _log_loss_sql(margin: str) -> str:
    return f"(log1p(exp(-abs({margin}))) + greatest({margin}, 0.0D) - y * {margin})"


def train_gradient_descent_many(
    df: DataFrame,
    kinds: list[str],
    steps: int = 20,
    width: int | None = None,
    features_col: str = "features",
    label_col: str = "label",
    step_size: float = 1.0,
    regs: list[float] | None = None,
    tol: float = 0.001,
    with_trace: bool = False,
) -> list[LinearModel]:
    """Fit several models on the same rows, sharing one aggregation pass per step.

    Each model follows its own recurrence and stops on its own; a stopped model drops out of
    later passes.
    """
    for kind in kinds:
        if kind not in (LOGISTIC, HINGE):
            raise ValueError(f"unknown loss {kind!r}")
    if regs is None:
        regs = [0.0 if k == LOGISTIC else 0.01 for k in kinds]
    f, y = F.col(features_col), F.col(label_col)
    data = df.select(f.alias("x"), y.cast("double").alias("y")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        if width is None:
            width = data.agg(F.max(F.size("x"))).collect()[0][0] or 0
        x, yc = F.col("x"), F.col("y")
        m = len(kinds)
        w = [[0.0] * width for _ in range(m)]
        running = [True] * m
        steps_run = [0] * m
        traces: list[list[dict]] = [[] for _ in range(m)]
        n = None
        for t in range(1, steps + 1):
            active = [i for i in range(m) if running[i]]
            if not active:
                break
            # one projection computes each model's per-row coefficient, one aggregation sums
            # it against every feature; both are SQL text, so a step is two calls to Spark
            coefs, sums = ["x"], ["count(1) AS n"]
            for i in active:
                margin = _dot_sql("x", w[i])
                coefs.append(f"{_coef_sql(kinds[i], margin)} AS c{i}")
                sums += [f"sum(c{i} * x[{j}]) AS g{i}_{j}" for j in range(width)]
                if with_trace and kinds[i] == LOGISTIC and t > 1:
                    coefs.append(f"{_log_loss_sql(margin)} AS l{i}")
                    sums.append(f"sum(l{i}) AS loss{i}")
            coefs.append("y")
            row = data.selectExpr(*coefs).selectExpr(*sums).collect()[0].asDict()
            n = row["n"]
            if n == 0:
                break
            e = step_size / math.sqrt(t)
            for i in active:
                if traces[i] and f"loss{i}" in row:
                    traces[i][-1]["log_loss"] = row[f"loss{i}"] / n
                new_w = [(1.0 - regs[i] * e) * w[i][j] - e * (row[f"g{i}_{j}"] / n)
                         for j in range(width)]
                delta = math.sqrt(sum((a - b) ** 2 for a, b in zip(new_w, w[i])))
                norm = math.sqrt(sum(a * a for a in new_w))
                w[i] = new_w
                steps_run[i] = t
                stop = t > 1 and delta < tol * max(norm, 1.0)
                traces[i].append({"step": t, "weight_norm": norm, "delta_norm": delta,
                                  "log_loss": None, "stopped": stop})
                if stop:
                    running[i] = False
        if with_trace and n:
            final = [i for i in range(m) if kinds[i] == LOGISTIC and traces[i]]
            if final:
                sums = data.agg(*[F.sum(_log_loss(dot(x, w[i]), yc)).alias(f"loss{i}")
                                  for i in final]).collect()[0].asDict()
                for i in final:
                    traces[i][-1]["log_loss"] = sums[f"loss{i}"] / n
        return [LinearModel(kinds[i], tuple(w[i]), steps_run[i], tuple(traces[i]))
                for i in range(m)]
    finally:
        data.unpersist()


def weights_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    """feature_index (1-based), weight, steps_run: the fitted coefficients as a table."""
    rows = [(j + 1, float(w), model.steps_run) for j, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, "feature_index int, weight double, steps_run int")


def trace_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(r["step"], r["weight_norm"], r["delta_norm"], r["log_loss"], r["stopped"])
            for r in model.trace]
    return spark.createDataFrame(
        rows, "step int, weight_norm double, delta_norm double, log_loss double, stopped boolean"
    )
