"""Classifiers fitted by Spark ML or by one grouped aggregation.

* ``fit_logistic_lbfgs``: unpenalized binary logistic regression to convergence
  (``pyspark.ml.classification.LogisticRegression``), with or without intercept.
* ``fit_decision_tree``: an entropy tree (``DecisionTreeClassifier``); ``tree_nodes`` reads the
  saved model's node table back as a DataFrame of rules.
* ``fit_naive_bayes``: multinomial naive Bayes as a ``groupBy(label)`` of feature sums, so its
  parameters are exact and its cost is one pass with a two-row shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


from churnkit.functions.vectors import dot, sigmoid, to_vector


def _as_vectors(df: DataFrame, features_col: str, label_col: str) -> DataFrame:
    return df.withColumn("_vec", to_vector(F.col(features_col))).withColumn(
        "_label", F.col(label_col).cast("double")
    )


def fit_logistic_lbfgs(df: DataFrame, features_col: str = "features", label_col: str = "label",
                       fit_intercept: bool = False, max_iter: int = 1000,
                       tol: float = 1e-12) -> LogisticRegressionModel:
    """Maximum-likelihood logistic regression without penalty, by L-BFGS."""
    lr = LogisticRegression(
        featuresCol="_vec", labelCol="_label", family="binomial", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=fit_intercept, standardization=True,
        maxIter=max_iter, tol=tol,
    )
    return lr.fit(_as_vectors(df, features_col, label_col))


def logistic_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """sigmoid(w.x + b) as a column expression with the model's coefficients inlined."""
    w = model.coefficients.toArray().tolist()
    return sigmoid(dot(features, w) + F.lit(float(model.intercept)))


def score_with_ml_model(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Apply a fitted Spark ML classifier; adds probability (of class 1) and prediction."""
    out = model.transform(df.withColumn("_vec", to_vector(F.col(features_col))))
    return out.withColumn("probability", vector_to_array("probability")[1]).drop(
        "_vec", "rawPrediction"
    )


def fit_decision_tree(df: DataFrame, features_col: str = "features", label_col: str = "label",
                      max_depth: int = 4, max_bins: int = 32,
                      impurity: str = "entropy") -> DecisionTreeClassificationModel:
    """A classification tree on continuous features."""
    tree = DecisionTreeClassifier(
        featuresCol="_vec", labelCol="_label", impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, seed=11,
    )
    return tree.fit(_as_vectors(df, features_col, label_col))


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The nodes of a saved tree model as rules.

    Columns: node_id, is_leaf, split_feature (1-based), threshold (go left when
    value <= threshold), left_child, right_child, n_class0, n_class1, prediction, impurity, gain.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("split.featureIndex") + 1).alias("split_feature"),
        F.when(~is_leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.col("impurityStats")[0].alias("n_class0"),
        F.col("impurityStats")[1].alias("n_class1"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
    )


@dataclass(frozen=True)
class NaiveBayesModel:
    """log_prior[c] and log_theta[c][j] of a two-class multinomial naive Bayes."""

    log_prior: tuple[float, float]
    log_theta: tuple[tuple[float, ...], tuple[float, ...]]

    def activations(self, features: Column) -> tuple[Column, Column]:
        return tuple(
            F.lit(self.log_prior[c]) + dot(features, self.log_theta[c]) for c in (0, 1)
        )

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Adds score_1 (posterior of class 1) and prediction (1 iff a1 > a0; ties to 0)."""
        a0, a1 = self.activations(F.col(features_col))
        return df.withColumn("score_1", F.lit(1.0) / (F.lit(1.0) + F.exp(a0 - a1))).withColumn(
            "prediction", F.when(a1 > a0, F.lit(1.0)).otherwise(F.lit(0.0))
        )


def non_negative(features_col: str = "features") -> Column:
    return F.forall(F.col(features_col), lambda v: v >= 0)


def fit_naive_bayes(df: DataFrame, width: int, features_col: str = "features",
                    label_col: str = "label", smoothing: float = 1.0) -> NaiveBayesModel:
    """Smoothed multinomial estimates over classes 0 and 1; rows with a negative value are skipped.

    prior: (n_c + l) / (n + 2l); theta: (S_cj + l) / (S_c + d l).
    """
    f = F.col(features_col)
    rows = (
        df.filter(non_negative(features_col))
        .groupBy(F.col(label_col).cast("double").alias("c"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f[j]).alias(f"s{j}") for j in range(width)])
        .collect()
    )
    by_class = {r["c"]: r for r in rows}
    n_total = sum(r["n"] for r in rows)
    priors, thetas = [], []
    for c in (0.0, 1.0):
        r = by_class.get(c)
        n_c = r["n"] if r else 0
        sums = [float(r[f"s{j}"] or 0.0) if r else 0.0 for j in range(width)]
        priors.append(math.log((n_c + smoothing) / (n_total + 2 * smoothing)))
        total = sum(sums)
        thetas.append(tuple(math.log((s + smoothing) / (total + width * smoothing)) for s in sums))
    return NaiveBayesModel((priors[0], priors[1]), (thetas[0], thetas[1]))


def naive_bayes_frame(spark: SparkSession, model: NaiveBayesModel) -> DataFrame:
    rows = [(float(c), j + 1, model.log_prior[c], model.log_theta[c][j])
            for c in (0, 1) for j in range(len(model.log_theta[c]))]
    return spark.createDataFrame(
        rows, "label double, feature_index int, log_prior double, log_theta double"
    )
