"""The gradient-descent classifiers as stages of a ``pyspark.ml`` pipeline.

They can be chained with any other stage, tuned, saved and loaded like Spark's own classifiers.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.linear import HINGE, LOGISTIC, LinearModel, train_gradient_descent


class _LinearParams(HasFeaturesCol, HasPredictionCol):
    """What the estimator and its model share."""

    loss: Param[str] = Param(Params._dummy(), "loss", "logistic or hinge", TypeConverters.toString)
    scoreCol: Param[str] = Param(Params._dummy(), "scoreCol", "column of the probability (logistic) or margin (hinge)",
                                 TypeConverters.toString)

    def _features(self, df: DataFrame) -> Column:
        """The features as an array, be the column an array or a vector."""
        name = self.getFeaturesCol()
        return vector_to_array(name) if isinstance(df.schema[name].dataType, VectorUDT) else F.col(name)


class GradientDescentClassifier(Estimator, _LinearParams, HasLabelCol, HasMaxIter, HasRegParam, HasStepSize, HasTol,
                                DefaultParamsReadable, DefaultParamsWritable):
    """Fits a logistic regression or linear SVM without intercept by full-batch gradient descent.

    ``regParam`` defaults to 0 for the logistic loss and 0.01 for the hinge loss.
    """

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction",
                 scoreCol: str = "score", loss: str = LOGISTIC, maxIter: int = 20, stepSize: float = 1.0,
                 regParam: float | None = None, tol: float = 0.001):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", scoreCol="score",
                         loss=LOGISTIC, maxIter=20, stepSize=1.0, tol=0.001)
        given = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**given)

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        loss = self.getOrDefault("loss")
        if loss not in (LOGISTIC, HINGE):
            raise ValueError(f"unknown loss {loss!r}")
        rows = dataset.select(self._features(dataset).alias("x"), F.col(self.getLabelCol()).alias("y"))
        fitted = train_gradient_descent(
            rows, loss, self.getMaxIter(), None, "x", "y", self.getStepSize(),
            self.getRegParam() if self.isDefined("regParam") and self.isSet("regParam") else None, self.getTol())
        model = GradientDescentModel()
        model._set(weights=list(fitted.weights), stepsRun=fitted.steps_run, loss=loss, scoreCol=self.getOrDefault("scoreCol"),
                   featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())
        return model


class GradientDescentModel(Model, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear classifier; its weights are parameters and are saved with them."""

    weights: Param[list[float]] = Param(Params._dummy(), "weights", "a weight per feature", TypeConverters.toListFloat)
    stepsRun: Param[int] = Param(Params._dummy(), "stepsRun", "training steps taken", TypeConverters.toInt)

    @property
    def linear(self) -> LinearModel:
        return LinearModel(self.getOrDefault("loss"), tuple(self.getOrDefault("weights")), self.getOrDefault("stepsRun"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = self._features(dataset)
        return dataset.withColumns({self.getOrDefault("scoreCol"): self.linear.score(x), self.getPredictionCol(): self.linear.predict(x)})
