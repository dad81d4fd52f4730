"""Standardization with kept statistics, so new rows are scaled like the training rows."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.stats import column_stats


@dataclass(frozen=True)
class Standardizer:
    """Per-dimension means and sample standard deviations of a fitted scaling."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.means)

    def transform(self, df: DataFrame, features_col: str = "features",
                  output_col: str | None = None) -> DataFrame:
        """(x - mean) / std per dimension, or 0 where std is 0; a projection, no shuffle."""
        f = F.col(features_col)
        scaled = F.array(*[
            (f[j] - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
            for j, (m, s) in enumerate(zip(self.means, self.stds))
        ])
        return df.withColumn(output_col or features_col, scaled)

    def save(self, spark: SparkSession, path: str) -> None:
        payload = json.dumps({"means": list(self.means), "stds": list(self.stds)})
        spark.createDataFrame([(payload,)], "params string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Standardizer":
        payload = json.loads(spark.read.text(path).first()[0])
        return Standardizer(tuple(payload["means"]), tuple(payload["stds"]))


def fit_standardizer(df: DataFrame, features_col: str, width: int) -> Standardizer:
    """Means and sample deviations (n-1; 0 for one row) of every dimension, in one pass."""
    rows = column_stats(df, features_col, width).orderBy("feature_index").collect()
    means = tuple(float(r["mean"]) if r["mean"] is not None else 0.0 for r in rows)
    stds = tuple(float(r["variance"]) ** 0.5 if r["variance"] else 0.0 for r in rows)
    return Standardizer(means, stds)
