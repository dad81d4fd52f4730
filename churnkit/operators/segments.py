"""Segments of rows with similar features, by k-means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnkit.functions.vectors import to_vector
from churnkit.operators.linear import double_sql

#: Centers count as settled once none of their values is further than this from its rows' mean.
SETTLED = 0.001


def _segment_rows(data: DataFrame, centers: list[list[float]]) -> list[Row]:
    """Per center with rows: number, rows, mean features and label, and its farthest row."""
    distances = ", ".join(
        "(" + " + ".join(f"pow(x[{j}] - {double_sql(v)}, 2)" for j, v in enumerate(center)) + ")" for center in centers)
    near = data.selectExpr("x", "y", f"array({distances}) AS d").selectExpr("x", "y", "d", "array_min(d) AS nearest")
    return near.groupBy(F.array_position("d", F.col("nearest")).cast("int").alias("segment")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("y").alias("rate"),
        F.array(*[F.avg(F.col("x")[j]) for j in range(len(centers[0]))]).alias("mean"),
        F.max(F.struct("nearest", "x")).alias("farthest")).collect()


def find_segments(df: DataFrame, features_col: str, label_col: str, k: int = 5, seed: int = 1, max_steps: int = 200) -> DataFrame:
    """Up to ``k`` segments: segment, center, n_rows and rate, the share of rows with label 1.

    Every row counts to its nearest center. Spark's k-means gives the first centers; further steps,
    one aggregation each, run until every center is the mean of its rows. A segment without rows
    starts again at the row that is farthest from its center, so there are fewer than ``k`` only if
    fewer feature vectors differ. The label has no part in it.
    """
    schema = "segment int, center array<double>, n_rows bigint, rate double"
    data = df.select(F.col(features_col).alias("x"), F.col(label_col).cast("double").alias("y")).persist()
    try:
        if data.isEmpty():
            return df.sparkSession.createDataFrame([], schema)
        fitted = KMeans(k=k, seed=seed, maxIter=50).fit(data.select(to_vector(F.col("x")).alias("features")))
        centers = [c.tolist() for c in fitted.clusterCenters()]
        for _ in range(max_steps):
            found, used = _segment_rows(data, centers), centers
            centers = [r["mean"] for r in found]
            distance, row = max(r["farthest"] for r in found)
            if len(found) < k and distance > 0 and row not in centers:
                centers.append(row)
            elif np.abs(np.array(centers) - [used[r["segment"] - 1] for r in found]).max() < SETTLED:
                break
        rows = [(n, used[r["segment"] - 1], r["n_rows"], r["rate"]) for n, r in enumerate(found, 1)]
        return df.sparkSession.createDataFrame(rows, schema)
    finally:
        data.unpersist()
