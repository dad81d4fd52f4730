"""Logistic regression on wide sparse rows, of which each holds a few of very many terms.

A row's features are (term, value) pairs; a term is any text. Training reads each distinct row once
per step. Tasks send only the gradients of terms that they met, and Spark adds them up term by term.
The weights of all terms are held at once, by Spark's driver and by every task, at 8 bytes a term.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.linear import step_weights
from churnkit.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def number_terms(terms: DataFrame) -> tuple[DataFrame, int]:
    """term and number (from 0, without gaps) of the distinct ``terms``, and how many there are."""
    checkpoint_root(terms.sparkSession)
    ranged = terms.distinct().repartitionByRange("term").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per partition
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("term")) - 1
    numbered = ranged.join(F.broadcast(starts), "part").select("term", (F.col("start") + place).cast("int").alias("number"))
    return numbered, ranged.count()


def train_wide(rows: DataFrame, steps: int = 20, tol: float = 0.001) -> tuple[DataFrame, int]:
    """Fit a logistic model without intercept to ``rows`` (features, label).

    ``features`` is an array of (term, value). Returns the weight of every term (term, weight) and
    the steps taken, by the recurrence of ``operators.linear``. Equal rows are counted and trained
    on as one. A term may not occur twice in a row; a row without terms counts in the mean.
    """
    spark = rows.sparkSession
    equal = rows.groupBy("features", F.col("label").cast("double").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(spark)
    equal = equal.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = equal.select("row", F.inline("features"))
    terms, width = number_terms(pairs.select("term"))
    terms = terms.checkpoint()
    numbered = pairs.join(terms, "term").groupBy("row").agg(
        F.collect_list("number").alias("numbers"), F.collect_list("value").alias("values"))
    data = numbered.join(equal.select("row", "y", "n"), "row").select("numbers", "values", "y", "n").checkpoint()
    total = equal.agg(F.sum("n")).first()[0] or 0
    weights, taken = np.zeros(width), 0
    for t in range(1, steps + 1 if total else 1):
        found = _gradients(data, weights).groupBy("number").agg(F.sum("gradient").alias("gradient")).toArrow()
        gradient = np.zeros(width)
        gradient[found.column("number").to_numpy()] = found.column("gradient").to_numpy()
        weights, stop = step_weights(weights, gradient / total, t, tol=tol)
        taken = t
        if stop:
            break
    fitted = pa.table({"number": pa.array(np.arange(width), pa.int32()), "weight": weights})
    return terms.join(spark.createDataFrame(fitted), "number").select("term", "weight"), taken


def _gradients(data: DataFrame, weights: np.ndarray) -> DataFrame:
    """number and gradient of the terms that each batch of rows holds, summed over the batch."""
    shared = data.sparkSession.sparkContext.broadcast(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, values = (batch.column(c).flatten().to_numpy() for c in ("numbers", "values"))
            y, n = batch.column("y").to_numpy(), batch.column("n").to_numpy()
            row = np.repeat(np.arange(len(y)), np.diff(batch.column("numbers").offsets.to_numpy()))
            margin = np.bincount(row, shared.value[numbers] * values, len(y))
            error = (1 / (1 + np.exp(-margin)) - y) * n
            terms, place = np.unique(numbers, return_inverse=True)
            sums = np.bincount(place, error[row] * values, len(terms))
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(sums)], names=["number", "gradient"])

    return data.mapInArrow(read, "number int, gradient double")


def wide_probability(rows: DataFrame, weights: DataFrame, key_col: str) -> DataFrame:
    """key and probability of every row (key, features); terms without a weight add nothing."""
    pairs = rows.select(key_col, F.inline_outer("features"))
    margin = F.sum(F.coalesce(F.col("weight") * F.col("value"), F.lit(0.0)))
    return pairs.join(weights, "term", "left").groupBy(key_col).agg((1 / (1 + F.exp(-margin))).alias("probability"))
