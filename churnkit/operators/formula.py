"""Formula encoding of a table (``label ~ terms``) with Spark ML's ``RFormula``.

String terms become 0/1 indicators over their levels, ordered by descending row count with
ties in code point order; the last level is dropped. Numeric terms pass through. The level
dictionary is also available on its own as a grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def formula_encode(df: DataFrame, formula: str, id_col: str) -> DataFrame:
    """id, features (array<double>), label encoded by ``formula`` (rows with nulls excluded)."""
    rf = RFormula(formula=formula, featuresCol="_vec", labelCol="_label",
                  stringIndexerOrderType="frequencyDesc", handleInvalid="error")
    out = rf.fit(df).transform(df)
    return out.select(id_col, vector_to_array("_vec").alias("features"),
                      F.col("_label").alias("label"))


def formula_levels(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """column, level, n_rows, position (0 = most frequent; ties by code point), dropped."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
        for c in string_cols
    ])))
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    # one window partition per string term, holding that term's distinct levels
    order = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("level").asc())
    n_levels = F.count(F.lit(1)).over(Window.partitionBy("column"))
    return counts.select(
        "column", "level", "n_rows",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        n_levels.alias("_n"),
    ).withColumn("dropped", F.col("position") == F.col("_n") - 1).drop("_n")
