"""Reproducible weighted splits keyed by a row or customer id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.hashing import unit_hash


def split_column(key: Column, train_weight: float = 0.7, seed: int = 11) -> Column:
    """'train' when the key's unit hash is below the training weight, else 'test'.

    Rows sharing a key always land together, and the split does not depend on partitioning,
    file order or retries.
    """
    return F.when(unit_hash(key, seed) < F.lit(train_weight), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(df: DataFrame, key_col: str, train_weight: float = 0.7,
                     seed: int = 11) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_split", split_column(F.col(key_col), train_weight, seed))
    train = tagged.filter(F.col("_split") == "train").drop("_split")
    test = tagged.filter(F.col("_split") == "test").drop("_split")
    return train, test
