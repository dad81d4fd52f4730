"""Scores turned into observed rates: the least-squares fit that never falls as the score grows.

Neighbouring groups of rows whose rates fall, or are equal, are pooled until the rates rise from
each group to the next. Groups pooled inside a stretch of scores stay together in the whole fit,
so stretches are pooled by separate tasks first and then merged, a few neighbours at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import ROWS_PER_BUCKET
from churnkit.session import checkpoint_root, shuffle_partitions

MERGED_STRETCHES = 16
STEPS_SCHEMA = "part long, step int, min_score double, max_score double, n_rows long, n_positive long"

Group = tuple[float, float, int, int]


def pool(groups: Iterable[Group]) -> list[Group]:
    """Pool groups (least score, greatest score, rows, positive rows), given by ascending score.

    Rates are compared as fractions of whole numbers, so equal rates always form one group.
    """
    pooled: list[Group] = []
    for low, high, n, positive in groups:
        while pooled and pooled[-1][3] * n >= positive * pooled[-1][2]:
            low, _, n_before, positive_before = pooled.pop()
            n, positive = n + n_before, positive + positive_before
        pooled.append((low, high, n, positive))
    return pooled


def _groups(rows: pd.DataFrame) -> Iterator[Group]:
    return zip(*(rows[c].tolist() for c in ("min_score", "max_score", "n_rows", "n_positive")))


def _steps(part: int, groups: list[Group]) -> pd.DataFrame:
    rows = [(part, k, *group) for k, group in enumerate(groups, 1)]
    return pd.DataFrame(rows, columns=["part", "step", "min_score", "max_score", "n_rows", "n_positive"])


def _pool_stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part: list[int] = []

    def groups() -> Iterator[Group]:
        for batch in batches:
            part[:] = batch["part"].tolist()[:1] or part
            yield from _groups(batch)

    if pooled := pool(groups()):
        yield _steps(part[0], pooled)


def _merge_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    return _steps(int(rows["part"].iloc[0]), pool(_groups(rows.sort_values("min_score"))))


def calibration_steps(scored: DataFrame, score_col: str, label_col: str, stretches: int | None = None) -> DataFrame:
    """The calibrated rate of every stretch of scores: step, min_score, max_score, n_rows, n_positive, rate.

    ``scored`` has a 0/1 label per row. Rows are first counted per distinct score, so a frequent
    score costs a row per task. The steps that a merge holds grow far slower than the rows: n rows
    have at most about n^(2/3) rising rates.
    """
    spark, score = scored.sparkSession, F.col(score_col)
    checkpoint_root(spark)
    counts = scored.groupBy(score.alias("min_score")).agg(
        F.first(score).alias("max_score"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label_col) == 1).alias("n_positive")).checkpoint()
    parts = stretches or max(shuffle_partitions(spark), counts.count() // ROWS_PER_BUCKET + 1)
    ranged = counts.repartitionByRange(parts, "min_score").sortWithinPartitions("min_score")
    steps = ranged.withColumn("part", F.spark_partition_id().cast("long")).mapInPandas(_pool_stretch, STEPS_SCHEMA)
    while parts > 1:
        parts = -(-parts // MERGED_STRETCHES)
        steps = (steps.withColumn("part", F.floor(F.col("part") / MERGED_STRETCHES))
                 .groupBy("part").applyInPandas(_merge_stretches, STEPS_SCHEMA))
    return steps.drop("part").withColumn("rate", F.col("n_positive") / F.col("n_rows"))
