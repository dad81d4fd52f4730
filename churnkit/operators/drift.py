"""Drift of feature distributions: how far groups of later rows have moved from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import running_totals


def feature_drift(baseline: DataFrame, current: DataFrame, group_col: str, groups: list,
                  features_col: str = "features") -> DataFrame:
    """Compare each group of ``current`` with all of ``baseline``, feature by feature.

    One row per group that holds rows and feature: the group, feature_index (1-based), n_rows,
    baseline_mean, group_mean and ks, the largest difference between the two shares of values up
    to any value (Kolmogorov-Smirnov distance). ``groups`` are the values ``group_col`` may take,
    few enough for a column each. baseline_mean and ks are null without baseline rows.

    Both sides are reduced to counts per distinct value, which one running total per feature turns
    into the cumulative shares of every group at once.
    """
    f = F.posexplode(features_col).alias("pos", "v")
    known = baseline.select(F.lit(None).cast(current.schema[group_col].dataType).alias("g"), f)
    seen = current.where(F.col(group_col).isNotNull()).select(F.col(group_col).alias("g"), f)
    names = [f"g{k}" for k in range(len(groups))]
    counts = known.unionByName(seen).groupBy("pos", "v").agg(
        F.count_if(F.col("g").isNull()).alias("base"),
        *[F.count_if(F.col("g") == F.lit(g)).alias(n) for n, g in zip(names, groups)],
    )
    ranked = running_totals(counts, ["pos"], "v", ["base", *names])
    totals = ranked.groupBy("pos").agg(*[F.sum(c).alias(f"{c}_all") for c in ["base", *names]])

    def share(c: str) -> F.Column:
        return F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all"))

    def mean(c: str) -> F.Column:
        return F.try_divide(F.sum(F.col("v") * F.col(c)), F.sum(c))

    compared = ranked.join(F.broadcast(totals), "pos").groupBy("pos").agg(
        mean("base").alias("baseline_mean"),
        *[F.struct(F.lit(g).alias(group_col), F.sum(n).alias("n_rows"), mean(n).alias("group_mean"),
                   F.max(F.abs(share("base") - share(n))).alias("ks")).alias(n)
          for n, g in zip(names, groups)],
    )
    return compared.select(
        (F.col("pos") + 1).cast("int").alias("feature_index"), "baseline_mean",
        F.inline(F.array(*names)),
    ).where("n_rows > 0").select(group_col, "feature_index", "n_rows", "baseline_mean", "group_mean",
                                 "ks")
