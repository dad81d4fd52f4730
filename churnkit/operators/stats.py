"""Column statistics and correlations, all as distributed aggregates.

Every statistic is an aggregate with a map-side partial step, so a hot key or a large table
costs one pass and a tiny shuffle. Correlations follow sample (n-1) conventions and are null,
not an error, when a side is constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import running_totals


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null when either side is constant or has under two rows."""
    # rounding leaves a constant side a tiny deviation, so its extremes decide
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def _variance(x: Column) -> Column:
    # Sample variance; one row or equal values give exactly 0.
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.var_samp(x))


def column_stats(df: DataFrame, features_col: str, width: int,
                 names: Sequence[str] | None = None) -> DataFrame:
    """One row per dimension of an ``array<double>`` column.

    Columns: feature_index (1-based), [feature], n_rows, mean, variance, num_nonzeros,
    norm_l2, min, max. Rows are unpivoted to (dimension, value) and grouped by dimension; the
    map-side partial aggregation leaves at most ``width`` rows per task to shuffle.
    """
    long = df.select(F.posexplode(F.col(features_col)).alias("pos", "x"))
    x = F.col("x")
    out = long.groupBy("pos").agg(
        F.count(x).alias("n_rows"),
        F.avg(x).alias("mean"),
        _variance(x).alias("variance"),
        F.count_if(x != 0).alias("num_nonzeros"),
        F.sqrt(F.sum(x * x)).alias("norm_l2"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).select((F.col("pos") + 1).cast("int").alias("feature_index"), "n_rows", "mean",
             "variance", "num_nonzeros", "norm_l2", "min", "max")
    if names is not None:
        if len(names) != width:
            raise ValueError("one name per dimension is required")
        name_map = F.create_map(*[v for j, n in enumerate(names) for v in (F.lit(j + 1), F.lit(n))])
        out = out.withColumn("feature", name_map[F.col("feature_index")])
    return out


def vector_variance(df: DataFrame, features_col: str, width: int) -> DataFrame:
    """Sample variance of each dimension: feature_index, variance."""
    return column_stats(df, features_col, width).select("feature_index", "variance")


def feature_label_pearson(df: DataFrame, features_col: str, label_col: str,
                          width: int) -> DataFrame:
    """feature_index, pearson of each dimension with the label, grouped by dimension."""
    long = df.select(F.col(label_col).cast("double").alias("y"),
                     F.posexplode(F.col(features_col)).alias("pos", "x"))
    return long.groupBy("pos").agg(pearson(F.col("x"), F.col("y")).alias("pearson")).select(
        (F.col("pos") + 1).cast("int").alias("feature_index"), "pearson"
    )


def feature_label_spearman(df: DataFrame, features_col: str, label_col: str,
                           width: int) -> DataFrame:
    """feature_index, spearman of each dimension with a 0/1 label.

    Spearman is the Pearson correlation of mean ranks. Because the label takes two values,
    every sum the correlation needs is a sum over the distinct values of the feature, so rows
    are first reduced to ``(feature, value) -> (rows with label 0, rows with label 1)``; ranks
    come from running totals over those distinct values. No per-row join is needed.
    """
    y = F.col(label_col)
    long = df.select(y.alias("y"), F.posexplode(F.col(features_col)).alias("pos", "v"))
    counts = (
        long.groupBy("pos", "v")
        .agg(F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"))
        .withColumn("n", F.col("n0") + F.col("n1"))
    )
    ranked = running_totals(counts, ["pos"], "v", ["n"]).withColumn(
        "rank", F.col("n_before") + (F.col("n") + F.lit(1)) / F.lit(2.0)
    )
    totals = ranked.groupBy("pos").agg(
        F.sum("n0").alias("total0"), F.sum("n1").alias("total1"), F.sum("n").alias("total")
    )
    mid = (F.col("total") + 1) / 2.0
    centred = ranked.join(totals, "pos").select(
        "pos", "n0", "n1", "n", "total0", "total1",
        (F.col("rank") - mid).alias("dx"),
        # centred mean ranks of label 0 and of label 1
        ((F.col("total0") + 1) / 2.0 - mid).alias("d0"),
        (F.col("total0") + (F.col("total1") + 1) / 2.0 - mid).alias("d1"),
    )
    out = centred.groupBy("pos").agg(
        F.sum(F.col("dx") * (F.col("n0") * F.col("d0") + F.col("n1") * F.col("d1"))).alias("sxy"),
        F.sum(F.col("n") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.first(F.col("total0") * F.col("d0") * F.col("d0")
                + F.col("total1") * F.col("d1") * F.col("d1")).alias("syy"),
    )
    return out.select(
        (F.col("pos") + 1).cast("int").alias("feature_index"),
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("spearman"),
    )


def mean_ranks(long: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Mean rank of every distinct value within ``keys``: keys, value, rank.

    Tied values share the average of the positions they occupy (1-based).
    """
    return _ranks_and_counts(long, keys, value_col).drop("n")


def _ranks_and_counts(long: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    counts = long.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("n"))
    return running_totals(counts, keys, value_col, ["n"]).select(
        *keys, value_col, "n",
        (F.col("n_before") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias("rank")
    )


def with_mean_ranks(long: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """``long`` with the mean rank of its value within ``keys``.

    A value that holds more than a thousandth of all rows would send them to one task of a join.
    There are at most a thousand such values, so their ranks are broadcast; only rows of rarer
    values are moved. Ranks of rarer values are merged with them: their number grows with the data,
    and compressed they look small enough to broadcast long after they fill the driver's memory.
    """
    ranks = _ranks_and_counts(long, keys, value_col)
    total = ranks.agg(F.sum("n")).first()[0] or 0
    frequent, on = F.col("n") * 1000 > total, [*keys, value_col]
    heavy = F.broadcast(ranks.where(frequent).drop("n"))
    rare = long.join(heavy, on, "left_anti").join(ranks.where(~frequent).drop("n").hint("merge"), on)
    return long.join(heavy, on).unionByName(rare)


def rank_features(df: DataFrame, row_id: str, features_col: str) -> DataFrame:
    """Replace each value of an ``array<double>`` column by its mean rank within its dimension.

    Rows are exploded to (row, dimension, value), ranks are computed per distinct value and
    joined back on (dimension, value), and rows are reassembled by ``row_id``.
    """
    long = df.select(row_id, F.posexplode(F.col(features_col)).alias("pos", "v"))
    ranked = with_mean_ranks(long, ["pos"], "v")
    return ranked.groupBy(row_id).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "rank"))), lambda s: s["rank"]
        ).alias(features_col)
    )


def correlation_matrix(df: DataFrame, features_col: str, names: Sequence[str],
                       value_name: str = "pearson") -> DataFrame:
    """Pairwise sample Pearson correlation of all dimensions.

    Two passes: the per-dimension means and sample deviations (``width`` numbers each, brought
    to the driver), then one aggregation of the sums of products of standardized values, which
    are the correlations times n-1. Centering first keeps the sums accurate for features with
    large means. One row per ordered pair (feature_a, feature_b), diagonal included; null where
    either side is constant.
    """
    d = len(names)
    moments = column_stats(df, features_col, d).orderBy("feature_index").collect()
    means = [r["mean"] for r in moments]
    stds = [math.sqrt(r["variance"]) if r["variance"] else 0.0 for r in moments]
    n = moments[0]["n_rows"] if moments else 0
    f = F.col(features_col)
    z = df.select(*[((f[j] - F.lit(means[j])) / F.lit(stds[j])).alias(f"z{j}")
                    for j in range(d) if stds[j] > 0])
    live = [j for j in range(d) if stds[j] > 0]
    pairs = [(a, b) for i, a in enumerate(live) for b in live[i:]]
    sums = (z.agg(*[F.sum(F.col(f"z{a}") * F.col(f"z{b}")).alias(f"s{a}_{b}") for a, b in pairs])
            .collect()[0].asDict() if pairs and n > 1 else {})
    rows = []
    for a in range(d):
        for b in range(d):
            lo, hi = min(a, b), max(a, b)
            if stds[a] > 0 and stds[b] > 0 and n > 1:
                r = 1.0 if a == b else sums[f"s{lo}_{hi}"] / (n - 1)
            else:
                r = None
            rows.append((names[a], names[b], r))
    return df.sparkSession.createDataFrame(
        rows, f"feature_a string, feature_b string, {value_name} double"
    )
