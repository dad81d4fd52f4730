"""Evaluation of binary classifiers: counts, accuracy and exact curve areas.

Curves are built from one row per distinct score with its positive and negative counts, so
ties and a hot score value cost nothing extra; running totals over the descending scores come
from ``running_totals``, which never sends a whole group to one task. Every metric is grouped
by optional key columns (for example the model name), so several models are evaluated in one
pass over their scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.ordering import running_totals


def accuracy_and_error(df: DataFrame, label_col: str = "label",
                       prediction_col: str = "prediction") -> DataFrame:
    """n_rows, n_correct, accuracy, error_rate; both rates null on an empty input."""
    correct = F.col(prediction_col) == F.col(label_col)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(correct).alias("n_correct")
    ).select(
        "n_rows", "n_correct",
        F.try_divide(F.col("n_correct"), F.col("n_rows")).alias("accuracy"),
        (F.lit(1.0) - F.try_divide(F.col("n_correct"), F.col("n_rows"))).alias("error_rate"),
    )


def confusion_matrix(df: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """label, prediction, n_rows for all four cells, with the overall accuracy on each row."""
    spark = df.sparkSession
    cells = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double"
    )
    counts = df.groupBy(
        F.col(label_col).cast("double").alias("label"),
        F.col(prediction_col).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    full = cells.join(counts, ["label", "prediction"], "left").fillna(0, ["n_rows"])
    # the four cells form one tiny window
    everything = Window.partitionBy()
    diag = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n_rows"))).over(everything)
    return full.select(
        "label", "prediction", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(diag, F.sum("n_rows").over(everything)).alias("accuracy"),
    )


def score_counts(df: DataFrame, keys: Sequence[str], label_col: str,
                 score_col: str) -> DataFrame:
    """keys, score, pos, neg: one row per distinct score (positives are label 1)."""
    return df.groupBy(*keys, F.col(score_col).alias("score")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"),
    )


def curve_points(df: DataFrame, keys: Sequence[str] = (), label_col: str = "label",
                 score_col: str = "score") -> DataFrame:
    """One row per distinct score (threshold): cumulative tp and fp at or above it.

    Columns: keys, threshold, pos, neg, tp, fp, tp_prev, fp_prev, P, N.
    """
    keys = list(keys)
    counts = score_counts(df, keys, label_col, score_col)
    ordered = running_totals(counts, keys, "score", ["pos", "neg"], descending=True)
    # the totals come from the materialised counts, so no row is scored again for them
    if keys:
        totals = ordered.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        joined = ordered.join(totals, keys)
    else:
        # two scalars, fetched once and inlined as literals; a Python integer alone would become an int
        p_total, n_total = ordered.agg(F.sum("pos"), F.sum("neg")).first()
        joined = ordered.withColumn("P", F.lit(p_total or 0).cast("bigint")).withColumn("N", F.lit(n_total or 0).cast("bigint"))
    return joined.select(
        *keys,
        F.col("score").alias("threshold"),
        "pos", "neg",
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
        F.col("pos_before").alias("tp_prev"),
        F.col("neg_before").alias("fp_prev"),
        "P", "N",
    )


def curve_areas(df: DataFrame, keys: Sequence[str] = (), label_col: str = "label",
                score_col: str = "score") -> DataFrame:
    """Exact trapezoid areas under the ROC and precision-recall curves, per key.

    Thresholds are the distinct scores in descending order. ROC runs from (0, 0) through
    (fp/N, tp/P); PR through (tp/P, tp/(tp+fp)), starting at (0, precision at the highest
    threshold). With no positives both areas are 0, with no negatives both are 1.
    Columns: keys, n_rows, n_pos, area_under_roc, area_under_pr (fractions).
    """
    keys = list(keys)
    pts = curve_points(df, keys, label_col, score_col)
    # products of counts pass the range of integers, so they are taken of doubles
    tp, fp, tp0, fp0 = (F.col(c).cast("double") for c in ("tp", "fp", "tp_prev", "fp_prev"))
    P, N = F.col("P"), F.col("N")
    roc_piece = (fp - fp0) * (tp + tp0) / F.lit(2.0)
    prec = tp / (tp + fp)
    prec_prev = F.when((tp0 + fp0) == 0, prec).otherwise(tp0 / (tp0 + fp0))
    pr_piece = (tp - tp0) * (prec + prec_prev) / F.lit(2.0)
    agg = pts.groupBy(*keys).agg(
        F.sum(roc_piece).alias("roc_sum"),
        F.sum(pr_piece).alias("pr_sum"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    roc = (F.when(P == 0, F.lit(0.0)).when(N == 0, F.lit(1.0))
           .otherwise(F.col("roc_sum") / (P.cast("double") * N)))
    pr = (F.when(P == 0, F.lit(0.0)).when(N == 0, F.lit(1.0))
          .otherwise(F.col("pr_sum") / P))
    return agg.select(
        *keys,
        (P + N).cast("bigint").alias("n_rows"),
        P.cast("bigint").alias("n_pos"),
        roc.alias("area_under_roc"),
        pr.alias("area_under_pr"),
    )


def roc_curve(df: DataFrame, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """threshold, tp, fp, fpr, tpr, precision: the ROC and PR curves at every distinct score."""
    pts = curve_points(df, (), label_col, score_col)
    return pts.select(
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def binned_roc(df: DataFrame, label_col: str = "label", score_col: str = "score",
               max_bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Area under the ROC curve from at most ``max_bins`` thresholds.

    Thresholds are approximate quantiles of the scores, so each bin holds consecutive scores of
    about equal mass; rows are counted per bin in one aggregation and the trapezoid area is
    taken over the bins. Columns: roc_binned, n_bins.
    """
    probs = [i / max_bins for i in range(1, max_bins)]
    # at most max_bins - 1 cut points: a bounded result brought to the driver
    q = df.agg(F.percentile_approx(F.col(score_col), probs, int(1 / relative_error))).first()[0]
    cuts = sorted(set(q or []))
    splits = [float("-inf")] + cuts + [float("inf")]
    scored = df.select(F.col(label_col).alias("label"), F.col(score_col).cast("double").alias("s"))
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="bin",
                        handleInvalid="keep").transform(scored)
    areas = curve_areas(binned, (), "label", "bin")
    used = binned.agg(F.count_distinct("bin").cast("int").alias("n_bins"))  # bins that hold scores
    return areas.select(F.col("area_under_roc").alias("roc_binned")).join(used)


def as_percent(col: str) -> F.Column:
    """An area as a percentage rounded to 4 decimals."""
    return F.round(F.col(col) * 100.0, 4)


def lift_by_part(scored: DataFrame, score_col: str, label_col: str, tie_cols: Sequence[str],
                 parts: int = 10) -> DataFrame:
    """Rank rows by score, best first, cut them into equal parts and count the positives in each.

    Ties are ranked by ``tie_cols`` ascending. One row per part that holds rows: part (1 for the
    highest scores), n_rows, n_positive, rate, lift (rate over the overall rate), captured (share
    of all positives in this and earlier parts) and min_score. Lift and captured are null without
    positives.

    Rows that agree in everything that ranks them are counted as one group; a group that crosses
    the border of two parts is shared between them.
    """
    order = F.struct((-F.col(score_col)).alias("down"), *tie_cols)
    groups = scored.groupBy(order.alias("order")).agg(
        F.count(F.lit(1)).alias("n"), F.first(score_col).alias("score"), F.first(label_col).alias("label"))
    ranked = running_totals(groups.withColumn("one", F.lit(1)), ["one"], "order", ["n"])
    total, positive = ranked.agg(F.sum("n"), F.sum(F.when(F.col("label") == 1, F.col("n")))).first()
    total, positive = total or 0, positive or 0
    first, end = F.col("n_before"), F.col("n_before") + F.col("n")
    part_of = lambda place: F.floor(place * parts / F.lit(max(total, 1))).cast("int")
    start_of = lambda part: F.ceil(part * F.lit(total).cast("bigint") / parts).cast("long")
    rows = ranked.withColumn("part", F.explode(F.sequence(part_of(first), part_of(end - 1)))).withColumn(
        "n", F.least(end, start_of(F.col("part") + 1)) - F.greatest(first, start_of(F.col("part"))))
    counted = rows.groupBy("part").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("n_positive"),
        F.min("score").alias("min_score"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("part")  # a row per part
    rate = F.col("n_positive") / F.col("n_rows")
    return counted.select(
        (F.col("part") + 1).alias("part"), "n_rows", "n_positive", rate.alias("rate"),
        F.try_divide(rate * total, F.lit(positive)).alias("lift"),
        F.try_divide(F.sum("n_positive").over(so_far), F.lit(positive)).alias("captured"), "min_score")
