"""Churn models of the customer exports put to use: campaigns, features and joined exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.vectors import sigmoid
from churnkit.operators import linear
from churnkit.operators.metrics import lift_by_part
from churnkit.operators.prepare import agreeing_vectors
from churnkit.operators.scaling import Standardizer, fit_standardizer
from churnkit.operators.segments import find_segments
from churnkit.operators.split import train_test_split
from churnkit.operators.subsets import Subset, holdout_quality, train_subsets
from churnkit.operators.watchlist import churn_watchlist
from churnkit.plans.customer_jobs import (
    CHURN_FEATURES,
    CHURN_LABEL,
    churn_labeled_vectors,
    monthly_labeled_vectors,
    ranked_monthly_vectors,
    raw_export,
)
from churnkit.session import work_dir

WIDTH = len(CHURN_FEATURES)


def _split_and_scaling(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Standardizer]:
    """Training and held-out customers of the first export, and the scaling of the training rows."""
    train, test = train_test_split(churn_labeled_vectors(spark, data_dir), "uid")
    return train, test, fit_standardizer(train, "features", WIDTH)


def churn_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out churners a campaign would reach in each decile of predicted risk."""
    train, test, scaler = _split_and_scaling(spark, data_dir)
    model = linear.train_gradient_descent(scaler.transform(train), linear.LOGISTIC, 20, WIDTH)
    scored = scaler.transform(test).select("uid", "label", model.margin(F.col("features")).alias("margin"))
    lift = lift_by_part(scored, "margin", "label", ["uid", "label"])
    return lift.select(
        F.col("part").alias("decile"), "n_rows", F.col("n_positive").alias("n_churned"),
        F.col("rate").alias("churn_rate"), "lift", "captured",
        sigmoid(F.col("min_score")).alias("min_probability"))


def churn_feature_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the churn model with all features and without each of them."""
    train, test, scaler = _split_and_scaling(spark, data_dir)
    removed = [None, *range(WIDTH)]
    names = ["none", *CHURN_FEATURES]
    everyone = F.lit(True)
    subsets = [Subset(everyone, Standardizer(scaler.means, tuple(0.0 if j == r else s for j, s in enumerate(scaler.stds)))) for r in removed]
    models = [m[20] for m in train_subsets(train, subsets, [20])]
    f, y = F.col("features"), F.col("label")
    quality = test.agg(*[holdout_quality(s.margin(f, m.weights), y).alias(n) for s, m, n in zip(subsets, models, names)]).first()
    return spark.createDataFrame(
        [(n, m.steps_run, *quality[n]) for n, m in zip(names, models)],
        "removed string, steps_run int, n_test bigint, accuracy double, log_loss double")


def combined_exports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One example per customer of both exports: the labels of both and all 40 features.

    Customers whose rows in an export contradict each other are written to the ``contradictory``
    folder of ``out_dir`` with the name of the export.
    """
    path = out_dir or work_dir(spark, "combined-exports")
    churn = agreeing_vectors(churn_labeled_vectors(spark, data_dir))
    monthly = agreeing_vectors(monthly_labeled_vectors(spark, data_dir))
    aside = [side.where("contradictory").select("uid", F.lit(name).alias("export"))
             for side, name in ((churn, "cust_churn"), (monthly, "cust_monthly"))]
    aside[0].unionByName(aside[1]).write.parquet(f"{path}/contradictory")
    first, second = (side.where("not contradictory") for side in (churn, monthly))
    return first.alias("a").join(second.alias("b"), "uid").select(
        "uid", F.col("a.label").alias("churn_label"), F.col("b.label").alias("monthly_label"),
        F.concat("a.features", "b.features").alias("features"))


def churn_watchlist_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted churn of the customers whose label is not known yet, and the reasons for it.

    The model and its scaling are saved in ``model_dir``, and customers are scored by the saved copy.
    """
    train, _, scaler = _split_and_scaling(spark, data_dir)
    path = model_dir or work_dir(spark, "churn-model")
    scaler.save(spark, f"{path}/scaling")
    linear.train_gradient_descent(scaler.transform(train), linear.LOGISTIC, 20, WIDTH).save(spark, f"{path}/logistic")
    saved = Standardizer.load(spark, f"{path}/scaling"), linear.LinearModel.load(spark, f"{path}/logistic")
    return churn_watchlist(raw_export(spark, data_dir, "cust_churn"), CHURN_LABEL, CHURN_FEATURES, *saved)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of similar customers of the second export, and how often each churns.

    Features are compared by their ranks among all rows, as a share of the rows, so amounts of
    money and flags weigh alike.
    """
    ranked = ranked_monthly_vectors(spark, data_dir)
    n = ranked.count()
    shares = ranked.select("label", F.transform("features", lambda rank: rank / F.lit(n)).alias("features"))
    return find_segments(shares, "features", "label").withColumnRenamed("rate", "churn_rate")
