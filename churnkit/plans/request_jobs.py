"""Jobs over scoring requests (table ``score_requests``) with the 50-step logistic model.

The model is the unscaled 50-step logistic regression trained on the 60/40 split of the LibSVM
examples; requests carry the same 12 features in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import requests
from churnkit.operators.drift import feature_drift
from churnkit.operators.linear import LinearModel
from churnkit.operators.prepare import binary_target
from churnkit.plans.libsvm_jobs import holdout_model, valid_examples
from churnkit.session import path_exists, read_table, work_dir

WIDTH = 12


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.first_arrivals(read_table(spark, data_dir, "score_requests"))


def scoring_model(spark: SparkSession, data_dir: str) -> LinearModel:
    _, _, _, model = holdout_model(spark, data_dir)
    return model


def score_new_records(spark: SparkSession, data_dir: str,
                      model: LinearModel | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the first arrival of every request; the results are kept in the ``scored``
    folder of ``out_dir``, and those that are not ok also in its ``quarantine`` folder."""
    model = model or scoring_model(spark, data_dir)
    path = out_dir or work_dir(spark, "scored-requests")
    raw = read_table(spark, data_dir, "score_requests")
    requests.score_first_arrivals(raw, model, WIDTH).write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    requests.refused(scored).write.parquet(f"{path}/quarantine")
    return scored.drop("n_values")


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.quarantine(arrivals(spark, data_dir), WIDTH)


def request_outcomes_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.outcomes_by_uid(score_new_records(spark, data_dir))


def latest_score_per_customer(spark: SparkSession, data_dir: str,
                              table_dir: str | None = None) -> DataFrame:
    """Merge the valid scores into a table keyed by uid (newest sent_at wins) and return it.

    The table lives in a folder of versions: the newest complete one is read, merged with the new
    scores, and written as the next, so a reader never sees half a table.
    """
    scored = score_new_records(spark, data_dir).filter(F.col("status") == requests.OK)
    path = table_dir or work_dir(spark, "latest-scores")
    schema = "uid string, request_id bigint, sent_at timestamp, probability double, " \
             "prediction double"
    newest, following = None, 1
    while path_exists(spark, f"{path}/v{following}"):
        if path_exists(spark, f"{path}/v{following}/_SUCCESS"):  # else an unfinished attempt
            newest = f"{path}/v{following}"
        following += 1
    current = (spark.read.schema(schema).parquet(newest) if newest
               else spark.createDataFrame([], schema))
    requests.merge_latest(current, scored).write.parquet(f"{path}/v{following}")
    return spark.read.parquet(f"{path}/v{following}")


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.delay_quantiles(arrivals(spark, data_dir))


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly request counts (the streaming job ends at the same table)."""
    return requests.hourly_counts(arrivals(spark, data_dir))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requests have moved from the training examples, feature by feature.

    Requests that cannot be scored or hold a NaN or infinite value are left out.
    """
    raw = read_table(spark, data_dir, "score_requests")
    months = [r[0] for r in raw.select(requests.utc_month(F.col("sent_at")).alias("m")).distinct().orderBy("m").collect()]
    ok = requests.request_status(F.col("features"), WIDTH) == requests.OK
    finite = F.forall("features", lambda v: F.abs(v) < F.lit(float("inf")))
    usable = arrivals(spark, data_dir).filter(ok & finite).select(
        requests.utc_month(F.col("sent_at")).alias("month"), "features")
    drift = feature_drift(valid_examples(spark, data_dir), usable, "month", months)
    return drift.withColumnsRenamed({"n_rows": "n_requests", "group_mean": "month_mean"})


def score_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last prediction of a month against the label in the first export."""
    raw = read_table(spark, data_dir, "score_requests")
    scored = requests.score_first_arrivals(raw, scoring_model(spark, data_dir), WIDTH)
    labels = read_table(spark, data_dir, "cust_churn").filter(binary_target("target")).select(
        "uid", F.col("target").cast("int").alias("label"))
    return requests.backtest(requests.latest_per_month(scored), labels)
