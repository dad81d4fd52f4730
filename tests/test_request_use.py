"""Drift, backtest and the running table of latest scores."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from churnkit.operators import requests
from churnkit.operators.drift import feature_drift
from churnkit.operators.linear import LinearModel
from churnkit.plans import request_jobs, request_sql, stream_jobs
from churnkit.streaming import requests as stream_requests
from churnkit.streaming.common import merge_batch, read_versioned
from tests.helpers import assert_same_rows
from tests.test_streaming import _write


@pytest.mark.parametrize("job,query", [
    (request_jobs.feature_drift_job, request_sql.FEATURE_DRIFT_SQL),
    (request_jobs.score_backtest_job, request_sql.SCORE_BACKTEST_SQL),
    (stream_jobs.stream_latest_score_per_customer, request_sql.LATEST_SCORE_PER_CUSTOMER_SQL),
], ids=["drift", "backtest", "latest scores"])
def test_matches_reference_sql(spark, sf001, job, query):
    assert assert_same_rows(job(spark, sf001), sf001, query) > 0


def test_drift_of_small_distributions(spark):
    old = spark.createDataFrame([([float(v)],) for v in (1, 2, 2, 5)], "features array<double>")
    new = spark.createDataFrame([("a", [9.0]), ("b", [2.0]), ("b", [2.0]), ("b", [1.0]), ("b", [5.0])], "g string, features array<double>")
    found = {r.g: (r.n_rows, r.baseline_mean, r.group_mean, r.ks) for r in feature_drift(old, new, "g", ["a", "b", "c"]).collect()}
    assert found == {"a": (1, 2.5, 9.0, 1.0), "b": (4, 2.5, 2.5, 0.0)}
    alone = feature_drift(old.where("false"), new, "g", ["a"]).collect()
    assert [(r.n_rows, r.baseline_mean, r.ks) for r in alone] == [(1, None, None)]


def test_backtest_counts_add_up(spark):
    day = datetime.date(2018, 7, 1)
    predictions = spark.createDataFrame([(day, u, float(p)) for u, p in zip("abcdef", (1, 1, 0, 0, 1, 0))], "month date, uid string, prediction double")
    labels = spark.createDataFrame([("a", 1), ("a", 1), ("b", 0), ("c", 1), ("d", 0), ("e", 0), ("e", 1), ("x", 1)], "uid string, label int")
    assert [tuple(r) for r in requests.backtest(predictions, labels).collect()] == [(day, 6, 1, 1, 1, 1, 1, 1, 0.5)]
    unknown = requests.backtest(predictions, labels.where("false")).first()
    assert (unknown.n_unmatched, unknown.accuracy) == (6, None)


def test_latest_scores_survive_restarts_and_replays(spark, scratch):
    # requests made up for this test; the later files hold an older request, a retry and a tie
    start, hour = datetime.datetime(2018, 7, 1), datetime.timedelta(hours=1)
    files = [
        [(1, "u1", start + 5 * hour, start, [0.1] * 12), (2, "u2", start, start, [0.2] * 12)],
        [(3, "u1", start + 2 * hour, start, [0.3] * 12), (4, "u2", start, start, [0.4] * 12), (5, "u3", start, start, None)],
        [(1, "u1", start + 5 * hour, start + hour, [0.1] * 12), (6, "u2", start + hour, start, [0.5] * 11)],
    ]
    schema = "request_id bigint, uid string, sent_at timestamp, received_at timestamp, features array<double>"
    source, model, table, progress = (os.path.join(scratch, n) for n in ("source", "model", "table", "progress"))
    LinearModel("logistic", tuple([0.1] * 12), 1).save(spark, model)
    for k, rows in enumerate(files):  # the job stops after each file and starts again
        _write(spark, rows, schema, os.path.join(source, f"p{k}"))
        stream_requests.latest_score_stream(spark, source, model, table, progress)
    found = {r.uid: r.request_id for r in stream_requests.latest_score_table(spark, table).collect()}
    assert found == {"u1": 1, "u2": 4}


def test_a_batch_is_merged_once_and_only_when_complete(spark, scratch):
    table, schema = os.path.join(scratch, "table"), "n bigint"
    add = lambda old, new: old.unionByName(new)
    one = spark.range(1).select(F.col("id").alias("n"))
    merge_batch(one, 0, table, schema, add)
    merge_batch(one, 0, table, schema, add)  # a replay
    one.write.parquet(f"{table}/version-{1:012d}-broken")
    os.remove(f"{table}/version-{1:012d}-broken/_SUCCESS")  # an attempt that did not end
    merge_batch(one, 1, table, schema, add)
    assert read_versioned(spark, table, schema).count() == 2
