"""Edge cases of parsing, constants, selection, streams and merges, on rows made up for the tests."""

import math
import os

import pytest
from pyspark.sql import functions as F
from churnkit.operators import requests, stats
from churnkit.plans import customer_jobs, libsvm_jobs, request_jobs, stream_jobs
from churnkit.sources import libsvm
from churnkit.streaming import requests as stream_requests


def test_lines_with_huge_indices_or_inner_line_ends_are_invalid(spark):
    lines = ["1 99999999999:5 1:2", "0 3:4 99999999999:5 1:2", "1 1:2\r 2:3", "1\r 1:2", "1 1:2\r"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    kinds = {r.line_id: (r.kind, r.reason) for r in libsvm.classify_lines(rows).collect()}
    assert [kinds[k][0] for k in range(5)] == ["invalid"] * 4 + ["valid"]
    assert kinds[0][1] == kinds[1][1] == "index outside 1..12"


@pytest.mark.parametrize("value", [1.0, 99.0, 500.5, 0.1])
def test_constant_features_have_no_correlation(spark, value):
    rows = spark.range(0, 196, 1, 4).select((F.col("id") % 2).alias("label"), F.array(F.lit(value), F.col("id").cast("double")).alias("features"))
    constant, varying = stats.feature_label_pearson(rows, "features", "label", 2).orderBy("feature_index").collect()
    assert constant.pearson is None
    assert varying.pearson is not None
    assert stats.column_stats(rows, "features", 2).orderBy("feature_index").first().variance == 0.0
    matrix = {(r[0], r[1]): r[2] for r in stats.correlation_matrix(rows, "features", ["a", "b"]).collect()}
    assert matrix["a", "a"] is None and matrix["a", "b"] is None and math.isclose(matrix["b", "b"], 1.0)


def test_streams_read_tables_of_several_part_files(spark, sf001, scratch):
    for name, job in (("score_requests", stream_jobs.stream_hourly_request_counts), ("text_lines", stream_jobs.stream_word_count)):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
        assert sorted(job(spark, scratch).collect()) == sorted(job(spark, sf001).collect())


def test_a_batch_written_twice_gives_one_row_per_request(spark, scratch):
    row = [(1, "u", None, "ok", 0.5, 0.0, "stays")]
    spark.createDataFrame(row * 2, stream_requests.SCORED_SCHEMA).write.parquet(f"{scratch}/table/batch_id=0")
    assert stream_requests.scored_table(spark, f"{scratch}/table").count() == 1


def test_merging_keeps_the_newest_score_over_several_runs(spark, sf001, scratch, monkeypatch):
    schema = "uid string, request_id long, sent_at timestamp, probability double, prediction double, status string"

    def run(*rows):
        scored = spark.createDataFrame(rows, schema.replace("sent_at timestamp", "sent_at string")).withColumn("sent_at", F.col("sent_at").cast("timestamp"))
        monkeypatch.setattr(request_jobs, "score_new_records", lambda *_: scored)
        return {r.uid: r.request_id for r in request_jobs.latest_score_per_customer(spark, sf001, f"{scratch}/scores").collect()}

    assert run(("a", 1, "2018-07-02", 0.1, 0.0, requests.OK), ("b", 2, "2018-07-02", 0.1, 0.0, requests.OK)) == {"a": 1, "b": 2}
    os.makedirs(f"{scratch}/scores/v2")  # an attempt that did not finish
    assert run(("a", 3, "2018-07-03", 0.9, 1.0, requests.OK), ("b", 4, "2018-07-01", 0.9, 1.0, requests.OK)) == {"a": 3, "b": 2}


def test_jobs_write_their_reports(spark, sf001, scratch):
    libsvm_jobs.decision_tree_job(spark, sf001, f"{scratch}/tree")
    assert spark.read.parquet(f"{scratch}/tree/variances").count() == 12
    customer_jobs.churn_monthly_export_job(spark, sf001, f"{scratch}/monthly")
    assert spark.read.parquet(f"{scratch}/monthly/dropped_for_target").first().n_rows > 0


def test_feature_selection_finds_the_strongest_churn_features(spark, data_root):
    rows = customer_jobs.churn_feature_selection(spark, os.path.join(data_root, "sf0.1")).collect()
    assert {"caifuchanpin", "historicalarriverate"} <= {r.feature for r in rows if r.selected}
    assert next(r for r in rows if r.feature == "gold").dof > 0
