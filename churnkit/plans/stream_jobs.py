"""Streaming jobs run over the tables of a data folder, ending at their final tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans.libsvm_jobs import save_scoring_model
from churnkit.plans.request_jobs import scoring_model
from churnkit.session import work_dir
from churnkit.streaming import requests as stream_requests
from churnkit.streaming import words as stream_words


def table_files(data_dir: str, name: str) -> str:
    """A pattern for a table's files, be it one file or a folder of part files.

    A stream reads a plain path only if it is a folder; the braces make it a pattern.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def stream_score_requests(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Train and save the scoring model, then score ``score_requests`` as a stream."""
    root = out_dir or work_dir(spark, "stream-scores")
    paths = stream_requests.default_paths(root)
    scoring_model(spark, data_dir).save(spark, paths["model"])
    stream_requests.score_stream(spark, table_files(data_dir, "score_requests"),
                                 paths["model"], paths["table"], paths["checkpoint"])
    return stream_requests.scored_table(spark, paths["table"])


def stream_hourly_request_counts(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "stream-hourly")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    source = table_files(data_dir, "score_requests")
    stream_requests.arrival_stream(spark, source, table, ckpt)
    return stream_requests.hourly_counts_table(spark, table)


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "stream-words")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    stream_words.word_count_stream(spark, table_files(data_dir, "text_lines"), table, ckpt)
    return stream_words.word_count_table(spark, table)


def stream_latest_score_per_customer(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Each customer's most recent valid score, merged batch by batch from the request stream."""
    paths = stream_requests.default_paths(out_dir or work_dir(spark, "stream-latest-scores"))
    scoring_model(spark, data_dir).save(spark, paths["model"])
    stream_requests.latest_score_stream(spark, table_files(data_dir, "score_requests"),
                                        paths["model"], paths["table"], paths["checkpoint"])
    return stream_requests.latest_score_table(spark, paths["table"])


def stream_churn_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests by which a customer turned from stay to churn, found in the request stream."""
    paths = stream_requests.default_paths(out_dir or work_dir(spark, "stream-alerts"))
    save_scoring_model(spark, data_dir, paths["model"])
    stream_requests.prediction_stream(spark, table_files(data_dir, "score_requests"),
                                      paths["model"], paths["table"], paths["checkpoint"])
    return stream_requests.alert_table(spark, paths["table"])
