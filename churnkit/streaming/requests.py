"""Streaming jobs over scoring requests as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import requests
from churnkit.operators.linear import LinearModel
from churnkit.operators.scaling import Standardizer
from churnkit.streaming.common import (
    latest_per_key,
    merge_batch,
    parquet_stream,
    read_batches,
    read_versioned,
    run_to_end,
    write_batch,
)

SCORED_SCHEMA = ("request_id bigint, uid string, sent_at timestamp, status string, "
                 "probability double, prediction double, outcome string")


def score_stream(spark: SparkSession, source_dir: str, model_dir: str, table_dir: str,
                 checkpoint_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, width: int = 12) -> None:
    """Score requests continuously and keep one result per request_id in ``table_dir``.

    The model is loaded once, before the stream starts. Requests are deduplicated on
    request_id by the stream's state store (kept in the checkpoint folder), so a retry or copy
    arriving in any later batch never adds a row or changes a result, and a batch costs only
    its own keys however large the table grows. Every copy of a request carries the same
    content, so whichever copy is seen first scores the same. Each micro-batch is scored and
    written under its batch id; a replayed batch rewrites the same rows. Runs until the files
    available at start are processed.
    """
    model = LinearModel.load(spark, model_dir)
    if model.width != width:
        raise ValueError(f"model has {model.width} weights but requests carry {width} values")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(requests.score_requests(batch, model, width), table_dir, batch_id)

    stream = parquet_stream(spark, source_dir, file_glob, max_files_per_trigger)
    first_seen = stream.select("request_id", "uid", "sent_at", "features").dropDuplicates(
        ["request_id"]
    )
    query = (first_seen.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)


def scored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per request, also where a batch was written twice after a crash."""
    return latest_per_key(read_batches(spark, table_dir, SCORED_SCHEMA), "request_id")


ARRIVAL_SCHEMA = "request_id bigint, sent_at timestamp, first_received timestamp, n_rows bigint"


def arrival_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> None:
    """Keep per-request arrival state (first arrival, row count) in the streaming state store.

    The aggregation runs in update mode, so each micro-batch emits the new state of the
    requests it touched; those rows are written under the batch id.
    """
    stream = parquet_stream(spark, source_dir, file_glob, max_files_per_trigger)
    state = stream.groupBy("request_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    query = (state.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: write_batch(df, table_dir, bid))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)


def hourly_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly counts from the latest state of every request."""
    updates = read_batches(spark, table_dir, ARRIVAL_SCHEMA)
    return requests.hourly_counts(latest_per_key(updates, "request_id"))


LATEST_SCHEMA = ("uid string, request_id bigint, sent_at timestamp, probability double, "
                 "prediction double")


def latest_score_stream(spark: SparkSession, source_dir: str, model_dir: str, table_dir: str,
                        checkpoint_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, width: int = 12) -> None:
    """Keep each customer's most recent valid score in ``table_dir`` while requests arrive.

    Every micro-batch is scored and merged into the table, where the newest ``sent_at`` (then the
    greatest request_id) wins. So late requests, retries and copies change nothing, and neither
    does where the batches end. The table has a row per customer and is rewritten with every
    batch: let batches grow with it. Runs until the files available at start are processed.
    """
    model = LinearModel.load(spark, model_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = requests.score_requests(batch, model, width).filter(F.col("status") == requests.OK)
        merge_batch(valid, batch_id, table_dir, LATEST_SCHEMA, requests.merge_latest)

    query = (parquet_stream(spark, source_dir, file_glob, max_files_per_trigger)
             .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)


def latest_score_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_versioned(spark, table_dir, LATEST_SCHEMA)


def prediction_stream(spark: SparkSession, source_dir: str, model_dir: str, table_dir: str,
                      checkpoint_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, width: int = 12) -> None:
    """Score every valid request once with a saved scaling and model, as requests arrive.

    ``model_dir`` holds the folders ``scaling`` and ``logistic``. Retries and copies are dropped by
    request_id in the state store. Runs until the files available at start are processed.
    """
    scaler = Standardizer.load(spark, os.path.join(model_dir, "scaling"))
    model = LinearModel.load(spark, os.path.join(model_dir, "logistic"))

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(scaler.transform(batch))
        write_batch(scored.select("request_id", "uid", "sent_at", "probability", "prediction"), table_dir, batch_id)

    stream = requests.scorable(parquet_stream(spark, source_dir, file_glob, max_files_per_trigger), width)
    query = (stream.select("request_id", "uid", "sent_at", "features").dropDuplicates(["request_id"])
             .writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)


def alert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that follow from all requests scored so far.

    A request that arrives late takes its place among its customer's requests, so alerts are
    found anew from the table of predictions: the late one may add, withdraw or change some.
    """
    return requests.churn_alerts(latest_per_key(read_batches(spark, table_dir, LATEST_SCHEMA), "request_id"))


def default_paths(root: str) -> dict:
    return {k: os.path.join(root, k) for k in ("model", "table", "checkpoint")}
