"""Streaming jobs end equal to their batch forms across restarts and replays."""

import datetime
import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from churnkit.operators import requests, text
from churnkit.operators.linear import LinearModel
from churnkit.streaming import requests as stream_requests
from churnkit.streaming import words as stream_words
from churnkit.streaming.common import write_batch


def _write(spark, rows, schema, path):
    """One flat Parquet file, as files land in a watched folder."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, path + ".parquet")


def test_word_count_stream_survives_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    parts = [["a b a", "c  d\t"], ["a b", "", "e a"], ["b b b"]]
    _write(spark, [(l,) for l in parts[0]], "line string", os.path.join(src, "p0"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream_words.word_count_stream(spark, src, table, ckpt, file_glob="*.parquet")
    # more files land; the job restarts from its checkpoint
    _write(spark, [(l,) for l in parts[1]], "line string", os.path.join(src, "p1"))
    _write(spark, [(l,) for l in parts[2]], "line string", os.path.join(src, "p2"))
    stream_words.word_count_stream(spark, src, table, ckpt, file_glob="*.parquet",
                                   max_files_per_trigger=1)
    got = {r["word"]: r["count"] for r in stream_words.word_count_table(spark, table).collect()}
    lines = spark.createDataFrame([(l,) for p in parts for l in p], "line string")
    expected = {r["word"]: r["count"] for r in text.word_counts(lines).collect()}
    assert got == expected


def test_replayed_batch_writes_once(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    write_batch(df, table, 1)
    assert spark.read.parquet(table).count() == 2


def test_score_stream_keeps_first_arrival_once(spark, scratch):
    src = os.path.join(scratch, "src")
    t0 = datetime.datetime(2018, 7, 1, 0, 0, 0)
    hour = datetime.timedelta(hours=1)
    schema = "request_id bigint, uid string, sent_at timestamp, received_at timestamp, features array<double>"
    # requests made up for this test: a retry, a copy, and three malformed feature vectors
    ok = [1.0] * 12
    first = [(1, "u1", t0, t0, ok), (2, "u2", t0, t0 + 30 * hour, ok), (3, "u3", t0, t0, None)]
    later = [(1, "u1", t0, t0 + 2 * hour, ok), (1, "u1", t0, t0 + 2 * hour, ok),
             (4, "u1", t0 + hour, t0 + hour, [1.0] * 11), (5, "u4", t0, t0 + hour, [None] + [1.0] * 11)]
    _write(spark, first, schema, os.path.join(src, "p0"))
    model_dir = os.path.join(scratch, "model")
    LinearModel("logistic", tuple([0.1] * 12), 1).save(spark, model_dir)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream_requests.score_stream(spark, src, model_dir, table, ckpt)
    _write(spark, later, schema, os.path.join(src, "p1"))
    stream_requests.score_stream(spark, src, model_dir, table, ckpt)
    got = stream_requests.scored_table(spark, table)
    everything = spark.createDataFrame(first + later, schema)
    batch = requests.score_requests(requests.first_arrivals(everything),
                                    LinearModel.load(spark, model_dir))
    cols = got.columns
    assert sorted(map(tuple, got.select(cols).collect())) == \
        sorted(map(tuple, batch.select(cols).collect()))
    statuses = {r["request_id"]: r["status"] for r in got.collect()}
    assert statuses == {1: "ok", 2: "ok", 3: "no_features", 4: "bad_width", 5: "missing_value"}


def test_hourly_counts_stream_matches_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    t0 = datetime.datetime(2018, 7, 1, 0, 10, 0)
    hour = datetime.timedelta(hours=1)
    schema = "request_id bigint, uid string, sent_at timestamp, received_at timestamp, features array<double>"
    rows0 = [(1, "u", t0, t0, None), (2, "u", t0, t0 + 2 * hour, None)]
    rows1 = [(1, "u", t0, t0 + 3 * hour, None), (3, "v", t0 + hour, t0 + hour, None)]
    _write(spark, rows0, schema, os.path.join(src, "p0"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream_requests.arrival_stream(spark, src, table, ckpt)
    _write(spark, rows1, schema, os.path.join(src, "p1"))
    stream_requests.arrival_stream(spark, src, table, ckpt)
    got = {r["hour_start"]: tuple(r)[1:] for r in stream_requests.hourly_counts_table(spark, table).collect()}
    batch = requests.hourly_counts(requests.first_arrivals(spark.createDataFrame(rows0 + rows1, schema)))
    assert got == {r["hour_start"]: tuple(r)[1:] for r in batch.collect()}
    first_hour = got[datetime.datetime(2018, 7, 1, 0, 0)]
    assert first_hour == (3, 2, 1, 1)
