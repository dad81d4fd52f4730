"""Calibrated scores, customer segments, the watchlist and alerts, against brute force."""

import datetime
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators.calibration import calibration_steps
from churnkit.operators.linear import LinearModel
from churnkit.operators.ordering import previous_rows
from churnkit.operators.scaling import Standardizer
from churnkit.operators.segments import find_segments
from churnkit.operators.watchlist import churn_watchlist
from churnkit.plans import churn_models, customer_jobs, libsvm_jobs, stream_jobs
from churnkit.streaming import requests as stream_requests
from tests.test_streaming import _write


def best_rising_rates(rows):
    """Score -> rate by the max-min formula of least-squares fits that never fall."""
    groups = defaultdict(list)
    for score, label in rows:
        groups[score].append(label)
    scores = sorted(groups)
    ones, sizes = ([0, *np.cumsum([f(groups[s]) for s in scores])] for f in (sum, len))
    rate = lambda a, b: (ones[b] - ones[a]) / (sizes[b] - sizes[a])
    n = range(len(scores))
    return {s: max(min(rate(a, b + 1) for b in n[i:]) for a in n[:i + 1]) for i, s in enumerate(scores)}


@pytest.mark.parametrize("n,stretches", [(1, 1), (7, 3), (300, 1), (300, 40)])
def test_calibration_is_the_best_rising_fit(spark, n, stretches):
    draw = random.Random(n)
    rows = [(s, float(draw.random() < s)) for s in (round(draw.random(), 2) for _ in range(n))]
    found = calibration_steps(spark.createDataFrame(rows, "s double, y double"), "s", "y", stretches).collect()
    expected = best_rising_rates(rows)
    steps = sorted(set(expected.values()))
    assert [r.step for r in sorted(found, key=lambda r: r.rate)] == list(range(1, len(steps) + 1))
    for r in found:
        own = [s for s, rate in expected.items() if rate == steps[r.step - 1]]
        assert (r.min_score, r.max_score, r.n_rows) == (min(own), max(own), sum(s in own for s, _ in rows))
        assert r.rate == steps[r.step - 1] == r.n_positive / r.n_rows


def test_calibration_job_covers_the_test_rows(spark, sf001):
    steps = libsvm_jobs.score_calibration_job(spark, sf001).orderBy("step").collect()
    tested = libsvm_jobs.train_test_split(spark, sf001).where("split = 'test'").agg(F.count("*"), F.sum("label")).first()
    assert (sum(r.n_rows for r in steps), sum(r.n_churned for r in steps)) == tuple(tested)
    assert all(a.churn_rate < b.churn_rate and a.max_probability < b.min_probability for a, b in zip(steps, steps[1:]))


def test_segments_of_few_and_of_repeated_vectors(spark):
    schema = "features array<double>, label double"
    rows = [([0.1, 0.1], 1.0)] * 50 + [([0.9, 0.1], 0.0)] * 3 + [([0.1, 0.9], 1.0), ([0.1, 0.9], 0.0)]
    found = find_segments(spark.createDataFrame(rows, schema), "features", "label").collect()
    assert {tuple(np.round(r.center, 9)): (r.n_rows, r.rate) for r in found} == {(0.1, 0.1): (50, 1.0), (0.9, 0.1): (3, 0.0), (0.1, 0.9): (2, 0.5)}
    assert find_segments(spark.createDataFrame([], schema), "features", "label").count() == 0


def test_customer_segments_are_settled_and_tight(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    segments = churn_models.customer_segments_job(spark, folder).collect()
    ranked = customer_jobs.ranked_monthly_vectors(spark, folder).toPandas()
    x, y = np.stack(ranked["features"]) / len(ranked), ranked["label"].to_numpy()
    centers = np.array([r.center for r in segments])
    distance = ((x[:, None] - centers[None]) ** 2).sum(axis=2)
    near = distance.argmin(axis=1)
    assert len(segments) == 5 and len(x) >= 10_000
    for k, r in enumerate(segments):
        assert r.n_rows == (near == k).sum() and math.isclose(r.churn_rate, y[near == k].mean())
        assert np.abs(x[near == k].mean(axis=0) - centers[k]).max() < 0.01
    assert distance.min(axis=1).sum() <= 0.85 * ((x - x.mean(axis=0)) ** 2).sum()


def test_watchlist_of_customers_without_labels(spark):
    # customers made up for this test; the third feature is constant in training
    rows = [
        ("a", "x", "3", "1", "9"), ("a", None, "NA", " 5 ", None), ("a", "x", "3", "1", "9"),
        ("b", "1", "9", "9", "9"), ("b", None, "9", "9", "9"), ("c", "", "1", None, "1"), ("d", "1.0", "2", "0", "1e400"),
    ]
    raw = spark.createDataFrame(rows, "uid string, target string, p string, q string, r string")
    scaler, model = Standardizer((1.0, 2.0, 9.0), (2.0, 1.0, 0.0)), LinearModel("logistic", (1.0, 0.5, 7.0))
    found = {r.uid: (r.probability, r.n_missing, r.reasons) for r in churn_watchlist(raw, "target", ["p", "q", "r"], scaler, model).collect()}
    chance = lambda score: pytest.approx(1 / (1 + math.exp(-score)))
    assert found == {"a": (chance(1.5), 2, ["q"]), "c": (chance(0.0), 1, []), "d": (chance(-0.5), 1, ["p"])}


def test_watchlist_job_lists_exactly_the_unlabelled(spark, sf001):
    found = churn_models.churn_watchlist_job(spark, sf001).toPandas()
    labels = customer_jobs.raw_export(spark, sf001, "cust_churn").select("uid", "target").toPandas()
    known = set(labels.uid[labels.target.isin(["0", "1"])])
    assert sorted(found.uid) == sorted(set(labels.uid) - known)
    assert found.reasons.map(len).max() == 3


def turns_to_churn(rows):
    """Alerts of (uid, sent_at, request_id, prediction) as pairs of request ids."""
    ordered = sorted(set(rows))
    return {(b[2], a[2]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0] and (a[3], b[3]) == (0, 1)}


def test_previous_rows_across_buckets(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aaaaab"), k, draw.random()) for k in range(500)] + [("c", 1, 0.5)]
    found = previous_rows(spark.createDataFrame(rows, "u string, k int, v double"), "u", ["k"], ["k"], buckets=20).collect()
    ordered = sorted(rows)
    expected = {b[:2]: a[1] if a and a[0] == b[0] else None for a, b in zip([None, *ordered], ordered)}
    assert len(found) == len(rows) and {(r.u, r.k): r.previous and r.previous.k for r in found} == expected


def test_late_requests_add_change_and_withdraw_alerts(spark, scratch):
    # requests made up for this test: the first feature alone decides
    hour = datetime.timedelta(hours=1)
    start = datetime.datetime(2018, 7, 1)
    request = lambda n, uid, sent, first: (n, uid, start + sent * hour, start, [first] + [0.0] * 11)
    files = [
        [request(1, "u", 1, -1.0), request(2, "u", 5, 1.0), request(3, "v", 1, 1.0)],
        [request(4, "u", 3, -1.0), request(5, "v", 0, -1.0), request(5, "v", 0, -1.0), request(6, "u", 4, float("nan"))],
        [request(7, "u", 4, 1.0), request(1, "u", 1, -1.0), (8, "u", start + 4 * hour, start, None)],
    ]
    schema = "request_id bigint, uid string, sent_at timestamp, received_at timestamp, features array<double>"
    source, model, table, progress = (os.path.join(scratch, n) for n in ("source", "model", "table", "progress"))
    Standardizer((0.0,) * 12, (1.0,) * 12).save(spark, f"{model}/scaling")
    LinearModel("logistic", (1.0,) + (0.0,) * 11).save(spark, f"{model}/logistic")
    expected = [{(2, 1)}, {(2, 4), (3, 5)}, {(7, 4), (3, 5)}]
    for k, rows in enumerate(files):  # the job stops after each file and starts again
        _write(spark, rows, schema, os.path.join(source, f"p{k}"))
        stream_requests.prediction_stream(spark, source, model, table, progress)
        alerts = stream_requests.alert_table(spark, table).collect()
        assert {(r.request_id, r.previous_request_id) for r in alerts} == expected[k]


def test_alert_job_equals_brute_force(spark, sf001, scratch):
    alerts = stream_jobs.stream_churn_alerts(spark, sf001, scratch).collect()
    requests = spark.read.parquet(os.path.join(sf001, "score_requests.parquet")).collect()
    scaler, model = Standardizer.load(spark, f"{scratch}/model/scaling"), LinearModel.load(spark, f"{scratch}/model/logistic")
    rows = []
    for r in requests:
        if r.features and len(r.features) == 12 and all(v is not None and math.isfinite(v) for v in r.features):
            z = sum(w * (v - m) / s for w, v, m, s in zip(model.weights, r.features, scaler.means, scaler.stds) if s > 0)
            rows.append((r.uid, r.sent_at, r.request_id, int(z > 0)))
    assert alerts and {(r.request_id, r.previous_request_id) for r in alerts} == turns_to_churn(rows)
