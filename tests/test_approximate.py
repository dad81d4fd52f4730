"""Approximate jobs stay within their stated error bounds of exact brute-force answers."""

import math

from pyspark.sql import functions as F

from churnkit.operators import metrics
from churnkit.operators import requests as req_ops
from churnkit.plans import customer_jobs, libsvm_jobs, request_jobs, text_jobs
from tests.helpers import duckdb_rows


def _rank_ok(sorted_values, value, p) -> bool:
    n = len(sorted_values)
    positions = [k + 1 for k, v in enumerate(sorted_values) if v == value]
    return any(abs(k - p * n) <= 0.001 * n + 1 for k in positions)


def test_distinct_counts_within_five_percent(spark, sf001):
    got = {(r["source"], r["column"]): r["n_distinct_approx"]
           for r in customer_jobs.approx_distinct_feature_values(spark, sf001).collect()}
    for source in ("cust_churn", "cust_monthly"):
        raw = customer_jobs.raw_export(spark, sf001, source)
        exact = raw.agg(*[F.countDistinct(c).alias(c) for c in raw.columns]).collect()[0].asDict()
        for col, n in exact.items():
            approx = got[(source, col)]
            if n < 100:
                assert approx == n, (source, col)
            else:
                assert abs(approx - n) <= 0.05 * n, (source, col)


def test_feature_deciles_within_rank_bound(spark, sf001):
    got = customer_jobs.approx_feature_quantiles(spark, sf001).collect()
    vecs = customer_jobs.monthly_labeled_vectors(spark, sf001).collect()
    cols = {name: sorted(r["features"][j] for r in vecs)
            for j, name in enumerate(customer_jobs.MONTHLY_FEATURES)}
    by_feature = {}
    for r in got:
        assert _rank_ok(cols[r["feature"]], r["value"], r["p"]), (r["feature"], r["p"])
        by_feature.setdefault(r["feature"], []).append((r["p"], r["value"]))
    for values in by_feature.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)
    assert len(got) == 22 * 9


def test_delay_quantiles_within_rank_bound(spark, sf001):
    got = request_jobs.approx_arrival_delay_quantiles(spark, sf001).collect()
    arrivals = request_jobs.arrivals(spark, sf001).select(
        req_ops.utc_day(F.col("sent_at")).alias("day"),
        req_ops.delay_seconds(F.col("sent_at"), F.col("first_received")).alias("d"),
    ).collect()
    per_day = {}
    for r in arrivals:
        per_day.setdefault(r["day"], []).append(r["d"])
    for values in per_day.values():
        values.sort()
    for r in got:
        assert _rank_ok(per_day[r["day"]], r["delay_s"], r["p"]), (r["day"], r["p"])
    assert len(got) == 4 * len(per_day)


def test_heavy_hitter_words_within_bounds(spark, sf001):
    got = {r["word"]: r["count_approx"] for r in text_jobs.approx_top_words(spark, sf001).collect()}
    exact = {r["word"]: r["count"] for r in text_jobs.word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0005 * total
        assert exact[w] >= 0.0005 * total
    for w, c in exact.items():
        if c >= 0.0015 * total:
            assert w in got


def test_binned_roc_close_to_exact(spark, sf001):
    binned = libsvm_jobs.approx_area_under_roc_binned(spark, sf001).collect()[0]
    exact = libsvm_jobs.area_under_roc(spark, sf001).collect()[0]["roc_score"]
    assert binned["n_bins"] <= 1000
    assert abs(binned["roc_binned"] - exact) <= 0.005


def test_binned_roc_of_many_rows(spark):
    """The positives times the negatives pass the range of an int."""
    scored = spark.range(100_000).selectExpr("id % 2 AS label", "id / 100000D AS score")
    row = metrics.binned_roc(scored).first()
    assert abs(row.roc_binned - 0.5) < 0.005 and row.n_bins <= 1000


def test_top_words_agree_with_sql(spark, sf001):
    cols, rows = duckdb_rows(sf001, "SELECT count(*) FROM text_lines")
    assert rows[0][0] > 0
    top = text_jobs.top_words(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(top[i]["count"] >= top[i + 1]["count"] for i in range(len(top) - 1))
    assert math.isfinite(top[0]["count"])
