"""Operators on small tables built here, including odd rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnkit.functions.numbers import parse_decimal, parse_status
from churnkit.operators import metrics, ordering, text
from churnkit.operators.formula import formula_encode, formula_levels
from churnkit.operators.split import split_column
from churnkit.plans import series_jobs
from churnkit.sources.libsvm import classify_lines


def test_parse_decimal(spark):
    # values made up for this test, malformed ones on purpose
    cases = [
        (" 12 ", 12.0, "parsed"), ("3.50 ", 3.5, "parsed"), ("\t7", 7.0, "parsed"),
        ("-1e3", -1000.0, "parsed"), ("+.5", 0.5, "parsed"), ("1,234.50", None, "malformed"),
        ("1e400", None, "malformed"), ("NA", None, "malformed"), ("１２", None, "malformed"),
        ("0x1F", None, "malformed"), ("NaN", None, "malformed"), (" ", None, "malformed"),
        ("", None, "missing"), ("   ", None, "missing"), (None, None, "missing"),
        ("1" * 35, float("1" * 35), "parsed"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(parse_decimal(F.col("v")).alias("x"), parse_status(F.col("v")).alias("s"))
    for (raw, value, status), row in zip(cases, got.collect()):
        assert row["s"] == status, raw
        if value is None:
            assert row["x"] is None, raw
        else:
            assert math.isclose(row["x"], value), raw


def test_classify_libsvm_lines(spark):
    # lines made up for this test, several deliberately broken
    lines = [
        (1, "1.0 1:2 3:0.5", "valid", [2.0, 0.0, 0.5] + [0.0] * 9),
        (2, "0 12:1", "valid", [0.0] * 11 + [1.0]),
        (3, "1", "valid", [0.0] * 12),
        (4, "0.0\t1:2\t2:3  \t\r", "valid", [2.0, 3.0] + [0.0] * 10),
        (5, "   ", "skipped", None),
        (6, "# exported 1", "skipped", None),
        (7, "2 1:1", "invalid", None),
        (8, "1:1 2:3", "invalid", None),
        (9, "1 2:1 1:3", "invalid", None),
        (10, "1 1:1 1:2", "invalid", None),
        (11, "1 13:1", "invalid", None),
        (12, "1 0:1", "invalid", None),
        (13, "1 1:abc", "invalid", None),
        (14, "1 1:NaN", "invalid", None),
        (15, "-1 1:1", "invalid", None),
        (16, "", "skipped", None),
    ]
    df = spark.createDataFrame([(i, "f", s) for i, s, _, _ in lines], "line_id bigint, file string, line string")
    got = {r["line_id"]: r for r in classify_lines(df, 12).collect()}
    for i, _, kind, feats in lines:
        assert got[i]["kind"] == kind, i
        if kind == "invalid":
            assert got[i]["reason"]
        if feats is not None:
            assert got[i]["features"] == feats, i


@pytest.mark.parametrize("xs,ys,pearson,spearman", [
    ([149, 150, 153, 155, 160, 155, 160, 150], [81, 88, 87, 99, 91, 89, 95, 90],
     0.6124030566141675, 0.7395161835775294),
    (list(range(1, 11)), list(range(1, 11)), 1.0, 1.0),
    ([1, 2, 3, 4, 5], [2, 4, 6, 8, 10], 1.0, 1.0),
    ([5, 3, 2.5], [4, 3, 2], 0.944911182523068, 1.0),
    ([170, 150, 210, 180, 160], [180, 165, 190, 168, 172], 0.8171759569273293, 0.7),
])
def test_series_correlations_golden(spark, scratch, xs, ys, pearson, spearman):
    # series rows made up for this test (pair q has a non-number, pair r unequal sides);
    # pair p is split over two lines to exercise line ordering
    rows = [
        (1, "p", "x", 1, " ".join(str(v) for v in xs[len(xs) // 2:])),
        (2, "p", "x", 0, "  ".join(str(v) for v in xs[: len(xs) // 2])),
        (3, "p", "y", 0, "\t".join(str(v) for v in ys)),
        (4, "q", "x", 0, "1 2 NA"),
        (5, "q", "y", 0, "1 2 3"),
        (6, "r", "x", 0, "1 2"),
        (7, "r", "y", 0, "1 2 3"),
        (8, "r", "y", 1, ""),
    ]
    spark.createDataFrame(rows, "line_id bigint, pair_name string, side string, line_no int, line string") \
        .write.parquet(os.path.join(scratch, "series_lines.parquet"))
    got = {r["pair_name"]: r for r in series_jobs.series_correlation_job(spark, scratch).collect()}
    assert math.isclose(got["p"]["pearson"], pearson, abs_tol=1e-12)
    assert math.isclose(got["p"]["spearman"], spearman, abs_tol=1e-12)
    assert got["q"]["status"] == "bad_token" and got["q"]["pearson"] is None
    assert got["r"]["status"] == "unequal_length" and (got["r"]["n_x"], got["r"]["n_y"]) == (2, 3)


def test_running_totals_buckets_match_window(spark):
    rows = [(k, v, (v * 7) % 5 + 1) for k in ("a", "b", "c") for v in range(200)]
    rows += [("hot", v, 1) for v in range(1000)]
    df = spark.createDataFrame(rows, "k string, v int, n int")
    plain = {(r["k"], r["v"]): r["n_before"]
             for r in ordering.running_totals(df, ["k"], "v", ["n"]).collect()}
    bucketed = {(r["k"], r["v"]): r["n_before"]
                for r in ordering.running_totals(df, ["k"], "v", ["n"],                                                  buckets=7).collect()}
    assert plain == bucketed
    assert plain[("hot", 999)] == 999
    desc = ordering.running_totals(df.filter("k = 'a'"), [], "v", ["n"], descending=True,
                                   buckets=4)
    assert {r["v"]: r["n_before"] for r in desc.collect()}[199] == 0


def test_running_totals_carry_texts_along(spark):
    rows = [(k, v, v % 3, None if v % 7 == 0 else f"text {k} {v}") for k in ("a", "b", None) for v in range(100)]
    df = spark.createDataFrame(rows, "k string, v int, n int, text string").repartition(5)
    plain = ordering.running_totals(df, ["k"], "v", ["n"])
    carried = ordering.running_totals(df, ["k"], "v", ["n"], carried=["text"])
    assert carried.count() == 200
    assert set(carried.select(plain.columns).collect()) == set(plain.collect())


def test_texts_of_files_are_not_sorted_to_number_their_lines(spark, scratch):
    from churnkit.sources.text import read_text_lines

    spark.range(50).select(F.col("id").cast("string")).write.text(os.path.join(scratch, "texts"))
    plan = read_text_lines(spark, os.path.join(scratch, "texts"))._jdf.queryExecution().optimizedPlan().toString()
    sorted_rows = [node for node in plan.splitlines() if "LogicalRDD" in node and "_bucket" in node]
    assert sorted_rows and not any("line#" in node for node in sorted_rows)


def test_split_is_stable_and_complete(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["s"] for r in df.select("line_id", split_column(F.col("line_id"), 0.7, 11).alias("s")).collect()}
    b = {r["line_id"]: r["s"] for r in df.repartition(7).select("line_id", split_column(F.col("line_id"), 0.7, 11).alias("s")).collect()}
    assert a == b and len(a) == 3000
    share = sum(1 for s in a.values() if s == "train") / 3000
    assert 0.65 < share < 0.75


def test_curve_areas_edge_cases_and_closed_form(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, s double")
    r = metrics.curve_areas(df, (), "label", "s").collect()[0]
    tp, fp, P, N = 2, 2, 3, 4
    tpr, tnr, prec = tp / P, (N - fp) / N, tp / (tp + fp)
    assert math.isclose(r["area_under_roc"], (tpr + tnr) / 2)
    assert math.isclose(r["area_under_pr"], tpr * prec + (1 - tpr) * (prec + P / (P + N)) / 2)
    only_neg = spark.createDataFrame([(0.0, 0.3), (0.0, 0.9)], "label double, s double")
    r = metrics.curve_areas(only_neg, (), "label", "s").collect()[0]
    assert (r["area_under_roc"], r["area_under_pr"]) == (0.0, 0.0)
    only_pos = spark.createDataFrame([(1.0, 0.3), (1.0, 0.9)], "label double, s double")
    r = metrics.curve_areas(only_pos, (), "label", "s").collect()[0]
    assert (r["area_under_roc"], r["area_under_pr"]) == (1.0, 1.0)


def test_exact_areas_of_many_margins(spark):
    """The positives times the negatives pass the range of an int."""
    scored = spark.range(100_000).selectExpr("id % 2 AS label", "id - 50000D AS margin")
    row = metrics.curve_areas(scored, (), "label", "margin").first()
    assert (row.n_rows, row.n_pos) == (100_000, 50_000)
    assert row.area_under_roc == pytest.approx(0.50001, abs=1e-9)  # a positive is above 25,000.5 negatives on average


def test_roc_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(float(i % 2 == 0 or i % 7 == 0), ((i * 37) % 101) / 100.0) for i in range(400)]
    df = spark.createDataFrame(rows, "label double, s double")
    ours = metrics.curve_areas(df, (), "label", "s").collect()[0]
    for metric, col in (("areaUnderROC", "area_under_roc"), ("areaUnderPR", "area_under_pr")):
        ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label",
                                           metricName=metric, numBins=0)
        assert math.isclose(ev.evaluate(df), ours[col], abs_tol=1e-12)


def test_formula_encoding(spark):
    df = spark.createDataFrame(
        [(7, "US", 18, 1.0, "a"), (8, "CA", 12, 0.0, "b"), (9, "NZ", 15, 0.0, "a")],
        "id int, country string, hour int, clicked double, my_test string")
    got = {r["id"]: r for r in formula_encode(df, "clicked ~ country + hour + my_test", "id").collect()}
    assert got[7]["features"] == [0.0, 0.0, 18.0, 1.0]
    assert got[8]["features"] == [1.0, 0.0, 12.0, 0.0]
    assert got[9]["features"] == [0.0, 1.0, 15.0, 1.0]
    levels = {(r["column"], r["level"]): r for r in formula_levels(df, ["country", "my_test"]).collect()}
    assert levels[("country", "US")]["dropped"] and levels[("country", "CA")]["position"] == 0


def test_word_counts(spark):
    lines = ["aaaa", "bbb", "cc", "d", "Word word, word x", "  a\tb  a\r", ""]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {r["word"]: r["count"] for r in text.word_counts(df).collect()}
    assert got == {"aaaa": 1, "bbb": 1, "cc": 1, "d": 1, "Word": 1, "word,": 1,
                   "word x": 1, "a": 2, "b": 1}
    formatted = sorted(r["value"] for r in text.format_counts(text.word_counts(df)).collect())
    assert "(a,2)" in formatted


def test_heavy_hitters_error_bound(spark):
    words = ["w%d" % (i % 50) for i in range(20000)] + ["hot"] * 5000
    df = spark.createDataFrame([(" ".join(words[i:i + 100]),) for i in range(0, len(words), 100)],
                               "line string").repartition(4)
    exact = {r["word"]: r["count"] for r in text.word_counts(df).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count_approx"] for r in text.heavy_hitters(df, counters=20).collect()}
    bound = total / 21
    for w, c in got.items():
        assert abs(c - exact[w]) <= bound
    assert "hot" in got


def test_csv_export_round_trip(spark, sf001, scratch):
    from churnkit.plans.customer_jobs import CHURN_COLUMNS, raw_export
    from churnkit.sources.csv import read_export_csv, write_export_csv

    raw = raw_export(spark, sf001, "cust_churn")
    path = os.path.join(scratch, "export")
    write_export_csv(raw, path)
    back = read_export_csv(spark, path, CHURN_COLUMNS)
    # an empty field and a missing one are the same thing in CSV
    raw = raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    back = back.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in back.columns])
    assert back.columns == list(CHURN_COLUMNS)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_sql_target_filter(spark):
    from churnkit.operators.prepare import binary_target_rows

    # label texts made up for this test
    df = spark.createDataFrame([("a", "0"), ("b", "1"), ("c", " 1"), ("d", "1.0"), ("e", None),
                                ("f", "x")], "uid string, target string")
    assert sorted(r["uid"] for r in binary_target_rows(df, "target", "t").collect()) == ["a", "b"]


def test_text_files_keep_line_order_across_splits(spark, scratch):
    from churnkit.sources.text import read_series_files, read_text_lines

    folder = os.path.join(scratch, "txt")
    os.makedirs(folder)
    lines = [f"{i} {i * 2}" for i in range(3000)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("7 8\n9\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    a = sorted((r["line_no"], r["line"]) for r in got if r["file"].endswith("a.txt"))
    assert a == list(enumerate(lines))
    series = read_series_files(spark, os.path.join(folder, "a.txt"), os.path.join(folder, "b.txt"), "p")
    ys = sorted((r["line_no"], r["line"]) for r in series.collect() if r["side"] == "y")
    assert ys == [(0, "7 8"), (1, "9")]
