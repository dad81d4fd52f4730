"""Properties: rank statistics ignore increasing transforms, rates add up, plans stay in the JVM."""

import math

from pyspark.sql import functions as F

from churnkit.operators import metrics, stats
from churnkit.plans import customer_jobs, libsvm_jobs, request_jobs


def _rows(spark):
    # small made-up table with ties and a constant column
    data = [(float(i % 2 == 0 or i % 5 == 0), [float(i % 7), float((i * 13) % 11), 3.0, float(i)])
            for i in range(60)]
    return spark.createDataFrame(data, "label double, features array<double>")


def test_spearman_ignores_increasing_transforms(spark):
    df = _rows(spark)
    base = {r["feature_index"]: r["spearman"]
            for r in stats.feature_label_spearman(df, "features", "label", 4).collect()}
    moved = df.withColumn("features", F.transform("features", lambda x: F.exp(x / 3) + 10))
    again = {r["feature_index"]: r["spearman"]
             for r in stats.feature_label_spearman(moved, "features", "label", 4).collect()}
    assert base[3] is None and again[3] is None
    for k in (1, 2, 4):
        assert math.isclose(base[k], again[k], abs_tol=1e-12)


def test_rank_matrix_equals_pearson_of_ranks(spark):
    df = _rows(spark).withColumn("_row", F.monotonically_increasing_id())
    ranked = stats.rank_features(df, "_row", "features")
    names = ["a", "b", "c", "d"]
    got = {(r["feature_a"], r["feature_b"]): r["spearman"]
           for r in stats.correlation_matrix(ranked, "features", names, "spearman").collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert math.isclose(got[("a", "b")], got[("b", "a")])


def test_accuracy_and_error_add_to_one(spark, sf001):
    row = libsvm_jobs.accuracy_and_error(spark, sf001).collect()[0]
    assert math.isclose(row["accuracy"] + row["error_rate"], 1.0)
    empty = spark.createDataFrame([], "label double, prediction double")
    r = metrics.accuracy_and_error(empty).collect()[0]
    assert r["n_rows"] == 0 and r["accuracy"] is None and r["error_rate"] is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for df in (libsvm_jobs.parse_libsvm_lines(spark, sf001),
               customer_jobs.monthly_labeled_vectors(spark, sf001),
               request_jobs.request_quarantine(spark, sf001)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan
    parse_plan = _plan(libsvm_jobs.parse_libsvm_lines(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in parse_plan
    quarantine_plan = _plan(request_jobs.request_quarantine(spark, sf001))
    assert "sent_at" not in quarantine_plan.split("ReadSchema:")[1].split("\n")[0]


def test_ranks_of_rare_values_are_not_broadcast(spark):
    """Their number grows with the data, so they must not pass through the driver."""
    ranked = stats.with_mean_ranks(spark.range(3000).selectExpr("1 AS k", "double(id) AS v"), ["k"], "v")
    assert all(r["rank"] == r["v"] + 1 for r in ranked.collect())
    assert "SortMergeJoin" in ranked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
