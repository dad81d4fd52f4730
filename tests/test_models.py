"""Model jobs: optimality, saved-model reuse, tree rules and quarantine completeness."""

import math

import numpy as np
from pyspark.sql import functions as F

from churnkit.plans import customer_jobs, libsvm_jobs
from churnkit.sources.libsvm import classify_lines
from churnkit.session import read_table


def test_lbfgs_weights_zero_the_gradient(spark, sf001):
    weights = [r["weight"] for r in libsvm_jobs.logistic_lbfgs(spark, sf001).orderBy("feature_index").collect()]
    rows = libsvm_jobs.standardize_vectors(spark, sf001).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    p = 1 / (1 + np.exp(-x @ np.array(weights)))
    grad = ((p - y)[:, None] * x).mean(axis=0)
    assert np.abs(grad).max() < 1e-6


def test_lbfgs_job_reloads_model(spark, sf001, scratch):
    row = libsvm_jobs.logistic_lbfgs_job(spark, sf001, model_dir=scratch + "/m").collect()[0]
    assert len(row["weights"]) == 12 and 0.0 <= row["test_error"] <= 1.0
    split = libsvm_jobs.train_test_split(spark, sf001, 0.6)
    assert row["n_test"] == split.filter("split = 'test'").count()


def test_saved_model_scores_equal_batch_predict(spark, sf001, scratch):
    saved = {r["line_id"]: r for r in libsvm_jobs.model_save_reload_score(spark, sf001, scratch + "/m").collect()}
    batch = {r["line_id"]: r for r in libsvm_jobs.batch_predict(spark, sf001).collect()}
    assert saved.keys() == batch.keys()
    for k, r in batch.items():
        assert math.isclose(saved[k]["probability"], r["probability"], rel_tol=1e-12)
        assert saved[k]["prediction"] == r["prediction"]


def test_tree_rules_are_consistent(spark, sf001, scratch):
    nodes = {r["node_id"]: r for r in libsvm_jobs.decision_tree_structure(spark, sf001, scratch + "/t").collect()}
    root = nodes[0]
    n_train = libsvm_jobs.train_test_split(spark, sf001).filter("split = 'train'").count()
    assert math.isclose(root["n_class0"] + root["n_class1"], n_train)
    for r in nodes.values():
        if not r["is_leaf"]:
            left, right = nodes[r["left_child"]], nodes[r["right_child"]]
            assert math.isclose(left["n_class0"] + right["n_class0"], r["n_class0"])
            assert 1 <= r["split_feature"] <= 12


def test_tree_and_comparison_report_shapes(spark, sf001):
    tree = libsvm_jobs.decision_tree_job(spark, sf001).collect()
    assert tree[0]["model"] == "decision_tree"
    comp = {r["model"]: r for r in libsvm_jobs.linear_model_comparison_job(spark, sf001).collect()}
    assert set(comp) == {"logistic_sgd", "svm_sgd", "logistic_lbfgs"}
    n_test = libsvm_jobs.train_test_split(spark, sf001).filter("split = 'test'").count()
    assert all(r["n_test"] == n_test for r in comp.values())


def test_every_line_is_valid_skipped_or_quarantined(spark, sf001):
    lines = read_table(spark, sf001, "svm_lines")
    kinds = {r["kind"]: r["count"] for r in classify_lines(lines).groupBy("kind").count().collect()}
    assert kinds["valid"] == libsvm_jobs.parse_libsvm_lines(spark, sf001).count()
    assert kinds["invalid"] == libsvm_jobs.libsvm_quarantine(spark, sf001).count()
    assert sum(kinds.values()) == lines.count()


def test_export_job_writes_libsvm_and_quarantine(spark, sf001, scratch):
    reports = {}
    profile = customer_jobs.churn_monthly_export_job(spark, sf001, out_dir=scratch + "/e", reports=reports)
    assert profile.count() == 22
    exported = spark.read.format("libsvm").option("numFeatures", "22").load(scratch + "/e/libsvm")
    vectors = customer_jobs.monthly_labeled_vectors(spark, sf001)
    assert exported.count() == vectors.count()
    raw = customer_jobs.raw_export(spark, sf001, "cust_monthly")
    kept = raw.filter(F.col("target2").isin("0", "1")).count()
    assert reports["quarantine"].count() + vectors.count() == kept
    assert reports["dropped_for_target"] == raw.count() - kept


def test_end_to_end_training_models(spark, sf001, scratch):
    rows = {r["model"]: r for r in customer_jobs.churn_end_to_end_training(spark, sf001, out_dir=scratch + "/c").collect()}
    assert set(rows) == {"logistic_sgd", "svm_sgd", "logistic_lbfgs", "decision_tree"}
    assert len({r["n_test"] for r in rows.values()}) == 1
