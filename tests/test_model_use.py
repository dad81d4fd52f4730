"""Models put to use: cross-validation, lift, ablation, rules, pipelines and wide rows."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from churnkit.operators import classifiers, linear
from churnkit.operators.estimators import GradientDescentClassifier
from churnkit.operators.metrics import lift_by_part
from churnkit.operators.prepare import agreeing_vectors
from churnkit.operators.scaling import fit_standardizer
from churnkit.operators.split import split_column
from churnkit.operators.tree_rules import leaf_id, leaf_rules
from churnkit.operators.wide import train_wide, wide_probability
from churnkit.plans import churn_models, customer_jobs, libsvm_jobs, libsvm_sql
from tests.helpers import assert_same_rows


def descend(x: np.ndarray, y: np.ndarray, steps: int) -> tuple[np.ndarray, int]:
    """The logistic recurrence on a dense matrix."""
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        new = w - x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) / math.sqrt(t)
        moved, w = np.linalg.norm(new - w), new
        if t > 1 and moved < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w, t


def scaled(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    std = train.std(axis=0, ddof=1)
    std[train.min(axis=0) == train.max(axis=0)] = 0
    return np.where(std > 0, (rows - train.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)


def log_loss(margin: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, -margin) + (1 - y) * margin))


def test_gradient_descent_equals_mllib(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 4))
    y = (x @ [1, -2, 0.5, 0] + draw.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "features array<double>, label double")
    points = spark.sparkContext.parallelize([LabeledPoint(t, v) for v, t in zip(x.tolist(), y)])
    logistic = LogisticRegressionWithSGD.train(points, iterations=20, regParam=0.0, regType=None)
    hinge = SVMWithSGD.train(points, iterations=20)
    ours = linear.train_gradient_descent_many(df, [linear.LOGISTIC, linear.HINGE], 20, 4)
    assert np.allclose(ours[0].weights, logistic.weights.toArray(), rtol=1e-9)
    assert np.allclose(ours[1].weights, hinge.weights.toArray(), rtol=1e-9)


def test_cross_validation_equals_training_each_fold_alone(spark, sf001):
    found = {(r.max_steps, r.fold): r for r in libsvm_jobs.logistic_cross_validation_job(spark, sf001).collect()}
    fold = F.floor(libsvm_jobs.unit_hash(F.col("line_id"), 11) * 5) + 1
    rows = libsvm_jobs.valid_examples(spark, sf001).select("features", "label", fold.alias("fold")).collect()
    x, y, folds = (np.array([r[k] for r in rows], float) for k in range(3))
    losses = defaultdict(list)
    for steps, k in found:
        train, test = folds != k, folds == k
        w, taken = descend(scaled(x[train], x[train]), y[train], steps)
        margin = scaled(x[train], x[test]) @ w
        row = found[steps, k]
        assert (row.steps_run, row.n_test) == (taken, test.sum())
        assert row.accuracy == pytest.approx(np.mean((margin > 0) == y[test]))
        assert row.log_loss == pytest.approx(log_loss(margin, y[test]))
        losses[steps].append(row.log_loss)
    assert len(found) == 10
    best = min(losses, key=lambda s: (np.mean(losses[s]), s))
    assert {s for (s, _), r in found.items() if r.chosen} == {best}


def churn_split(spark, data_dir):
    vectors = customer_jobs.churn_labeled_vectors(spark, data_dir).withColumn("part", split_column(F.col("uid")))
    rows = {"train": [], "test": []}
    for r in vectors.collect():
        rows[r.part].append(r)
    x, y = ({k: np.array([r[c] for r in v], float) for k, v in rows.items()} for c in ("features", "label"))
    return x, y, [r.uid for r in rows["test"]]


def test_churn_lift_and_ablation_equal_dense_models(spark, sf001):
    x, y, uids = churn_split(spark, sf001)
    w, _ = descend(scaled(x["train"], x["train"]), y["train"], 20)
    margin = scaled(x["train"], x["test"]) @ w
    lift = churn_models.churn_lift_job(spark, sf001).orderBy("decile").collect()
    order = sorted(range(len(uids)), key=lambda i: (-margin[i], uids[i], y["test"][i]))
    captured = 0
    for decile, row in enumerate(lift):
        part = [i for r, i in enumerate(order) if 10 * r // len(order) == decile]
        churned = sum(y["test"][part])
        captured += churned
        assert (row.decile, row.n_rows, row.n_churned) == (decile + 1, len(part), churned)
        assert row.captured == pytest.approx(captured / sum(y["test"]))
        assert row.lift == pytest.approx(churned / len(part) / np.mean(y["test"]))
        assert row.min_probability == pytest.approx(1 / (1 + np.exp(-min(margin[part]))))
    ablation = {r.removed: r for r in churn_models.churn_feature_ablation_job(spark, sf001).collect()}
    assert len(ablation) == 19
    assert ablation["none"].log_loss == pytest.approx(log_loss(margin, y["test"]))
    at = customer_jobs.CHURN_FEATURES.index("age")
    less = {k: np.delete(v, at, axis=1) for k, v in x.items()}
    w, taken = descend(scaled(less["train"], less["train"]), y["train"], 20)
    assert ablation["age"].steps_run == taken
    assert ablation["age"].log_loss == pytest.approx(log_loss(scaled(less["train"], less["test"]) @ w, y["test"]))


def test_lift_shares_equal_rows_between_parts(spark):
    rows = [(1.0, "b", 1)] * 7 + [(2.0, "a", 0)] * 2 + [(1.0, "c", 0)] * 3
    lift = lift_by_part(spark.createDataFrame(rows, "s double, k string, y int"), "s", "y", ["k", "y"], 5)
    order = [0, 0] + [1] * 7 + [0] * 3
    parts = [[order[r] for r in range(12) if 5 * r // 12 == p] for p in range(5)]
    assert [(r.n_rows, r.n_positive) for r in lift.orderBy("part").collect()] == [(len(p), sum(p)) for p in parts]
    none = lift_by_part(spark.createDataFrame([(1.0, 0)], "s double, y int"), "s", "y", [], 10).collect()
    assert [(r.n_rows, r.lift, r.captured) for r in none] == [(1, None, None)]
    assert lift_by_part(spark.createDataFrame([], "s double, y int"), "s", "y", []).count() == 0


def test_tree_rules_reach_the_leaves_of_the_tree(spark, sf001):
    coverage = libsvm_jobs.tree_rule_coverage(spark, sf001).collect()
    train, test = libsvm_jobs._split(libsvm_jobs.valid_examples(spark, sf001), 0.7)
    assert sum(r.n_test for r in coverage) == test.count()
    scaler = fit_standardizer(train, "features", 12)
    tree = classifiers.fit_decision_tree(scaler.transform(train))
    leaves = leaf_rules(tree, scaler)
    rule = F.element_at(F.lit([leaf.prediction for leaf in leaves]), leaf_id(leaves, F.col("features")) + 1)
    ours = {r.line_id: r.p for r in test.select("line_id", rule.alias("p")).collect()}
    theirs = {r.line_id: r.prediction for r in classifiers.score_with_ml_model(tree, scaler.transform(test)).collect()}
    assert ours == theirs


def test_tree_holds_its_accuracy_on_a_large_table(spark, data_root):
    coverage = libsvm_jobs.tree_rule_coverage(spark, f"{data_root}/sf0.1").collect()
    total = sum(r.n_test for r in coverage)
    assert total > 10_000 * 0.25
    assert sum(r.accuracy * r.n_test for r in coverage if r.n_test) / total >= 0.66


def test_a_reloaded_pipeline_predicts_like_the_job(spark, sf001):
    assert assert_same_rows(libsvm_jobs.pipeline_save_reload_score(spark, sf001), sf001, libsvm_sql.BATCH_PREDICT_SQL) > 0


def test_the_estimator_takes_arrays_and_the_hinge_loss(spark):
    rows = spark.createDataFrame([([1.0, 2.0], 1.0), ([-1.0, 0.5], 0.0)] * 5, "features array<double>, label double")
    model = GradientDescentClassifier(loss="hinge", maxIter=7).fit(rows)
    assert model.linear == linear.train_gradient_descent(rows, "hinge", 7, 2)
    assert {(r.label, r.prediction) for r in model.transform(rows).collect()} == {(1.0, 1.0), (0.0, 0.0)}


def test_wide_training_equals_dense_training(spark, sf001):
    dense = libsvm_jobs.valid_examples(spark, sf001)
    expected = linear.train_gradient_descent(dense, linear.LOGISTIC, 50, 12)
    pairs = F.transform("features", lambda v, i: F.struct(i.cast("string").alias("term"), v.alias("value")))
    rows = dense.select("line_id", "label", F.filter(pairs, lambda p: p["value"] != 0).alias("features"))
    weights, steps = train_wide(rows, 50)
    found = {int(r.term): r.weight for r in weights.collect()}
    assert steps == expected.steps_run
    assert [found.get(j, 0.0) for j in range(12)] == pytest.approx(expected.weights)
    unseen = spark.createDataFrame([(1, [("x", 1.0)]), (2, [])], "id int, features array<struct<term:string,value:double>>")
    assert [r.probability for r in wide_probability(unseen, weights, "id").collect()] == [0.5, 0.5]
    assert train_wide(rows.where("line_id < 0"))[1] == 0


def test_both_exports_make_one_example_per_agreeing_customer(spark, sf001, scratch):
    sides = []
    for job in (customer_jobs.churn_labeled_vectors, customer_jobs.monthly_labeled_vectors):
        rows = defaultdict(set)
        for r in job(spark, sf001).collect():
            rows[r.uid].add((r.label, tuple(r.features)))
        sides.append(rows)
    agreed = [{u: next(iter(v)) for u, v in rows.items() if len(v) == 1} for rows in sides]
    found = {r.uid: tuple(r)[1:] for r in churn_models.combined_exports_job(spark, sf001, scratch).collect()}
    both = agreed[0].keys() & agreed[1].keys()
    assert found == {u: (agreed[0][u][0], agreed[1][u][0], [*agreed[0][u][1], *agreed[1][u][1]]) for u in both}
    aside = {tuple(r) for r in spark.read.parquet(f"{scratch}/contradictory").collect()}
    assert aside == {(u, name) for rows, name in zip(sides, ("cust_churn", "cust_monthly")) for u, v in rows.items() if len(v) > 1}
    assert aside


def test_negative_zero_contradicts_nothing(spark):
    rows = [("a", 0.0, [0.0, 1.0]), ("a", 0.0, [-0.0, 1.0]), ("b", 0.0, [1.0, 1.0]), ("b", 1.0, [1.0, 1.0])]
    found = agreeing_vectors(spark.createDataFrame(rows, "uid string, label double, features array<double>"))
    assert {(r.uid, r.contradictory) for r in found.collect()} == {("a", False), ("b", True)}
