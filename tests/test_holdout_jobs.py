"""Jobs that report the quality of a model on held-out rows, against dense computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnkit.operators.split import split_column
from churnkit.plans import customer_jobs, libsvm_jobs
from tests.test_model_use import descend, scaled


def area_under_roc(score, y):
    """The share of pairs of a positive and a negative row that the score orders rightly."""
    ranks, positive = pd.Series(score).rank().to_numpy(), y == 1
    n1, n0 = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def split_rows(vectors, key):
    """Features and labels of the training and the test rows."""
    rows = vectors.withColumn("part", split_column(F.col(key), 0.7, 11)).select("part", "features", "label").toPandas()
    parts = (rows[rows.part == p] for p in ("train", "test"))
    return [v for p in parts for v in (np.stack(p.features.to_numpy()), p.label.to_numpy())]


def test_monthly_logistic_model_with_intercept_is_optimal(spark, sf001):
    train, y, test, y_test = split_rows(customer_jobs.monthly_labeled_vectors(spark, sf001), "uid")
    found = customer_jobs.monthly_logistic_intercept(spark, sf001).first()
    x = scaled(train, train)
    errors = 1 / (1 + np.exp(-(x @ found.weights + found.intercept))) - y
    assert abs(errors.mean()) < 1e-3 and np.abs(x.T @ errors / len(y)).max() < 1e-3
    margin = scaled(train, test) @ found.weights + found.intercept
    assert (found.n_train, found.n_test) == (len(y), len(y_test))
    assert found.accuracy == pytest.approx(np.mean((margin > 0) == y_test))
    assert found.roc_score == pytest.approx(area_under_roc(margin, y_test))


def write_customers(spark, folder, count):
    """A monthly export of made-up customers, half of whom churned."""
    features = ["cast(id * 7919 % 1000 + 300 * (id % 2) AS string) AS aum1806",
                *(f"'{k}' AS {c}" for k, c in enumerate(customer_jobs.MONTHLY_COLUMNS[2:]) if c != "target2")]
    rows = spark.range(count).selectExpr("cast(id AS string) AS uid", *features, "cast(id % 2 AS string) AS target2")
    rows.select(*customer_jobs.MONTHLY_COLUMNS).write.parquet(f"{folder}/cust_monthly.parquet")


def test_monthly_logistic_model_of_many_customers(spark, scratch):
    """The test rows' positives times their negatives pass the range of an int; the rows are made up."""
    write_customers(spark, scratch, 330_000)
    row = customer_jobs.monthly_logistic_intercept(spark, scratch).first()
    assert row.n_train + row.n_test == 330_000 and 0.6 < row.roc_score < 0.9


def test_monthly_logistic_model_leaves_memory_to_the_fit(spark, scratch, monkeypatch):
    """The parsed rows are kept on disk only, as those of millions of customers would fill the memory."""
    write_customers(spark, scratch, 1_000)
    split, fit, rows, levels = customer_jobs._uid_split, customer_jobs.classifiers.fit_logistic_lbfgs, [], []

    def splitting(vectors):
        rows.append(split(vectors))
        return rows[-1]

    def fitting(*args, **options):
        levels.append(rows[-1].storageLevel)
        return fit(*args, **options)

    monkeypatch.setattr(customer_jobs, "_uid_split", splitting)
    monkeypatch.setattr(customer_jobs.classifiers, "fit_logistic_lbfgs", fitting)
    row = customer_jobs.monthly_logistic_intercept(spark, scratch).first()
    assert row.n_train + row.n_test == 1_000
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]


def test_monthly_comparison_scores_held_out_customers(spark, sf001):
    train, y, test, y_test = split_rows(customer_jobs.monthly_labeled_vectors(spark, sf001), "uid")
    found = {r.model: r for r in customer_jobs.monthly_model_comparison(spark, sf001).collect()}
    assert set(found) == {"logistic_sgd", "svm_sgd", "logistic_lbfgs"}
    weights, _ = descend(scaled(train, train), y, 20)
    margin, row = scaled(train, test) @ weights, found["logistic_sgd"]
    assert row.n_test == len(y_test) and row.accuracy == pytest.approx(np.mean((margin > 0) == y_test))
    assert row.roc_score == pytest.approx(100 * area_under_roc(margin, y_test), abs=1e-4)
    assert row.area_under_roc == pytest.approx(100 * area_under_roc(margin > 0, y_test), abs=1e-4)


def test_naive_bayes_report_on_held_out_examples(spark, sf001):
    train, y, test, y_test = split_rows(libsvm_jobs.valid_examples(spark, sf001), "line_id")
    sums = np.stack([train[y == c].sum(axis=0) + 1 for c in (0, 1)])
    prior = np.log([((y == c).sum() + 1) / (len(y) + 2) for c in (0, 1)])
    joint = test @ np.log(sums / sums.sum(axis=1, keepdims=True)).T + prior
    odds = joint[:, 1] - joint[:, 0]
    found = libsvm_jobs.naive_bayes_holdout_job(spark, sf001).first()
    assert found.n_test == len(y_test) and found.accuracy == pytest.approx(np.mean((odds > 0) == y_test))
    assert found.area_under_roc == pytest.approx(100 * area_under_roc(odds > 0, y_test), abs=1e-4)
