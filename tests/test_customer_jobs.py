"""Customer-export jobs against their reference SQL at sf0.01."""

import pytest

from churnkit.operators import prepare
from churnkit.plans import customer_jobs as jobs
from churnkit.plans import customer_sql as sql
from tests.helpers import assert_same_rows

CASES = [
    ("churn_labeled_vectors", sql.CHURN_LABELED_VECTORS_SQL, None),
    ("monthly_labeled_vectors", sql.MONTHLY_LABELED_VECTORS_SQL, None),
    ("csv_intake_job", sql.MONTHLY_LABELED_VECTORS_SQL, None),
    ("libsvm_export_roundtrip", sql.LIBSVM_EXPORT_ROUNDTRIP_SQL, None),
    ("churn_row_validation", sql.CHURN_ROW_VALIDATION_SQL, None),
    ("target_value_profile", sql.TARGET_VALUE_PROFILE_SQL, ["source", "column", "value"]),
    ("column_parse_profile", sql.COLUMN_PARSE_PROFILE_SQL, ["source", "column"]),
    ("customer_duplicate_report", sql.CUSTOMER_DUPLICATE_REPORT_SQL, ["source", "uid"]),
    ("churn_profile_export_job", sql.CHURN_PROFILE_EXPORT_JOB_SQL, ["feature"]),
    ("churn_monthly_export_job", sql.CHURN_MONTHLY_EXPORT_JOB_SQL, ["feature"]),
    ("feature_target_correlations", sql.FEATURE_TARGET_CORRELATIONS_SQL, ["feature"]),
    ("pearson_correlation_matrix", sql.PEARSON_CORRELATION_MATRIX_SQL, ["feature_a", "feature_b"]),
    ("spearman_correlation_matrix", sql.SPEARMAN_CORRELATION_MATRIX_SQL,
     ["feature_a", "feature_b"]),
    ("label_balance", sql.LABEL_BALANCE_SQL, ["source", "label"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, key):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, sf001, query, key) > 0


def test_ranks_of_monthly_values_are_not_broadcast(spark, sf001):
    """The matrix of rank correlations must not send the ranks of all values through the driver."""
    ranked = jobs.ranked_monthly_vectors(spark, sf001)
    assert len(ranked.collect()) == jobs.monthly_labeled_vectors(spark, sf001).count()
    assert "SortMergeJoin" in ranked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_monthly_values_are_ranked_once(spark, sf001, monkeypatch):
    """The matrix reads its rows twice, and must find them ranked both times."""
    matrix, kept = jobs.stats.correlation_matrix, []

    def reading(ranked, *args):
        kept.append(ranked.storageLevel.useDisk)
        return matrix(ranked, *args)

    monkeypatch.setattr(jobs.stats, "correlation_matrix", reading)
    assert jobs.spearman_correlation_matrix(spark, sf001).count() == 22 * 22
    assert kept == [True]


def test_duplicate_report_tells_similar_rows_apart(spark):
    """All rows are made up for the test; each key has two rows, or one."""
    rows = [
        ("nulls move", None, "a"), ("nulls move", "a", None), ("texts move", "ab", "c"), ("texts move", "a", "bc"),
        ("null or empty", None, "a"), ("null or empty", "", "a"), ("null or dash", None, "a"), ("null or dash", "-", "a"),
        ("lengths", "1:a", ""), ("lengths", "1", ":a"), ("accents", "\u00e9", "x"), ("accents", "e\u0301", "x"),
        ("equal", None, " "), ("equal", None, " "), ("once", "a", "b"), (None, "a", "b"), (None, "a", "b"),
    ]
    found = prepare.duplicate_report(spark.createDataFrame(rows, "uid string, a string, b string"), "made_up").collect()
    assert {(r.source, r.n_rows) for r in found} == {("made_up", 2)}
    differ = {"nulls move", "texts move", "null or empty", "null or dash", "lengths", "accents"}
    assert {r.uid: (r.n_distinct, r.conflicting) for r in found} == {
        **{uid: (2, True) for uid in differ}, "equal": (1, False), None: (1, False)}


def test_duplicate_report_does_not_move_whole_rows(spark, sf001):
    plan = jobs.customer_duplicate_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert moved and not any("channel" in line for line in moved)
