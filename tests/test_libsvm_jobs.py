"""LibSVM jobs against their reference SQL at sf0.01."""

import pytest

from churnkit.plans import libsvm_jobs as jobs
from churnkit.plans import libsvm_sql as sql
from tests.helpers import assert_same_rows

CASES = [
    ("parse_libsvm_lines", sql.PARSE_LIBSVM_LINES_SQL, ["line_id"]),
    ("train_test_split", sql.TRAIN_TEST_SPLIT_SQL, ["line_id"]),
    ("svm_column_stats", sql.SVM_COLUMN_STATS_SQL, ["feature_index"]),
    ("svm_feature_label_correlation", sql.SVM_FEATURE_LABEL_CORRELATION_SQL, ["feature_index"]),
    ("standardize_vectors", sql.STANDARDIZE_VECTORS_SQL, ["line_id"]),
    ("logistic_gd", sql.LOGISTIC_GD_SQL, ["feature_index"]),
    ("svm_gd", sql.SVM_GD_SQL, ["feature_index"]),
    ("logistic_gd_trace", sql.LOGISTIC_GD_TRACE_SQL, ["step"]),
    ("batch_predict", sql.BATCH_PREDICT_SQL, ["line_id"]),
    ("accuracy_and_error", sql.ACCURACY_AND_ERROR_SQL, None),
    ("confusion_matrix", sql.CONFUSION_MATRIX_SQL, ["label", "prediction"]),
    ("area_under_roc", sql.AREA_UNDER_ROC_SQL, None),
    ("area_under_pr", sql.AREA_UNDER_PR_SQL, None),
    ("roc_curve_points", sql.ROC_CURVE_POINTS_SQL, ["threshold"]),
    ("svm_gd_evaluation", sql.SVM_GD_EVALUATION_SQL, None),
    ("holdout_metrics_by_split", sql.HOLDOUT_METRICS_BY_SPLIT_SQL, ["split"]),
    ("logistic_holdout_job", sql.LOGISTIC_HOLDOUT_JOB_SQL, None),
    ("model_save_reload_score", sql.MODEL_SAVE_RELOAD_SCORE_SQL, ["line_id"]),
    ("naive_bayes", sql.NAIVE_BAYES_SQL, ["label", "feature_index"]),
    ("naive_bayes_predict", sql.NAIVE_BAYES_PREDICT_SQL, ["line_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, key):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, sf001, query, key) > 0
