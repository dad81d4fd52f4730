"""Jobs whose running totals span several range buckets give the answers of plain SQL."""

import pytest

from churnkit.plans import customer_jobs, customer_sql, libsvm_jobs, libsvm_sql, series_jobs, series_sql
from tests.helpers import assert_same_rows

CASES = [
    (libsvm_jobs.area_under_roc, libsvm_sql.AREA_UNDER_ROC_SQL, None),
    (libsvm_jobs.area_under_pr, libsvm_sql.AREA_UNDER_PR_SQL, None),
    (libsvm_jobs.roc_curve_points, libsvm_sql.ROC_CURVE_POINTS_SQL, ["threshold"]),
    (libsvm_jobs.svm_feature_label_correlation, libsvm_sql.SVM_FEATURE_LABEL_CORRELATION_SQL,
     ["feature_index"]),
    (series_jobs.series_tokens, series_sql.SERIES_TOKENS_SQL, ["pair_name", "side", "pos"]),
    (series_jobs.series_correlation_job, series_sql.SERIES_CORRELATION_JOB_SQL, ["pair_name"]),
    (customer_jobs.spearman_correlation_matrix, customer_sql.SPEARMAN_CORRELATION_MATRIX_SQL,
     ["feature_a", "feature_b"]),
]


@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_bucketed_running_totals_match_sql(spark, sf001, job, query, key):
    df = job(spark, sf001)
    assert assert_same_rows(df, sf001, query, key) > 0
