"""Reference SQL (DuckDB) for the scoring-request jobs, over ``score_requests`` and, for the
model, ``svm_lines``. Timestamps are compared in UTC."""

from __future__ import annotations

from churnkit.plans.libsvm_sql import HOLDOUT_CTES, LONG_CTE, VALID_EXAMPLES_CTE

ARRIVALS_CTE = """
arrivals AS (
  SELECT request_id, arg_min(uid, received_at) AS uid, arg_min(sent_at, received_at) AS sent_at,
    arg_min(features, received_at) AS features, min(received_at) AS first_received,
    count(*) AS n_rows
  FROM score_requests GROUP BY request_id
),
checked AS (
  SELECT *, CASE WHEN features IS NULL THEN 'no_features'
                 WHEN len(features) <> 12 THEN 'bad_width'
                 WHEN NOT list_bool_and(list_transform(features, lambda v: v IS NOT NULL)) THEN 'missing_value'
                 ELSE 'ok' END AS status
  FROM arrivals
)"""

REQUEST_QUARANTINE_SQL = f"""WITH {ARRIVALS_CTE}
SELECT request_id, uid, status, CASE WHEN features IS NULL THEN NULL ELSE len(features) END::INTEGER AS n_values
FROM checked WHERE status <> 'ok'"""

SCORED_CTE = f"""{HOLDOUT_CTES}, {ARRIVALS_CTE},
scored AS (
  SELECT c.request_id, c.uid, c.sent_at, c.status,
    CASE WHEN c.status = 'ok' THEN 1.0 / (1.0 + exp(-list_sum(list_transform(range(1, 13),
        lambda j: c.features[j] * m.w[j])))) END AS probability
  FROM checked c, gd50 m
),
outcomes AS (
  SELECT *, CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
  FROM scored
)"""

SCORE_NEW_RECORDS_SQL = f"""WITH {SCORED_CTE}
SELECT request_id, uid, sent_at, status, probability, prediction,
  CASE WHEN prediction = 1.0 THEN 'churn' WHEN prediction = 0.0 THEN 'stay' END AS outcome
FROM outcomes"""

REQUEST_OUTCOMES_BY_UID_SQL = f"""WITH {SCORED_CTE}
SELECT uid, count(*)::BIGINT AS n_requests, count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok,
  count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS n_churn,
  (count(*) FILTER (WHERE prediction = 1.0))::DOUBLE / nullif(count(*) FILTER (WHERE status = 'ok'), 0) AS churn_share,
  min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM outcomes GROUP BY uid"""

LATEST_SCORE_PER_CUSTOMER_SQL = f"""WITH {SCORED_CTE}
SELECT uid, arg_max(request_id, (sent_at, request_id)) AS request_id, max(sent_at) AS sent_at,
  arg_max(probability, (sent_at, request_id)) AS probability,
  arg_max(prediction, (sent_at, request_id)) AS prediction
FROM outcomes WHERE status = 'ok' GROUP BY uid"""

STREAM_HOURLY_REQUEST_COUNTS_SQL = f"""WITH {ARRIVALS_CTE}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, sum(n_rows)::BIGINT AS n_rows,
  count(*)::BIGINT AS n_requests,
  count(*) FILTER (WHERE epoch_us(first_received) - epoch_us(sent_at) > 3600000000)::BIGINT AS n_late,
  count(*) FILTER (WHERE n_rows > 1)::BIGINT AS n_retried
FROM arrivals GROUP BY 1"""

FEATURE_DRIFT_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {LONG_CTE}, {ARRIVALS_CTE},
usable AS (
  SELECT date_trunc('month', sent_at)::DATE AS month, features FROM checked
  WHERE status = 'ok' AND list_bool_and(list_transform(features, lambda v: isfinite(v)))
),
merged AS (
  SELECT m.month, l.feature_index, l.x AS v, 1 AS old, 0 AS new FROM long l, (SELECT DISTINCT month FROM usable) m
  UNION ALL
  SELECT month, j, features[j], 0, 1 FROM usable, range(1, 13) r(j)
),
per_value AS (
  SELECT month, feature_index, v, sum(old) AS old, sum(new) AS new FROM merged GROUP BY ALL
),
shares AS (
  SELECT *, sum(old) OVER up_to / sum(old) OVER every AS old_share, sum(new) OVER up_to / sum(new) OVER every AS new_share
  FROM per_value
  WINDOW up_to AS (PARTITION BY month, feature_index ORDER BY v), every AS (PARTITION BY month, feature_index)
)
SELECT month, feature_index::INTEGER AS feature_index, sum(new)::BIGINT AS n_requests,
  sum(old * v) / sum(old) AS baseline_mean, sum(new * v) / sum(new) AS month_mean,
  max(abs(old_share - new_share)) AS ks
FROM shares GROUP BY month, feature_index"""

SCORE_BACKTEST_SQL = f"""WITH {SCORED_CTE},
last_of_month AS (
  SELECT date_trunc('month', sent_at)::DATE AS month, uid, arg_max(prediction, (sent_at, request_id)) AS p
  FROM outcomes WHERE status = 'ok' GROUP BY 1, 2
),
labels AS (
  SELECT uid, min(target) AS low, max(target) AS high FROM cust_churn WHERE target IN ('0', '1') GROUP BY uid
),
judged AS (
  SELECT month, low IS NULL AS unmatched, low <> high AS conflicting, CASE WHEN low = high THEN p END AS p, low AS label
  FROM last_of_month LEFT JOIN labels USING (uid)
),
counts AS (
  SELECT month, count(*)::BIGINT AS n_customers, count(*) FILTER (WHERE unmatched)::BIGINT AS n_unmatched,
    count(*) FILTER (WHERE conflicting)::BIGINT AS n_conflicting,
    count(*) FILTER (WHERE p = 1 AND label = '1')::BIGINT AS tp, count(*) FILTER (WHERE p = 1 AND label = '0')::BIGINT AS fp,
    count(*) FILTER (WHERE p = 0 AND label = '1')::BIGINT AS fn, count(*) FILTER (WHERE p = 0 AND label = '0')::BIGINT AS tn
  FROM judged GROUP BY month
)
SELECT *, (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy FROM counts"""
