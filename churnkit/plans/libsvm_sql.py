"""Reference SQL (DuckDB) for the LibSVM jobs, over a view ``svm_lines``.

Each constant states in plain SQL what the matching job in ``libsvm_jobs`` returns; the tests
run both and compare. The gradient-descent recurrences are written out one CTE per step.
"""

from __future__ import annotations

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Valid LibSVM lines with label and 12 dense features.
VALID_EXAMPLES_CTE = rf"""
lines_t AS (
  SELECT line_id, file, line, trim(line, ' ' || chr(9) || chr(13)) AS s FROM svm_lines
),
lines_k AS (
  SELECT *, string_split_regex(s, '[ ' || chr(9) || ']+') AS toks
  FROM lines_t WHERE s <> '' AND NOT starts_with(s, '#')
),
lines_p AS (
  SELECT *, toks[1] AS lab, toks[2:] AS pairs FROM lines_k
),
lines_q AS (
  SELECT *,
    list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
    list_transform(pairs, lambda x: TRY_CAST(substr(x, strpos(x, ':') + 1) AS DOUBLE)) AS vals
  FROM lines_p
),
valid AS (
  SELECT line_id, TRY_CAST(lab AS DOUBLE) + 0.0 AS label,
    list_transform(range(1, 13), lambda j: coalesce(vals[list_position(idx, j)], 0.0)) AS features
  FROM lines_q
  WHERE regexp_full_match(lab, '{NUMBER}')
    AND TRY_CAST(lab AS DOUBLE) IN (0, 1)
    AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '\d+:{NUMBER}'))), true)
    AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 12)), true)
    AND coalesce(list_bool_and(list_transform(range(2, len(idx) + 1), lambda i: idx[i] > idx[i - 1])), true)
    AND coalesce(list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))), true)
)"""

PARSE_LIBSVM_LINES_SQL = f"WITH {VALID_EXAMPLES_CTE}\nSELECT line_id, label, features FROM valid"

SPLIT_CTE = """
split AS (
  SELECT line_id, label, features,
    ('0x' || substr(md5('11:' || line_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM valid
)"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {SPLIT_CTE}
SELECT line_id, label, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM split"""

LONG_CTE = """
long AS (
  SELECT line_id, label, j AS feature_index, features[j] AS x
  FROM valid, range(1, 13) r(j)
)"""

SVM_COLUMN_STATS_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {LONG_CTE}
SELECT feature_index::INTEGER AS feature_index, count(*)::BIGINT AS n_rows, avg(x) AS mean,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(x) END AS variance,
  count(*) FILTER (WHERE x <> 0)::BIGINT AS num_nonzeros, sqrt(sum(x * x)) AS norm_l2,
  min(x) AS min, max(x) AS max
FROM long GROUP BY feature_index"""

# Mean rank of each value within its feature: the first position of the tie plus half its width.
RANKED_CTE = """
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY feature_index ORDER BY x)
      + (count(*) OVER (PARTITION BY feature_index, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY feature_index ORDER BY label)
      + (count(*) OVER (PARTITION BY feature_index, label) - 1) / 2.0 AS ry
  FROM long
)"""


def _corr(a: str, b: str) -> str:
    # sample Pearson, null when either side is constant
    return (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")


SVM_FEATURE_LABEL_CORRELATION_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {LONG_CTE}, {RANKED_CTE}
SELECT feature_index::INTEGER AS feature_index, {_corr('x', 'label')} AS pearson,
  {_corr('rx', 'ry')} AS spearman
FROM ranked GROUP BY feature_index"""

SCALING_CTE = """
moments AS (
  SELECT list_transform(range(1, 13), lambda j: 0.0) AS z,
    [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
     avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10]),
     avg(features[11]), avg(features[12])] AS m,
    [coalesce(stddev_samp(features[1]), 0), coalesce(stddev_samp(features[2]), 0),
     coalesce(stddev_samp(features[3]), 0), coalesce(stddev_samp(features[4]), 0),
     coalesce(stddev_samp(features[5]), 0), coalesce(stddev_samp(features[6]), 0),
     coalesce(stddev_samp(features[7]), 0), coalesce(stddev_samp(features[8]), 0),
     coalesce(stddev_samp(features[9]), 0), coalesce(stddev_samp(features[10]), 0),
     coalesce(stddev_samp(features[11]), 0), coalesce(stddev_samp(features[12]), 0)] AS sd
  FROM valid
),
scaled AS (
  SELECT line_id, label,
    list_transform(range(1, 13), lambda j: CASE WHEN sd[j] > 0 THEN (features[j] - m[j]) / sd[j]
                                           ELSE 0.0 END) AS features
  FROM valid, moments
)"""

STANDARDIZE_VECTORS_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {SCALING_CTE}
SELECT line_id, label, features FROM scaled"""


def gradient_descent_ctes(data: str, kind: str, steps: int, reg: float, width: int = 12) -> str:
    """One materialized CTE per step of the full-batch recurrence, with early stopping.

    Step t reads step t-1: once a step has stopped, later steps carry its weights unchanged.
    """
    parts = [f"gd0 AS MATERIALIZED (SELECT list_transform(range(1, {width + 1}), lambda j: 0.0) AS w, "
             f"false AS done, 0 AS steps_run, 0.0 AS delta, 0.0 AS wnorm)"]
    for t in range(1, steps + 1):
        e = f"(1.0 / sqrt({t}))"
        if kind == "logistic":
            coef = "(1.0 / (1.0 + exp(-list_dot_product(d.features, p.w))) - d.label)"
        else:
            s = "(2.0 * d.label - 1.0)"
            coef = f"(CASE WHEN {s} * list_dot_product(d.features, p.w) < 1 THEN -{s} ELSE 0.0 END)"
        grads = ", ".join(f"avg({coef} * d.features[{j}])" for j in range(1, width + 1))
        parts.append(f"""gd{t}_g AS MATERIALIZED (
  SELECT [{grads}] AS g FROM {data} d, gd{t - 1} p
)""")
        parts.append(f"""gd{t}_n AS MATERIALIZED (
  SELECT p.w AS w_prev, p.done AS done_prev, p.steps_run AS steps_prev,
    list_transform(range(1, {width + 1}), lambda j: (1.0 - {reg} * {e}) * p.w[j] - {e} * g.g[j]) AS w_new,
    p.delta AS delta_prev, p.wnorm AS wnorm_prev
  FROM gd{t - 1} p, gd{t}_g g
)""")
        parts.append(f"""gd{t} AS MATERIALIZED (
  SELECT
    CASE WHEN done_prev THEN w_prev ELSE w_new END AS w,
    done_prev OR ({t} > 1 AND sqrt(list_sum(list_transform(range(1, {width + 1}),
        lambda j: (w_new[j] - w_prev[j]) ^ 2)))
      < 0.001 * greatest(sqrt(list_sum(list_transform(w_new, lambda v: v * v))), 1.0)) AS done,
    CASE WHEN done_prev THEN steps_prev ELSE {t} END AS steps_run,
    CASE WHEN done_prev THEN delta_prev ELSE sqrt(list_sum(list_transform(range(1, {width + 1}),
        lambda j: (w_new[j] - w_prev[j]) ^ 2))) END AS delta,
    CASE WHEN done_prev THEN wnorm_prev ELSE sqrt(list_sum(list_transform(w_new, lambda v: v * v)))
      END AS wnorm,
    NOT done_prev AS took_step
  FROM gd{t}_n
)""")
    return ",\n".join(parts)


def _weights_sql(ctes: str, steps: int) -> str:
    return f"""WITH {ctes}
SELECT j::INTEGER AS feature_index, w[j] AS weight, steps_run::INTEGER AS steps_run
FROM gd{steps}, range(1, 13) r(j)"""


LOGISTIC_GD_CTES = f"{VALID_EXAMPLES_CTE}, {SCALING_CTE},\n" + gradient_descent_ctes(
    "scaled", "logistic", 20, 0.0)
SVM_GD_CTES = f"{VALID_EXAMPLES_CTE}, {SCALING_CTE},\n" + gradient_descent_ctes(
    "scaled", "hinge", 20, 0.01)

LOGISTIC_GD_SQL = _weights_sql(LOGISTIC_GD_CTES, 20)
SVM_GD_SQL = _weights_sql(SVM_GD_CTES, 20)

LOGISTIC_GD_TRACE_SQL = f"""WITH {LOGISTIC_GD_CTES},
steps AS (
  {" UNION ALL ".join(f"SELECT {t} AS step, w, wnorm, delta, done, took_step FROM gd{t}"
                       for t in range(1, 21))}
)
SELECT s.step::INTEGER AS step, s.wnorm AS weight_norm, s.delta AS delta_norm,
  avg(ln(1 + exp(-abs(list_dot_product(d.features, s.w))))
      + greatest(list_dot_product(d.features, s.w), 0)
      - d.label * list_dot_product(d.features, s.w)) AS log_loss,
  s.done AS stopped
FROM steps s, scaled d WHERE s.took_step
GROUP BY s.step, s.wnorm, s.delta, s.done"""

BATCH_PREDICT_CTE = """
predicted AS (
  SELECT d.line_id, d.label, 1.0 / (1.0 + exp(-list_dot_product(d.features, m.w))) AS probability
  FROM scaled d, gd20 m
),
batch AS (
  SELECT *, CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM predicted
)"""

BATCH_PREDICT_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE}
SELECT line_id, label, probability, prediction FROM batch"""

MODEL_SAVE_RELOAD_SCORE_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE}
SELECT line_id, probability, prediction FROM batch"""

ACCURACY_AND_ERROR_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE}
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS accuracy,
  1.0 - (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS error_rate
FROM batch"""

CONFUSION_MATRIX_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE},
cells AS (SELECT l AS label, p AS prediction FROM (VALUES (0.0), (1.0)) a(l), (VALUES (0.0), (1.0)) b(p)),
counts AS (SELECT label, prediction, count(*) AS n FROM batch GROUP BY 1, 2),
acc AS (SELECT (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS a FROM batch)
SELECT c.label, c.prediction, coalesce(n, 0)::BIGINT AS n_rows, acc.a AS accuracy
FROM cells c LEFT JOIN counts USING (label, prediction), acc"""


def curve_area_sql(source: str, score: str, keys: str = "") -> str:
    """Exact trapezoid ROC and PR areas per key over (label, score) rows of ``source``."""
    key_cols = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""
pts_{score} AS (
  SELECT {key_cols}{score} AS t, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label <> 1) AS neg
  FROM {source} GROUP BY {key_cols}{score}
),
cum_{score} AS (
  SELECT *, sum(pos) OVER ({part} ORDER BY t DESC) AS tp, sum(neg) OVER ({part} ORDER BY t DESC) AS fp,
    sum(pos) OVER ({part}) AS P, sum(neg) OVER ({part}) AS N
  FROM pts_{score}
),
seg_{score} AS (
  SELECT *, tp - pos AS tp0, fp - neg AS fp0 FROM cum_{score}
),
area_{score} AS (
  SELECT {key_cols}
    CASE WHEN max(P) = 0 THEN 0.0 WHEN max(N) = 0 THEN 1.0
         ELSE sum((fp - fp0) * (tp + tp0) / 2.0) / (max(P) * max(N)) END AS roc,
    CASE WHEN max(P) = 0 THEN 0.0 WHEN max(N) = 0 THEN 1.0
         ELSE sum((tp - tp0) * (tp / (tp + fp) + CASE WHEN tp0 + fp0 = 0 THEN tp / (tp + fp)
                  ELSE tp0 / (tp0 + fp0) END) / 2.0) / max(P) END AS pr
  FROM seg_{score} {group}
)"""


AREA_UNDER_ROC_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE},
{curve_area_sql('batch', 'probability')}, {curve_area_sql('batch', 'prediction')}
SELECT a.roc AS roc_score, b.roc AS roc_prediction FROM area_probability a, area_prediction b"""

AREA_UNDER_PR_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE},
{curve_area_sql('batch', 'probability')}, {curve_area_sql('batch', 'prediction')}
SELECT a.pr AS pr_score, b.pr AS pr_prediction FROM area_probability a, area_prediction b"""

ROC_CURVE_POINTS_SQL = f"""WITH {LOGISTIC_GD_CTES}, {BATCH_PREDICT_CTE},
{curve_area_sql('batch', 'probability')}
SELECT t AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr,
  tp / (tp + fp) AS precision
FROM cum_probability"""

SVM_GD_EVALUATION_SQL = f"""WITH {SVM_GD_CTES},
margins AS (
  SELECT d.label, list_dot_product(d.features, m.w) AS margin,
    CASE WHEN list_dot_product(d.features, m.w) > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM scaled d, gd20 m
),
{curve_area_sql('margins', 'margin')}
SELECT (SELECT count(*) FROM margins)::BIGINT AS n_rows,
  (SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FROM margins) AS accuracy,
  roc AS roc_score, pr AS pr_score
FROM area_margin"""

HOLDOUT_CTES = (f"{VALID_EXAMPLES_CTE}, {SPLIT_CTE},\n"
                "train AS (SELECT * FROM split WHERE u < 0.6),\n"
                + gradient_descent_ctes("train", "logistic", 50, 0.0))

HOLDOUT_SCORED_CTE = """
holdout AS (
  SELECT CASE WHEN s.u < 0.6 THEN 'train' ELSE 'test' END AS split, s.label,
    CASE WHEN 1.0 / (1.0 + exp(-list_dot_product(s.features, m.w))) > 0.5 THEN 1.0 ELSE 0.0 END
      AS prediction
  FROM split s, gd50 m
)"""

HOLDOUT_METRICS_BY_SPLIT_SQL = f"""WITH {HOLDOUT_CTES}, {HOLDOUT_SCORED_CTE}
SELECT split, count(*)::BIGINT AS n_rows,
  avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS error_rate,
  1.0 - avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM holdout GROUP BY split"""

LOGISTIC_HOLDOUT_JOB_SQL = f"""WITH {HOLDOUT_CTES}, {HOLDOUT_SCORED_CTE}
SELECT (SELECT count(*) FROM holdout WHERE split = 'train')::BIGINT AS n_train,
  (SELECT count(*) FROM holdout WHERE split = 'test')::BIGINT AS n_test,
  m.steps_run::INTEGER AS steps_run, m.w AS weights,
  (SELECT avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) FROM holdout
   WHERE split = 'test') AS test_error,
  1.0 - (SELECT avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) FROM holdout
   WHERE split = 'test') AS test_accuracy
FROM gd50 m"""

NB_CTE = """
nb_rows AS (SELECT * FROM valid WHERE list_bool_and(list_transform(features, lambda v: v >= 0))),
nb_class AS (
  SELECT c, count(*) FILTER (WHERE label = c) AS n_c,
    list_transform(range(1, 13), lambda j: 0.0) AS z
  FROM nb_rows, (VALUES (0.0), (1.0)) k(c) GROUP BY c
),
nb_sum AS (
  SELECT k.c, j, coalesce(sum(r.features[j]) FILTER (WHERE r.label = k.c), 0.0) AS s
  FROM nb_rows r, (VALUES (0.0), (1.0)) k(c), range(1, 13) q(j) GROUP BY k.c, j
),
nb AS (
  SELECT s.c AS label, s.j AS feature_index,
    ln((n.n_c + 1.0) / ((SELECT count(*) FROM nb_rows) + 2.0)) AS log_prior,
    ln((s.s + 1.0) / (sum(s.s) OVER (PARTITION BY s.c) + 12.0)) AS log_theta
  FROM nb_sum s JOIN nb_class n ON n.c = s.c
)"""

NAIVE_BAYES_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {NB_CTE}
SELECT label, feature_index::INTEGER AS feature_index, log_prior, log_theta FROM nb"""

NAIVE_BAYES_PREDICT_SQL = f"""WITH {VALID_EXAMPLES_CTE}, {NB_CTE},
act AS (
  SELECT v.line_id, v.label, nb.label AS c,
    max(nb.log_prior) + sum(v.features[nb.feature_index] * nb.log_theta) AS a
  FROM valid v, nb GROUP BY v.line_id, v.label, nb.label
),
two AS (
  SELECT line_id, label, max(a) FILTER (WHERE c = 0) AS a0, max(a) FILTER (WHERE c = 1) AS a1
  FROM act GROUP BY line_id, label
)
SELECT line_id, label, 1.0 / (1.0 + exp(a0 - a1)) AS score_1,
  CASE WHEN a1 > a0 THEN 1.0 ELSE 0.0 END AS prediction
FROM two"""
