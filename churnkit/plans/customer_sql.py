"""Reference SQL (DuckDB) for the customer-export jobs, over views ``cust_churn`` and
``cust_monthly``. Column lists come from ``customer_jobs`` so both sides agree on layout."""

from __future__ import annotations

from churnkit.plans.customer_jobs import (
    CHURN_FEATURES,
    CHURN_LABEL,
    MONTHLY_FEATURES,
    MONTHLY_LABEL,
)
from churnkit.plans.libsvm_sql import NUMBER, VALID_EXAMPLES_CTE

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _trim(c: str) -> str:
    return f"trim({c}, {WS})"


def _parsed(c: str) -> str:
    """The value as a double when its trimmed text is a finite decimal number, else NULL."""
    t = _trim(c)
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE))"
            f" THEN TRY_CAST({t} AS DOUBLE) END)")


def _status(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR {_trim(c)} = '' THEN 'missing' "
            f"WHEN {_parsed(c)} IS NULL THEN 'malformed' ELSE 'parsed' END)")


def _vectors(table: str, label: str, features) -> str:
    arr = ", ".join(_parsed(c) for c in features)
    ok = " AND ".join(f"{_parsed(c)} IS NOT NULL" for c in features)
    return (f"SELECT uid, {label}::DOUBLE AS label, [{arr}] AS features FROM {table} "
            f"WHERE {label} IN ('0', '1') AND {ok}")


CHURN_LABELED_VECTORS_SQL = _vectors("cust_churn", CHURN_LABEL, CHURN_FEATURES)
MONTHLY_LABELED_VECTORS_SQL = _vectors("cust_monthly", MONTHLY_LABEL, MONTHLY_FEATURES)
LIBSVM_EXPORT_ROUNDTRIP_SQL = f"SELECT label, features FROM ({MONTHLY_LABELED_VECTORS_SQL})"


def _failures(table: str, label: str, features) -> str:
    reason = "CASE " + " ".join(
        f"WHEN {_status(c)} <> 'parsed' THEN {_status(c)} || '_feature'" for c in features
    ) + " END"
    column = "CASE " + " ".join(f"WHEN {_status(c)} <> 'parsed' THEN '{c}'" for c in features) + " END"
    value = "CASE " + " ".join(f"WHEN {_status(c)} <> 'parsed' THEN {c}" for c in features) + " END"
    bad = f"({label} IS NULL OR {label} NOT IN ('0', '1'))"
    return f"""SELECT * FROM (
  SELECT '{table}' AS source, uid,
    CASE WHEN {bad} THEN 'bad_target' ELSE {reason} END AS reason,
    CASE WHEN {bad} THEN NULL ELSE {column} END AS "column",
    CASE WHEN {bad} THEN {label} ELSE {value} END AS value
  FROM {table}) WHERE reason IS NOT NULL"""


CHURN_ROW_VALIDATION_SQL = (_failures("cust_churn", CHURN_LABEL, CHURN_FEATURES) + "\nUNION ALL\n"
                            + _failures("cust_monthly", MONTHLY_LABEL, MONTHLY_FEATURES))


def _target_profile(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS source, '{column}' AS "column", {column} AS value,
  count(*)::BIGINT AS n_rows, coalesce({column} IN ('0', '1'), false) AS kept,
  count(*) / (SELECT count(*) FROM {table}) AS share
FROM {table} GROUP BY {column}"""


TARGET_VALUE_PROFILE_SQL = "\nUNION ALL\n".join([
    _target_profile("cust_churn", "target"),
    _target_profile("cust_monthly", "target1"),
    _target_profile("cust_monthly", "target2"),
])


def _parse_profile(table: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{table}' AS source, '{c}' AS "column", count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {_status(c)} = 'missing')::BIGINT AS n_missing,
  count(*) FILTER (WHERE {_status(c)} = 'malformed')::BIGINT AS n_malformed,
  count(*) FILTER (WHERE {_status(c)} = 'parsed')::BIGINT AS n_parsed,
  count(DISTINCT {_parsed(c)})::BIGINT AS n_distinct,
  min({_parsed(c)}) AS min, max({_parsed(c)}) AS max
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PARSE_PROFILE_SQL = (
    _parse_profile("cust_churn", [*CHURN_FEATURES, CHURN_LABEL]) + "\nUNION ALL\n"
    + _parse_profile("cust_monthly", [c for c in (
        "aum1806", "avg1", "re", "target1", "sig", "alert_flag", "target2", "achive_rate",
        "redate", "trx_percent", "zzbl", "zzh", "channel", "licai", "foundation", "baoxian",
        "gold", "cunkuan", "cash", "credit", "credit_pay", "qianli", "sex", "daifa")])
)


def _duplicates(table: str) -> str:
    return f"""SELECT '{table}' AS source, uid, sum(copies)::BIGINT AS n_rows,
  count(*)::BIGINT AS n_distinct, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY uid HAVING sum(copies) > 1"""


CUSTOMER_DUPLICATE_REPORT_SQL = (_duplicates("cust_churn") + "\nUNION ALL\n"
                                 + _duplicates("cust_monthly"))


def _corr(a: str, b: str) -> str:
    return (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")


def _long(vectors_sql: str, names) -> str:
    name_list = "[" + ", ".join(f"'{n}'" for n in names) + "]"
    return f"""vec AS ({vectors_sql}),
vec_id AS (SELECT row_number() OVER () AS rid, * FROM vec),
long AS (
  SELECT rid, label, j AS position, {name_list}[j] AS feature, features[j] AS x
  FROM vec_id, range(1, {len(names) + 1}) r(j)
),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY position ORDER BY x)
      + (count(*) OVER (PARTITION BY position, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY position ORDER BY label)
      + (count(*) OVER (PARTITION BY position, label) - 1) / 2.0 AS ry
  FROM long
)"""


def _profile(vectors_sql: str, names, corr: str) -> str:
    measure = _corr("x", "label") if corr == "pearson" else _corr("rx", "ry")
    return f"""WITH {_long(vectors_sql, names)}
SELECT feature, position::INTEGER AS position, count(*)::BIGINT AS n_rows, avg(x) AS mean,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(x) END AS variance,
  count(*) FILTER (WHERE x <> 0)::BIGINT AS num_nonzeros, sqrt(sum(x * x)) AS norm_l2,
  max(x) AS max, {measure} AS {corr}
FROM ranked GROUP BY feature, position"""


CHURN_PROFILE_EXPORT_JOB_SQL = _profile(CHURN_LABELED_VECTORS_SQL, CHURN_FEATURES, "pearson")
CHURN_MONTHLY_EXPORT_JOB_SQL = _profile(MONTHLY_LABELED_VECTORS_SQL, MONTHLY_FEATURES, "spearman")

FEATURE_TARGET_CORRELATIONS_SQL = f"""WITH {_long(MONTHLY_LABELED_VECTORS_SQL, MONTHLY_FEATURES)},
per AS (
  SELECT feature, position, {_corr('x', 'label')} AS pearson, {_corr('rx', 'ry')} AS spearman
  FROM ranked GROUP BY feature, position
)
SELECT feature, pearson, spearman,
  row_number() OVER (ORDER BY pearson IS NULL, abs(pearson) DESC, position)::INTEGER AS strength_rank
FROM per"""


def _matrix(value: str) -> str:
    a, b = ("x", "x") if value == "pearson" else ("rx", "rx")
    return f"""WITH {_long(MONTHLY_LABELED_VECTORS_SQL, MONTHLY_FEATURES)}
SELECT p.feature AS feature_a, q.feature AS feature_b,
  CASE WHEN p.position = q.position AND stddev_samp(p.{a}) > 0 THEN 1.0
       ELSE {_corr('p.' + a, 'q.' + b)} END AS {value}
FROM ranked p JOIN ranked q ON p.rid = q.rid
GROUP BY p.feature, q.feature, p.position, q.position"""


PEARSON_CORRELATION_MATRIX_SQL = _matrix("pearson")
SPEARMAN_CORRELATION_MATRIX_SQL = _matrix("spearman")

LABEL_BALANCE_SQL = f"""WITH {VALID_EXAMPLES_CTE},
labels AS (
  SELECT 'svm_lines' AS source, label FROM valid
  UNION ALL SELECT 'cust_churn', label FROM ({CHURN_LABELED_VECTORS_SQL})
  UNION ALL SELECT 'cust_monthly', label FROM ({MONTHLY_LABELED_VECTORS_SQL})
  UNION ALL SELECT 'click_log', clicked FROM click_log WHERE clicked IS NOT NULL
)
SELECT source, label, count(*)::BIGINT AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM labels GROUP BY source, label"""
