"""Reference SQL (DuckDB) for the series jobs, over a view ``series_lines``."""

from __future__ import annotations

from churnkit.plans.libsvm_sql import NUMBER

TOKENS_CTE = rf"""
line_toks AS (
  SELECT pair_name, side, line_no, line_id,
    list_filter(string_split_regex(line, '[ ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']+'),
                lambda t: t <> '') AS toks
  FROM series_lines
),
line_off AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY pair_name, side ORDER BY line_no, line_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM line_toks
),
tokens AS (
  SELECT pair_name, side, (off + i - 1)::BIGINT AS pos, toks[i] AS token,
    CASE WHEN regexp_full_match(toks[i], '{NUMBER}') AND isfinite(TRY_CAST(toks[i] AS DOUBLE))
         THEN TRY_CAST(toks[i] AS DOUBLE) END AS value
  FROM line_off, range(1, len(toks) + 1) r(i)
),
status AS (
  SELECT p.pair_name,
    count(*) FILTER (WHERE side = 'x') AS n_x, count(*) FILTER (WHERE side = 'y') AS n_y,
    count(*) FILTER (WHERE side IS NOT NULL AND value IS NULL) AS n_bad
  FROM (SELECT DISTINCT pair_name FROM series_lines) p LEFT JOIN tokens t USING (pair_name)
  GROUP BY p.pair_name
),
ok AS (SELECT pair_name FROM status WHERE n_bad = 0 AND n_x = n_y),
aligned AS (
  SELECT x.pair_name, x.pos, x.value AS x, y.value AS y
  FROM tokens x JOIN tokens y ON x.pair_name = y.pair_name AND x.pos = y.pos
  WHERE x.side = 'x' AND y.side = 'y' AND x.pair_name IN (SELECT pair_name FROM ok)
)"""

SERIES_TOKENS_SQL = f"WITH {TOKENS_CTE}\nSELECT pair_name, side, pos, token, value FROM tokens"

ALIGN_SERIES_SQL = f"WITH {TOKENS_CTE}\nSELECT pair_name, pos, x, y FROM aligned"

SERIES_CORRELATION_JOB_SQL = f"""WITH {TOKENS_CTE},
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY pair_name ORDER BY x) + (count(*) OVER (PARTITION BY pair_name, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY pair_name ORDER BY y) + (count(*) OVER (PARTITION BY pair_name, y) - 1) / 2.0 AS ry
  FROM aligned
),
corr AS (
  SELECT pair_name,
    CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
         THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson,
    CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
         THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
  FROM ranked GROUP BY pair_name
)
SELECT s.pair_name, s.n_x::BIGINT AS n_x, s.n_y::BIGINT AS n_y,
  CASE WHEN s.n_bad > 0 THEN 'bad_token' WHEN s.n_x <> s.n_y THEN 'unequal_length' ELSE 'ok' END AS status,
  c.pearson, c.spearman
FROM status s LEFT JOIN corr c USING (pair_name)"""

SERIES_FILES_CORRELATION_SQL = f"""
WITH aligned AS ({ALIGN_SERIES_SQL}),
ranked AS (
  SELECT x, y,
    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rank_x,
    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rank_y
  FROM aligned
)
SELECT count(*) AS n_values, corr(x, y) AS pearson, corr(rank_x, rank_y) AS spearman FROM ranked
"""
