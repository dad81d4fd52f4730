"""Reference SQL (DuckDB) for the click-log jobs, over a view ``click_log``."""

from __future__ import annotations

FORMULA_ROWS_CTE = """
kept AS (
  SELECT * FROM click_log
  WHERE country IS NOT NULL AND hour IS NOT NULL AND my_test IS NOT NULL AND clicked IS NOT NULL
),
levels AS (
  SELECT "column", level, n_rows,
    (row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, level) - 1)::INTEGER AS position,
    count(*) OVER (PARTITION BY "column") AS n_levels
  FROM (
    SELECT 'country' AS "column", country AS level, count(*)::BIGINT AS n_rows FROM kept GROUP BY country
    UNION ALL
    SELECT 'my_test', my_test, count(*)::BIGINT FROM kept GROUP BY my_test
  )
)"""

FORMULA_LEVELS_SQL = f"""WITH {FORMULA_ROWS_CTE}
SELECT "column", level, n_rows, position, position = n_levels - 1 AS dropped FROM levels"""

FORMULA_ENCODING_JOB_SQL = f"""WITH {FORMULA_ROWS_CTE},
country_levels AS (
  SELECT list(level ORDER BY position) AS lv FROM levels WHERE "column" = 'country' AND position < n_levels - 1
),
test_levels AS (
  SELECT list(level ORDER BY position) AS lv FROM levels WHERE "column" = 'my_test' AND position < n_levels - 1
)
SELECT k.id,
  list_concat(
    list_transform(c.lv, lambda l: CASE WHEN k.country = l THEN 1.0 ELSE 0.0 END),
    [k.hour::DOUBLE],
    list_transform(t.lv, lambda l: CASE WHEN k.my_test = l THEN 1.0 ELSE 0.0 END)) AS features,
  k.clicked AS label
FROM kept k, country_levels c, test_levels t"""

CLICK_AB_TEST_SQL = r"""WITH kept AS (
  SELECT clicked, my_test, upper(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS code
  FROM click_log WHERE clicked IN (0, 1) AND my_test IN ('a', 'b')
),
places AS (
  SELECT '' AS country, clicked, my_test FROM kept
  UNION ALL SELECT code, clicked, my_test FROM kept WHERE regexp_full_match(code, '[A-Z]{2}')
),
rates AS (
  SELECT country, count(*) FILTER (WHERE my_test = 'a')::BIGINT AS n_a, count(*) FILTER (WHERE my_test = 'b')::BIGINT AS n_b,
    avg(clicked) FILTER (WHERE my_test = 'a') AS rate_a, avg(clicked) FILTER (WHERE my_test = 'b') AS rate_b, avg(clicked) AS r
  FROM places GROUP BY country
),
tested AS (
  SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND r > 0 AND r < 1
                 THEN (rate_a - rate_b) / sqrt(r * (1 - r) * (1.0 / n_a + 1.0 / n_b)) END AS z
  FROM rates
)
SELECT country, n_a, n_b, rate_a, rate_b, z, CASE WHEN z > 1.96 THEN 'a' WHEN z < -1.96 THEN 'b' END AS better FROM tested"""
