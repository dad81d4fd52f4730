"""Reference SQL (DuckDB) for the word-count jobs, over a view ``text_lines``."""

from __future__ import annotations

WORDS_CTE = """
words AS (
  SELECT unnest(list_filter(
    string_split_regex(line, '[ ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']+'),
    lambda t: t <> '')) AS word
  FROM text_lines
),
counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)"""

WORD_COUNT_JOB_SQL = f"WITH {WORDS_CTE}\nSELECT word, count FROM counts"

TOP_WORDS_SQL = f"""WITH {WORDS_CTE}
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100"""
