"""Reference SQL (DuckDB dialect) for the jobs on volumes, as independent checks."""

from simtrend.plans.books_sql import STANDARD_TOKENS

BOOK_LANGUAGE_MISMATCH = f"""
WITH t AS (SELECT volume_id, lower(unnest({STANDARD_TOKENS})) AS term
           FROM (SELECT DISTINCT volume_id, line_no, value FROM volume_lines) l
), n AS (SELECT volume_id, count(*) AS tokens FROM t GROUP BY volume_id
), w AS (SELECT DISTINCT language, lower(word) AS term FROM (SELECT language, unnest(common_words) AS word FROM languages) u
), h AS (SELECT volume_id, w.language AS spoken, count(*) AS hits FROM t JOIN w USING (term) GROUP BY ALL
), v AS (
  SELECT v.volume_id, v.language, coalesce(n.tokens, 0) AS tokens,
         CASE WHEN v.language IN (SELECT language FROM languages) AND n.tokens > 0 THEN
           coalesce((SELECT max(hits) FROM h WHERE h.volume_id = v.volume_id AND spoken = v.language), 0) / n.tokens::DOUBLE
         END AS label_share,
         (SELECT max(hits) FROM h WHERE h.volume_id = v.volume_id) AS most
  FROM volumes v LEFT JOIN n USING (volume_id)
), b AS (
  SELECT v.*, CASE
      WHEN EXISTS (SELECT 1 FROM h WHERE h.volume_id = v.volume_id AND hits = v.most AND spoken = v.language) THEN v.language
      ELSE (SELECT min(spoken) FROM h WHERE h.volume_id = v.volume_id AND hits = v.most) END AS best_language
  FROM v
)
SELECT volume_id, language, tokens::BIGINT AS tokens, label_share, best_language, most / tokens::DOUBLE AS best_share,
       CASE WHEN label_share IS NOT NULL THEN best_language <> language END AS mismatch
FROM b
"""

QUERIES = {"book_language_mismatch": BOOK_LANGUAGE_MISMATCH}
