"""Reference SQL (DuckDB dialect) for the book jobs, as independent checks.

Each constant states in plain SQL what the job of the same name returns, over
views named after the tables. Tests run both and compare.
"""

# Shared fragments -----------------------------------------------------------

DISTINCT_LINES = "SELECT DISTINCT file_name, line_no, value FROM book_lines"

CATALOG_LINES = f"""
SELECT b.book_id, l.line_no, l.value
FROM books b JOIN ({DISTINCT_LINES}) l ON l.file_name = b.file_name
"""

# Standard tokens: runs of characters that are neither whitespace (space, tab,
# LF, CR, FF, VT) nor one of the 12 punctuation marks.
STANDARD_TOKENS = r"""regexp_extract_all(value, '[^ \t\n\r\f\v,.;:?!\-()"''`]+')"""

# Legacy tokens: punctuation to spaces, one pass of double spaces to single,
# split on single spaces dropping trailing empty strings.
_LEGACY_SPACED = r"""replace(translate(value, ',.;:?!-()"''`', '            '), '  ', ' ')"""
LEGACY_TOKENS = f"""
CASE WHEN length({_LEGACY_SPACED}) > 0 AND length(rtrim({_LEGACY_SPACED}, ' ')) = 0
     THEN []::VARCHAR[]
     ELSE string_split(rtrim({_LEGACY_SPACED}, ' '), ' ') END
"""

REGEX_TERMS = r"""list_transform(regexp_extract_all(value, '[\p{L}\p{Nd}]+'), lambda t: lower(t))"""


def _term_counts(tokens: str) -> str:
    return f"""
SELECT book_id, term, count(*)::BIGINT AS tf
FROM (SELECT book_id, unnest({tokens}) AS term FROM ({CATALOG_LINES}) c) t
GROUP BY book_id, term
"""


STANDARD_TF = _term_counts(STANDARD_TOKENS)
LEGACY_TF = _term_counts(LEGACY_TOKENS)

VOCAB = """
SELECT book_id, count(*)::BIGINT AS v, sum(tf)::BIGINT AS n, sum(tf * tf)::BIGINT AS q,
       count(*) FILTER (WHERE tf = 1)::BIGINT AS h,
       sum(1.0::DOUBLE / tf) AS r, sum(1.0::DOUBLE / (tf * tf)) AS r2
FROM tf GROUP BY book_id
"""


def _pair_stats(tf_sql: str) -> str:
    return f"""
WITH tf AS ({tf_sql}),
vocab AS ({VOCAB}),
shared AS (
  SELECT r.request_id, count(*)::BIGINT AS c,
         count(*) FILTER (WHERE a.tf = b.tf)::BIGINT AS e,
         sum(a.tf * b.tf)::BIGINT AS dot,
         count(*) FILTER (WHERE a.tf = 1 AND b.tf = 1)::BIGINT AS hab,
         sum((a.tf = 1)::INT + (b.tf = 1)::INT)::BIGINT AS p,
         sum(1.0::DOUBLE / (a.tf * b.tf)) AS rdot,
         sum(1.0::DOUBLE / a.tf + 1.0::DOUBLE / b.tf) AS rp
  FROM compare_requests r
  JOIN tf a ON a.book_id = r.book_a
  JOIN tf b ON b.book_id = r.book_b AND b.term = a.term
  GROUP BY r.request_id
)
SELECT r.request_id, r.book_a, r.book_b,
       coalesce(s.c, 0) AS c, coalesce(s.e, 0) AS e, coalesce(s.dot, 0) AS dot,
       coalesce(s.hab, 0) AS hab, coalesce(s.p, 0) AS p,
       coalesce(s.rdot, 0) AS rdot, coalesce(s.rp, 0) AS rp,
       coalesce(va.v, 0) AS v_a, coalesce(vb.v, 0) AS v_b,
       coalesce(va.n, 0) AS n_a, coalesce(vb.n, 0) AS n_b,
       coalesce(va.q, 0) AS q_a, coalesce(vb.q, 0) AS q_b,
       coalesce(va.h, 0) AS h_a, coalesce(vb.h, 0) AS h_b,
       coalesce(va.r, 0) AS r_a, coalesce(vb.r, 0) AS r_b,
       coalesce(va.r2, 0) AS r2_a, coalesce(vb.r2, 0) AS r2_b
FROM compare_requests r
LEFT JOIN shared s ON s.request_id = r.request_id
LEFT JOIN vocab va ON va.book_id = r.book_a
LEFT JOIN vocab vb ON vb.book_id = r.book_b
"""


STANDARD_PAIR_STATS = _pair_stats(STANDARD_TF)
LEGACY_PAIR_STATS = _pair_stats(LEGACY_TF)

# Legacy percentages and standard ratios over pair statistics.
LEGACY_JACCARD = "100.0 * e / NULLIF(v_a + v_b, 0)"
LEGACY_COSINE_DISTANCE = "100.0 * (1 - dot / NULLIF(sqrt(q_a::DOUBLE * q_b), 0))"
LEGACY_RECIPROCAL_COSINE = "100.0 * hab / NULLIF(sqrt(h_a::DOUBLE * h_b), 0)"
LEGACY_SHARED = "c::DOUBLE / NULLIF(p, 0)"
LEGACY_ALL = "(v_a + v_b)::DOUBLE / NULLIF(h_a + h_b, 0)"
LEGACY_FACTOR = f"({LEGACY_SHARED}) / NULLIF({LEGACY_ALL}, 0)"
LEGACY_HARMONIC = f"({LEGACY_JACCARD}) * ({LEGACY_FACTOR})"

JACCARD = "c::DOUBLE / NULLIF(v_a + v_b - c, 0)"
COSINE = "dot / NULLIF(sqrt(q_a::DOUBLE * q_b), 0)"
RECIPROCAL_COSINE = "rdot / NULLIF(sqrt(r2_a * r2_b), 0)"
STANDARD_SHARED = "2.0 * c / NULLIF(rp, 0)"
STANDARD_ALL = "(v_a + v_b)::DOUBLE / NULLIF(r_a + r_b, 0)"
STANDARD_FACTOR = f"({STANDARD_SHARED}) / NULLIF({STANDARD_ALL}, 0)"
HARMONIC_JACCARD = f"({JACCARD}) * ({STANDARD_FACTOR})"
PENALIZED = "c::DOUBLE / NULLIF((v_a + v_b - c) + 1.0 * abs(n_a - n_b), 0)"

# Queries ------------------------------------------------------------------

TERM_COUNTS = STANDARD_TF
LEGACY_TERM_COUNTS = LEGACY_TF
REGEX_TERM_COUNTS = _term_counts(REGEX_TERMS)

VOCABULARY_STATS = f"""
WITH tf AS ({STANDARD_TF}), vocab AS ({VOCAB})
SELECT b.book_id, coalesce(v, 0) AS v, coalesce(n, 0) AS n, coalesce(q, 0) AS q,
       sqrt(coalesce(q, 0)) AS norm, coalesce(h, 0) AS h, coalesce(r, 0) AS r, coalesce(r2, 0) AS r2
FROM (SELECT DISTINCT book_id FROM books) b LEFT JOIN vocab USING (book_id)
"""

TOP_TERMS_PER_BOOK = f"""
SELECT book_id, rank::INT AS rank, term, tf FROM (
  SELECT book_id, term, tf,
         row_number() OVER (PARTITION BY book_id ORDER BY tf DESC, term) AS rank
  FROM ({STANDARD_TF}) t
) WHERE rank <= 20
"""

CORPUS_WORD_COUNT = f"""
SELECT term, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM (SELECT file_name, unnest({STANDARD_TOKENS}) AS term FROM ({DISTINCT_LINES}) l) t
GROUP BY term
"""

LEGACY_TOKENIZE_LINES = f"""
SELECT file_name, line_no, (pos - 1)::INT AS pos, token FROM (
  SELECT file_name, line_no,
         unnest({LEGACY_TOKENS}) AS token,
         unnest(generate_series(1, len({LEGACY_TOKENS}))) AS pos
  FROM ({DISTINCT_LINES}) l
)
"""

BOOK_LINE_PROFILE = f"""
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t]*'))::BIGINT AS blank_lines,
       sum(length(value))::BIGINT AS chars,
       max(length(value))::INT AS max_line_chars,
       sum(len({STANDARD_TOKENS}))::BIGINT AS tokens,
       starts_with(arg_min(value, line_no), chr(65279)) AS has_bom,
       file_name IN (SELECT file_name FROM books) AS in_catalog
FROM ({DISTINCT_LINES}) l GROUP BY file_name
"""

ORPHAN_BOOK_FILES = f"""
SELECT 'no_file' AS kind, file_name, book_id, 0::BIGINT AS lines FROM books
WHERE file_name NOT IN (SELECT file_name FROM book_lines)
UNION ALL
SELECT 'no_catalog' AS kind, file_name, NULL::BIGINT AS book_id, count(*)::BIGINT AS lines
FROM ({DISTINCT_LINES}) l WHERE file_name NOT IN (SELECT file_name FROM books)
GROUP BY file_name
"""

DUPLICATE_BOOK_LINES = """
SELECT file_name, line_no, count(*)::BIGINT AS copies FROM book_lines
GROUP BY file_name, line_no HAVING count(*) > 1
"""

INGEST_BOOK_LINES = CATALOG_LINES

PAIR_STATISTICS = f"""
SELECT request_id, book_a, book_b, c, e, dot, hab, p, rdot, rp,
       v_a, v_b, q_a, q_b, h_a, h_b, r_a, r_b, r2_a, r2_b
FROM ({STANDARD_PAIR_STATS}) s
"""

BOOK_SIMILARITY_REPORT = f"""
SELECT request_id, book_a, book_b, method, percent FROM (
  SELECT request_id, book_a, book_b,
         {LEGACY_JACCARD} AS jaccard,
         {LEGACY_COSINE_DISTANCE} AS cosine_distance,
         {LEGACY_RECIPROCAL_COSINE} AS reciprocal_cosine,
         {LEGACY_HARMONIC} AS harmonic_jaccard
  FROM ({LEGACY_PAIR_STATS}) s
) UNPIVOT INCLUDE NULLS (percent FOR method IN (jaccard, cosine_distance, reciprocal_cosine, harmonic_jaccard))
"""

BOOK_SIMILARITY_STANDARD = f"""
SELECT request_id, book_a, book_b,
       {JACCARD} AS jaccard, {COSINE} AS cosine,
       {RECIPROCAL_COSINE} AS reciprocal_cosine, {HARMONIC_JACCARD} AS harmonic_jaccard
FROM ({STANDARD_PAIR_STATS}) s
"""

HARMONIC_FACTOR = f"""
SELECT l.request_id, l.legacy_shared, l.legacy_all, l.legacy_factor,
       s.standard_shared, s.standard_all, s.standard_factor
FROM (SELECT request_id, {LEGACY_SHARED} AS legacy_shared, {LEGACY_ALL} AS legacy_all,
             {LEGACY_FACTOR} AS legacy_factor FROM ({LEGACY_PAIR_STATS}) x) l
JOIN (SELECT request_id, {STANDARD_SHARED} AS standard_shared, {STANDARD_ALL} AS standard_all,
             {STANDARD_FACTOR} AS standard_factor FROM ({STANDARD_PAIR_STATS}) y) s
  USING (request_id)
"""

JACCARD_PENALIZED = f"""
SELECT request_id, book_a, book_b, {PENALIZED} AS score FROM ({STANDARD_PAIR_STATS}) s
"""

SCORE_PAIRS = f"""
SELECT s.request_id, s.book_a, s.book_b,
       l.legacy_jaccard, l.legacy_cosine_distance, l.legacy_reciprocal_cosine, l.legacy_harmonic_jaccard,
       s.jaccard, s.cosine, s.reciprocal_cosine, s.harmonic_jaccard, s.penalized
FROM (SELECT request_id, book_a, book_b, {JACCARD} AS jaccard, {COSINE} AS cosine,
             {RECIPROCAL_COSINE} AS reciprocal_cosine, {HARMONIC_JACCARD} AS harmonic_jaccard,
             {PENALIZED} AS penalized
      FROM ({STANDARD_PAIR_STATS}) x) s
JOIN (SELECT request_id, {LEGACY_JACCARD} AS legacy_jaccard,
             {LEGACY_COSINE_DISTANCE} AS legacy_cosine_distance,
             {LEGACY_RECIPROCAL_COSINE} AS legacy_reciprocal_cosine,
             {LEGACY_HARMONIC} AS legacy_harmonic_jaccard
      FROM ({LEGACY_PAIR_STATS}) y) l USING (request_id)
"""


def _per_request_terms(tf_sql: str, body: str) -> str:
    return f"WITH tf AS ({tf_sql}) {body}"


SHARED_TERMS = _per_request_terms(STANDARD_TF, """
SELECT r.request_id, r.book_a, r.book_b, a.term, a.tf AS tf_a, b.tf AS tf_b
FROM compare_requests r
JOIN tf a ON a.book_id = r.book_a
JOIN tf b ON b.book_id = r.book_b AND b.term = a.term
""")

ALIGNED_VECTORS = _per_request_terms(STANDARD_TF, """,
a AS (SELECT r.request_id, t.term, t.tf FROM compare_requests r JOIN tf t ON t.book_id = r.book_a),
b AS (SELECT r.request_id, t.term, t.tf FROM compare_requests r JOIN tf t ON t.book_id = r.book_b)
SELECT r.request_id, r.book_a, r.book_b, coalesce(a.term, b.term) AS term,
       coalesce(a.tf, 0) AS tf_a, coalesce(b.tf, 0) AS tf_b
FROM a FULL JOIN b ON a.request_id = b.request_id AND a.term = b.term
JOIN compare_requests r ON r.request_id = coalesce(a.request_id, b.request_id)
""")

TUPLE_INTERSECTION = _per_request_terms(LEGACY_TF, """
SELECT r.request_id, a.term, a.tf
FROM compare_requests r
JOIN tf a ON a.book_id = r.book_a
JOIN tf b ON b.book_id = r.book_b AND b.term = a.term AND b.tf = a.tf
""")

TF_UNION_ALL = _per_request_terms(LEGACY_TF, """
SELECT r.request_id, 'a' AS side, t.term, t.tf FROM compare_requests r JOIN tf t ON t.book_id = r.book_a
UNION ALL
SELECT r.request_id, 'b' AS side, t.term, t.tf FROM compare_requests r JOIN tf t ON t.book_id = r.book_b
""")

VOCABULARY_INTERSECTION = _per_request_terms(STANDARD_TF, """
SELECT r.request_id, a.term
FROM compare_requests r
JOIN tf a ON a.book_id = r.book_a
JOIN tf b ON b.book_id = r.book_b AND b.term = a.term
""")

VOCABULARY_UNION = _per_request_terms(STANDARD_TF, """
SELECT DISTINCT r.request_id, t.term
FROM compare_requests r JOIN tf t ON t.book_id IN (r.book_a, r.book_b)
""")

COMPARE_REQUEST_AUDIT = """
SELECT r.request_id, r.book_a, r.book_b, r.book_a = r.book_b AS self_pair,
       r.book_a NOT IN (SELECT book_id FROM books) AS unknown_a,
       r.book_b NOT IN (SELECT book_id FROM books) AS unknown_b,
       min(r.request_id) OVER (PARTITION BY least(r.book_a, r.book_b), greatest(r.book_a, r.book_b)) AS first_request_id,
       count(*) OVER (PARTITION BY least(r.book_a, r.book_b), greatest(r.book_a, r.book_b))::BIGINT AS pair_requests
FROM compare_requests r
"""

# Equal lines of both books, grouped where both line numbers rise together.
SHARED_PASSAGES = f"""
WITH worded AS (SELECT book_id, line_no, {STANDARD_TOKENS} AS wording FROM ({CATALOG_LINES}) c),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS place FROM worded WHERE len(wording) > 0
),
matched AS (
  SELECT r.request_id, a.line_no AS line_a, b.line_no AS line_b, a.place AS place_a, a.place - b.place AS diagonal
  FROM compare_requests r JOIN placed a ON a.book_id = r.book_a JOIN placed b ON b.book_id = r.book_b AND b.wording = a.wording
),
runs AS (SELECT *, place_a - row_number() OVER (PARTITION BY request_id, diagonal ORDER BY place_a) AS run FROM matched)
SELECT request_id, min(line_a) AS start_a, max(line_a) AS end_a, min(line_b) AS start_b, max(line_b) AS end_b, count(*)::BIGINT AS lines
FROM runs GROUP BY request_id, diagonal, run HAVING count(*) >= 3
"""

QUERIES = {
    "shared_passages": SHARED_PASSAGES,
    "compare_request_audit": COMPARE_REQUEST_AUDIT,
    "term_counts": TERM_COUNTS,
    "legacy_term_counts": LEGACY_TERM_COUNTS,
    "regex_term_counts": REGEX_TERM_COUNTS,
    "vocabulary_stats": VOCABULARY_STATS,
    "top_terms_per_book": TOP_TERMS_PER_BOOK,
    "corpus_word_count": CORPUS_WORD_COUNT,
    "legacy_tokenize_lines": LEGACY_TOKENIZE_LINES,
    "book_line_profile": BOOK_LINE_PROFILE,
    "orphan_book_files": ORPHAN_BOOK_FILES,
    "duplicate_book_lines": DUPLICATE_BOOK_LINES,
    "ingest_book_lines": INGEST_BOOK_LINES,
    "pair_statistics": PAIR_STATISTICS,
    "book_similarity_report": BOOK_SIMILARITY_REPORT,
    "book_similarity_standard": BOOK_SIMILARITY_STANDARD,
    "harmonic_factor": HARMONIC_FACTOR,
    "jaccard_penalized": JACCARD_PENALIZED,
    "score_pairs": SCORE_PAIRS,
    "shared_terms": SHARED_TERMS,
    "aligned_vectors": ALIGNED_VECTORS,
    "tuple_intersection": TUPLE_INTERSECTION,
    "tf_union_all": TF_UNION_ALL,
    "vocabulary_intersection": VOCABULARY_INTERSECTION,
    "vocabulary_union": VOCABULARY_UNION,
}
