"""Reference SQL (DuckDB dialect) for the catalog-wide search jobs, by brute force.

These enumerate pairs directly, with no pruning, so a pruning bug in the
Spark jobs cannot hide on both sides.
"""

from simtrend.plans.books_sql import STANDARD_TF, VOCAB

SIGNATURE_BITS = 60

MATRIX = f"""
WITH tf AS ({STANDARD_TF}), vocab AS ({VOCAB}),
pairs AS (
  SELECT a.book_id AS book_a, b.book_id AS book_b, count(*)::BIGINT AS c, sum(a.tf * b.tf)::BIGINT AS dot
  FROM tf a JOIN tf b ON a.term = b.term AND a.book_id < b.book_id GROUP BY a.book_id, b.book_id
)
SELECT p.book_a, p.book_b, p.c, p.dot, va.v AS v_a, vb.v AS v_b, va.q AS q_a, vb.q AS q_b,
       p.c::DOUBLE / NULLIF(va.v + vb.v - p.c, 0) AS jaccard,
       p.dot / NULLIF(sqrt(va.q::DOUBLE * vb.q), 0) AS cosine
FROM pairs p JOIN vocab va ON va.book_id = p.book_a JOIN vocab vb ON vb.book_id = p.book_b
"""

BOOK_SIMILARITY_MATRIX = f"SELECT book_a, book_b, c AS shared, jaccard, cosine FROM ({MATRIX}) m"

MOST_SIMILAR_BOOKS = f"""
WITH m AS ({MATRIX}),
both_ways AS (
  SELECT book_a AS book_id, book_b AS match_id, cosine FROM m
  UNION ALL SELECT book_b, book_a, cosine FROM m
)
SELECT book_id, rank::INT AS rank, match_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(cosine, 12) DESC, match_id) AS rank
  FROM both_ways
) x WHERE rank <= 5
"""

SIMILARITY_JOIN = f"""
SELECT book_a, book_b, jaccard FROM ({MATRIX}) m
WHERE c::DECIMAL(38, 10) >= 0.8 * (v_a + v_b - c)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE edges AS (
  SELECT book_a AS u, book_b AS v FROM ({SIMILARITY_JOIN}) s
  UNION SELECT book_b, book_a FROM ({SIMILARITY_JOIN}) s
), reach(src, dst) AS (
  SELECT u, v FROM edges
  UNION SELECT r.src, e.v FROM reach r JOIN edges e ON e.u = r.dst
), comp AS (
  SELECT src AS book_id, least(src, min(dst)) AS group_id FROM reach GROUP BY src
)
SELECT book_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM comp
"""

_HASH = "('0x' || substr(md5(term), 1, 15))::BIGINT"
_VOTES = ",\n".join(
    f"sum(CASE WHEN ((h >> {j}) & 1) = 1 THEN tf ELSE -tf END) AS w{j}" for j in range(SIGNATURE_BITS)
)
_BITS = " + ".join(f"(CASE WHEN w{j} > 0 THEN {1 << j} ELSE 0 END)::BIGINT" for j in range(SIGNATURE_BITS))

BOOK_SIMHASH = f"""
SELECT book_id, ({_BITS})::BIGINT AS signature FROM (
  SELECT book_id, {_VOTES}
  FROM (SELECT book_id, tf, {_HASH} AS h FROM ({STANDARD_TF}) t) x
  GROUP BY book_id
) v
"""

SIMHASH_HAMMING = f"""
WITH s AS ({BOOK_SIMHASH})
SELECT r.request_id, r.book_a, r.book_b, bit_count(xor(sa.signature, sb.signature))::INT AS distance
FROM compare_requests r
LEFT JOIN s sa ON sa.book_id = r.book_a
LEFT JOIN s sb ON sb.book_id = r.book_b
"""

SIMHASH_NEAR_PAIRS = f"""
WITH s AS ({BOOK_SIMHASH})
SELECT a.book_id AS book_a, b.book_id AS book_b, bit_count(xor(a.signature, b.signature))::INT AS distance
FROM s a JOIN s b ON a.book_id < b.book_id
WHERE bit_count(xor(a.signature, b.signature)) <= 3
"""

AUTHOR_SIMILARITY_MATRIX = f"""
WITH tf AS (
  SELECT b.author AS book_id, t.term, sum(t.tf)::BIGINT AS tf
  FROM ({STANDARD_TF}) t JOIN books b ON b.book_id = t.book_id
  WHERE b.author IS NOT NULL GROUP BY b.author, t.term
), vocab AS ({VOCAB}),
authors AS (SELECT DISTINCT author FROM books WHERE author IS NOT NULL),
shared AS (
  SELECT a.book_id AS author_a, b.book_id AS author_b, count(*)::BIGINT AS c, sum(a.tf * b.tf)::BIGINT AS dot
  FROM tf a JOIN tf b ON a.term = b.term AND a.book_id < b.book_id GROUP BY a.book_id, b.book_id
)
SELECT x.author AS author_a, y.author AS author_b,
       coalesce(s.c, 0)::DOUBLE / NULLIF(coalesce(va.v, 0) + coalesce(vb.v, 0) - coalesce(s.c, 0), 0) AS jaccard,
       coalesce(s.dot, 0) / NULLIF(sqrt(coalesce(va.q, 0)::DOUBLE * coalesce(vb.q, 0)), 0) AS cosine
FROM authors x JOIN authors y ON x.author < y.author
LEFT JOIN shared s ON s.author_a = x.author AND s.author_b = y.author
LEFT JOIN vocab va ON va.book_id = x.author
LEFT JOIN vocab vb ON vb.book_id = y.author
"""

QUERIES = {
    "book_similarity_matrix": BOOK_SIMILARITY_MATRIX,
    "most_similar_books": MOST_SIMILAR_BOOKS,
    "similarity_join": SIMILARITY_JOIN,
    "near_duplicate_groups": NEAR_DUPLICATE_GROUPS,
    "book_simhash": BOOK_SIMHASH,
    "simhash_hamming": SIMHASH_HAMMING,
    "simhash_near_pairs": SIMHASH_NEAR_PAIRS,
    "author_similarity_matrix": AUTHOR_SIMILARITY_MATRIX,
}
