"""Pair statistics and scores on hand-worked document pairs."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from simtrend.functions import measures as M
from simtrend.operators import pairs
from simtrend.operators.terms import book_term_counts
from simtrend.plans import books as B
from simtrend.sources.tables import read_table

# Made-up pairs: (case, text A, text B, statistics, four legacy percentages then four standard ratios)
CASES = [
    ("report", "A B B C C C D G G H H H", "A A A B B B B C C C C C C F F F",
     dict(v_a=6, v_b=4, c=3, e=0, dot=29, q_a=28, q_b=70, h_a=2, h_b=0, hab=0, p=1),
     [0, 34.495677, None, 0, 0.428571, 0.655043, 0.557163, 0.472811]),
    ("mixed", "a b b c c c d e", "a b b c e e f f",
     dict(v_a=5, v_b=5, c=4, e=2, dot=10, q_a=16, q_b=14, h_a=3, h_b=2, hab=1, p=4),
     [20, 33.184690, 40.824829, 10, 0.666667, 0.668153, 0.685253, 0.670476]),
    ("identical", "a b b", "a b b",
     dict(v_a=2, v_b=2, c=2, e=2, dot=5, q_a=5, q_b=5, h_a=1, h_b=1, hab=1, p=2),
     [50, 0, 100, 25, 1, 1, 1, 1]),
    ("disjoint", "a b", "c d",
     dict(v_a=2, v_b=2, c=0, e=0, dot=0, q_a=2, q_b=2, h_a=2, h_b=2, hab=0, p=0),
     [0, 100, 0, None, 0, 0, 0, None]),
    ("zero_p", "a a b", "a a c",
     dict(v_a=2, v_b=2, c=1, e=1, dot=4, q_a=5, q_b=5, h_a=1, h_b=1, hab=0, p=0),
     [25, 20, 0, None, 0.333333, 0.8, 0.2, 0.5]),
    ("repeated", "a b", "a b a b a b",
     dict(v_a=2, v_b=2, c=2, e=0, dot=6, q_a=2, q_b=18, h_a=2, h_b=0, hab=0, p=2),
     [0, 0, None, 0, 1, 1, 1, 1]),
]


@pytest.fixture(scope="module")
def pair_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pairs"))
    books, lines, requests = [], [], []
    import datetime as dt

    t0 = dt.datetime(2020, 1, 1)
    for i, (_, a, b, _, _) in enumerate(CASES):
        for side, text in ((0, a), (1, b)):
            book_id = 10 * i + side
            books.append((book_id, f"f{book_id}.txt", f"T{book_id}", None, "en", t0))
            lines.append((f"f{book_id}.txt", 1, text))
        requests.append((100 + i, 10 * i, 10 * i + 1, t0))
    # A request naming a book the catalog lacks, and one against itself.
    requests.append((200, 0, 999, t0))
    requests.append((201, 10, 10, t0))
    return write_tables(
        spark, folder,
        books=(books, "book_id long, file_name string, title string, author string, language string, added_at timestamp"),
        book_lines=(lines, "file_name string, line_no long, value string"),
        compare_requests=(requests, "request_id long, book_a long, book_b long, requested_at timestamp"),
    )


def _close(got, want):
    if want is None:
        return got is None
    return got is not None and math.isclose(got, want, abs_tol=5e-7)


def test_pair_statistics(spark, pair_folder):
    rows = {r.request_id: r for r in B.pair_statistics(spark, pair_folder).collect()}
    for i, (name, _, _, stats, _) in enumerate(CASES):
        row = rows[100 + i]
        for k, v in stats.items():
            assert row[k] == v, (name, k)
    unknown = rows[200]
    assert (unknown.c, unknown.v_b, unknown.q_b) == (0, 0, 0)


def test_legacy_and_standard_scores(spark, pair_folder):
    rows = {r.request_id: r for r in B.score_pairs(spark, pair_folder).collect()}
    cols = ["legacy_jaccard", "legacy_cosine_distance", "legacy_reciprocal_cosine", "legacy_harmonic_jaccard",
            "jaccard", "cosine", "reciprocal_cosine", "harmonic_jaccard"]
    for i, (name, _, _, _, want) in enumerate(CASES):
        got = [rows[100 + i][c] for c in cols]
        assert all(_close(g, w) for g, w in zip(got, want)), (name, got, want)
    # Repeats of a two-word text: penalized Jaccard is 1/3 at alpha 1.
    assert math.isclose(rows[105].penalized, 1 / 3)
    # A book against itself: 50, 0, 100 and 25 percent.
    self_pair = rows[201]
    assert [self_pair[c] for c in cols[:4]] == [50, 0, 100, 25]


def test_report_has_four_labelled_rows_per_request(spark, pair_folder):
    df = B.book_similarity_report(spark, pair_folder)
    counts = {r.request_id: r["count"] for r in df.groupBy("request_id").count().collect()}
    assert set(counts.values()) == {4}
    assert {r.method for r in df.select("method").distinct().collect()} == {
        "jaccard", "cosine_distance", "reciprocal_cosine", "harmonic_jaccard"
    }


def test_harmonic_factor_identical_books(spark, pair_folder):
    row = [r for r in B.harmonic_factor(spark, pair_folder).collect() if r.request_id == 102][0]
    assert row.legacy_factor == 0.5 and math.isclose(row.standard_factor, 1.0)


def test_scores_are_symmetric(spark, pair_folder):
    asked = read_table(spark, pair_folder, "compare_requests")
    reversed_pairs = asked.select((F.col("request_id") + 1000).alias("request_id"), F.col("book_b").alias("book_a"),
                                  F.col("book_a").alias("book_b"), "requested_at")
    tables = [read_table(spark, pair_folder, t) for t in ("books", "book_lines")]
    rows = pairs.pair_statistics(asked.unionByName(reversed_pairs), book_term_counts(*tables)).select(
        "request_id", *[fn().alias(name) for name, fn in M.STANDARD_METHODS.items()]
    )
    scores = {r.request_id: tuple(r)[1:] for r in rows.collect()}
    assert len(scores) == 2 * asked.count()
    for request in scores:
        if request < 1000:
            assert scores[request] == pytest.approx(scores[request + 1000], nan_ok=True)


def test_pairs_expand_the_smaller_vocabulary(spark):
    huge = [(1, f"w{i}", 1) for i in range(500)]
    small = [(b, f"w{i}", b) for b in range(2, 12) for i in range(3)]
    tf = spark.createDataFrame(huge + small, "book_id long, term string, tf long")
    requests = spark.createDataFrame([(1, b) for b in range(2, 12)], "lo long, hi long")
    assert pairs.smaller_side_terms(requests, tf).count() == len(small)
    shared = {(r.lo, r.hi, r.term, r.tf_lo, r.tf_hi) for r in pairs.pair_shared_terms(requests, tf).collect()}
    assert shared == {(1, b, term, 1, b) for b, term, _ in small}
