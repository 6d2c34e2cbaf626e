"""Terms shared by many pairs of documents, matched by slices of the vocabulary."""

import itertools
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simtrend.operators import matching, search
from simtrend.operators import pairs as request_pairs
from simtrend.operators.counting import count_words
from simtrend.operators.terms import distinct_lines
from simtrend.plans import books
from simtrend.plans import search as search_plans

PAIR_JOBS = [
    "score_pairs",
    "harmonic_factor",
    "vocabulary_union",
    "aligned_vectors",
    "vocabulary_intersection",
    "tuple_intersection",
    "pair_statistics",
    "shared_terms",
    "book_similarity_report",
]
MATRIX_JOBS = [
    "book_similarity_matrix",
    "most_similar_books",
    "author_similarity_matrix",
]


def joins_on_terms(df) -> list[str]:
    plan = df._jdf.queryExecution().toString()
    return [line for line in plan.splitlines() if "Join" in line and "term#" in line]


@pytest.mark.parametrize("name", PAIR_JOBS)
def test_terms_of_all_pairs_are_not_shuffled(spark, data_root, name):
    assert not joins_on_terms(getattr(books, name)(spark, os.path.join(data_root, "odd")))


@pytest.mark.parametrize("name", MATRIX_JOBS)
def test_similarity_matrices_do_not_join_on_terms(spark, data_root, name):
    assert not joins_on_terms(getattr(search_plans, name)(spark, os.path.join(data_root, "odd")))


def made_up_counts(spark):
    # Made-up counts: terms of all documents, of some and of one.
    counts = {(d, f"w{t}"): 1 + (d * t) % 5 for d in range(30) for t in range(40) if d % (t + 1) == 0 or (d + t) % 7 == 0}
    return counts, spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "id long, term string, tf long")


def test_products_over_blocks_and_slices_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(matching, "COUNTS_PER_SLICE", 20)
    counts, tf = made_up_counts(spark)
    want = {}
    for a, b in itertools.combinations(range(30), 2):
        both = [counts[a, t] * counts[b, t] for x, t in counts if x == a and (b, t) in counts]
        if both:
            want[a, b] = len(both), sum(both)
    products = matching.all_pair_products(tf)
    assert {(r.id_a, r.id_b): (r.c, r.dot) for r in products.collect()} == want
    assert not joins_on_terms(products)


def test_products_are_summed_up_where_they_are_made(spark):
    _, tf = made_up_counts(spark)
    assert "sum(c" not in matching.all_pair_products(tf)._jdf.queryExecution().toString()


def test_counts_of_a_block_travel_together(spark):
    _, tf = made_up_counts(spark)
    packed = tf.selectExpr("cast(id % 2 as int) own", "0 part", "id", "term", "tf").toArrow()
    rows = next(matching.pack_counts(iter(packed.to_batches())))
    assert rows["own"].to_pylist() == [0, 1]
    assert sum(map(len, rows["tf"].to_pylist())) == tf.count()


def test_pair_terms_equal_brute_force(spark):
    counts, tf = made_up_counts(spark)
    asked = [(0, 1), (3, 3), (2, 29), (5, 99), (98, 99)]
    pairs = spark.createDataFrame(asked, "lo long, hi long")
    for joint in (False, True):
        got = [tuple(r) for r in matching.pair_terms(pairs, tf.withColumnRenamed("id", "book_id"), joint).collect()]
        rows = [(a, b, t, counts.get((a, t), 0), counts.get((b, t), 0)) for a, b in asked for t in (f"w{i}" for i in range(40))]
        assert sorted(got) == sorted(r for r in rows if (max if joint else min)(r[3:]) > 0)


@pytest.mark.parametrize("rows", [7, 500_000])
def test_shared_terms_are_summed_up_in_their_slice(spark, monkeypatch, rows):
    monkeypatch.setattr(matching, "ROWS_AT_ONCE", rows)
    counts, tf = made_up_counts(spark)
    pairs = spark.createDataFrame([(0, 1), (3, 3), (2, 29), (0, 12), (5, 99)], "lo long, hi long")
    sums = matching.pair_sums(pairs, tf.withColumnRenamed("id", "book_id"))
    got = {(r.lo, r.hi): tuple(r)[2:] for r in sums.collect()}
    for lo, hi in [(0, 1), (3, 3), (2, 29), (0, 12), (5, 99)]:
        both = [(n, counts[hi, t]) for (x, t), n in counts.items() if x == lo and (hi, t) in counts]
        want = [(1, a == b, a * b, a == b == 1, (a == 1) + (b == 1), 1 / (a * b), 1 / a + 1 / b) for a, b in both]
        assert got.get((lo, hi), (0,) * 7) == pytest.approx([sum(x) for x in zip(*want)] or [0] * 7)


def test_words_of_small_batches_are_counted_together():
    batch = pa.record_batch({"id": [1, 2, 1], "text": ["a b a", "b", "a"]})
    rows = pa.Table.from_batches(count_words(iter([batch] * 5), ["standard"])).to_pylist()
    assert sorted((r["id"], r["term"], r["tf"]) for r in rows) == [(1, "a", 15), (1, "b", 5), (2, "b", 5)]


def test_similar_vocabularies_are_verified_without_joining_terms(spark):
    _, tf = made_up_counts(spark)
    assert not joins_on_terms(search.similarity_join(tf, 0.8, "id"))
    assert not joins_on_terms(search.similarity_links(tf, 0.8, "id"))


def test_a_stretch_of_lines_stays_in_one_task(spark):
    option = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        lines = spark.range(3000).select(F.lit("a").alias("file_name"), F.col("id").alias("line_no"), F.lit("x y").alias("value"))
        assert distinct_lines(lines.unionByName(lines)).groupBy(F.spark_partition_id()).count().collect()[0][1] == 3000
    finally:
        spark.conf.set(option, old)


@pytest.mark.parametrize("block", [8, 2048])
def test_best_partners_are_among_the_pairs_kept(spark, monkeypatch, block):
    monkeypatch.setattr(matching, "BLOCK_DOCUMENTS", block)
    counts, tf = made_up_counts(spark)
    norms = {d: sum(n * n for (x, _), n in counts.items() if x == d) ** 0.5 for d in range(30)}
    scores = {(r.id_a, r.id_b): round(r.dot / norms[r.id_a] / norms[r.id_b], 12) for r in matching.all_pair_products(tf).collect()}
    kept = {(r.id_a, r.id_b) for r in matching.all_pair_products(tf, best=2).collect()}
    assert kept < set(scores)
    for d in range(30):
        partners = sorted((-s, sum(pair) - d, pair) for pair, s in scores.items() if d in pair)
        assert {pair for _, _, pair in partners[:2]} <= kept


def test_counts_of_authors_are_pooled_once(spark, data_root):
    matrix = search_plans.author_similarity_matrix(spark, os.path.join(data_root, "odd"))
    assert "sum(tf#" not in matrix._jdf.queryExecution().toString()


def test_terms_of_requests_are_matched_without_a_join(spark):
    counts, tf = made_up_counts(spark)
    tf = tf.withColumnRenamed("id", "book_id")
    asked = [(1, 2, 29), (2, 29, 2), (3, 2, 29), (4, 5, None), (5, 6, 6), (6, 7, 99), (7, None, None)]
    requests = spark.createDataFrame(asked, "request_id long, book_a long, book_b long")
    rows = []
    for request, a, b in asked:
        ends = (b if a is None else a, a if b is None else b)
        rows += [(request, a, b, t, *(counts.get((x, t), 0) for x in ends)) for t in (f"w{i}" for i in range(40))]
    either, both = ([r for r in rows if pick(r[4:]) > 0] for pick in (max, min))
    wanted = {
        "aligned_vectors": either, "shared_terms": both, "vocabulary_union": [(r[0], r[3]) for r in either],
        "vocabulary_intersection": [(r[0], r[3]) for r in both], "tuple_intersection": [(r[0], r[3], r[4]) for r in both if r[4] == r[5]],
    }
    for name, want in wanted.items():
        got = getattr(request_pairs, name)(requests, tf)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        assert "Join" not in got._jdf.queryExecution().toString()
