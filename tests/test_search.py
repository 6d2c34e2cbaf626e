"""Pruned search operators against brute force, and the graph and index helpers."""

import itertools
import math
import os
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from simtrend.functions.hashing import SIGNATURE_BITS
from simtrend.operators import search as SR
from simtrend.operators.indexing import all_index_pairs, with_dense_index
from simtrend.operators.terms import book_term_counts
from simtrend.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_tf(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tf = book_term_counts(read_table(spark, folder, "books"), read_table(spark, folder, "book_lines"))
    rows = tf.collect()
    vocab = {}
    for r in rows:
        vocab.setdefault(r.book_id, set()).add(r.term)
    return tf, vocab


@pytest.mark.parametrize("t, buckets", [("0.3", 4096), ("0.5", 7), ("0.8", 4096), ("0.8", 3), ("0.95", 1), ("1", 50)])
def test_similarity_join_equals_brute_force(spark, odd_tf, t, buckets):
    tf, vocab = odd_tf
    got = {(r.id_a, r.id_b) for r in SR.similarity_join(tf, t, buckets=buckets).collect()}
    want = set()
    for a, b in itertools.combinations(sorted(vocab), 2):
        c = len(vocab[a] & vocab[b])
        if Fraction(c, len(vocab[a]) + len(vocab[b]) - c) >= Fraction(Decimal(t)):
            want.add((a, b))
    assert got == want


@pytest.mark.parametrize("buckets", [1, 2, 5, 4096])
def test_prefixes_are_the_rarest_terms(spark, odd_tf, buckets):
    tf, vocab = odd_tf
    dfreq = {}
    for terms in vocab.values():
        for term in terms:
            dfreq[term] = dfreq.get(term, 0) + 1
    t = Decimal("0.8")
    got = {}
    for r in SR.prefixes(tf.select(F.col("book_id").alias("id"), "term"), t, buckets).collect():
        got.setdefault(r.id, set()).add(r.term)
    for book, terms in vocab.items():
        v = len(terms)
        p = v - math.ceil(t * v) + 1
        want = set(sorted(terms, key=lambda x: (dfreq[x], x.encode("utf-8")))[:p])
        assert got[book] == want, book


def test_similarity_join_made_up_sets(spark):
    # Made-up vocabularies with near-threshold overlaps.
    docs = {1: "abcdefghij", 2: "abcdefghik", 3: "abcdefgh", 4: "xyz", 5: "abcdefghij", 6: ""}
    rows = [(k, ch, 1) for k, s in docs.items() for ch in s]
    tf = spark.createDataFrame(rows, "book_id long, term string, tf long")
    got = {(r.id_a, r.id_b): r.jaccard for r in SR.similarity_join(tf, 0.8).collect()}
    assert set(got) == {(1, 2), (1, 3), (1, 5), (2, 3), (2, 5), (3, 5)}
    assert math.isclose(got[(1, 3)], 0.8)


def test_equal_vocabularies_are_compared_once(spark):
    # Made-up vocabularies: many copies of one, some of a close one, and one apart.
    docs = {k: "abcdefghij" for k in range(60)} | {k: "abcdefghi" for k in range(100, 103)} | {200: "xyz"}
    tf = spark.createDataFrame([(k, ch, 1) for k, s in docs.items() for ch in s], "book_id long, term string, tf long")
    near = {k for k in docs if k != 200}
    rows = SR.similarity_join(tf, 0.8).collect()
    assert len(rows) == len(near) * (len(near) - 1) // 2 and {x for r in rows for x in (r.id_a, r.id_b)} == near
    assert all(r.id_a < r.id_b for r in rows)
    links = SR.similarity_links(tf, 0.8)
    assert links.count() == len(near) - 1
    assert {r.id: r.component for r in SR.connected_components(links).collect()} == {k: 0 for k in near}


@pytest.mark.parametrize("d", [0, 1, 3, 5, 8])
def test_simhash_near_pairs_equals_brute_force(spark, odd_tf, d):
    tf, _ = odd_tf
    sigs = SR.simhash(tf)
    table = {r.book_id: r.signature for r in sigs.collect()}
    assert all(0 <= s < (1 << SIGNATURE_BITS) for s in table.values())
    got = {(r.id_a, r.id_b): r.distance for r in SR.simhash_near_pairs(sigs, d).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(table), 2):
        dist = bin(table[a] ^ table[b]).count("1")
        if dist <= d:
            want[(a, b)] = dist
    assert got == want


def test_sparse_similarity_equals_brute_force(spark, odd_tf):
    tf, _ = odd_tf
    counts = {}
    for r in tf.collect():
        counts.setdefault(r.book_id, {})[r.term] = r.tf
    got = {(r.id_a, r.id_b): (r.c, r.dot) for r in SR.sparse_similarity(tf).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(counts), 2):
        shared = counts[a].keys() & counts[b].keys()
        if shared:
            want[(a, b)] = (len(shared), sum(counts[a][t] * counts[b][t] for t in shared))
    assert got == want


def test_connected_components(spark):
    # Made-up graph: a chain, a star and an isolated edge.
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (10, 12), (10, 13), (20, 21), (7, 5)]
    df = spark.createDataFrame(edges, "id_a long, id_b long")
    got = {r.id: r.component for r in SR.connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 1, 10: 10, 11: 10, 12: 10, 13: 10, 20: 20, 21: 20}


def test_connected_components_of_a_long_chain(spark):
    # Falling ids, with the smallest at one end, need the label to cross the whole chain.
    edges = [(i, i + 1) for i in range(2, 1000)] + [(1000, 1)]
    groups = SR.connected_components(spark.createDataFrame(edges, "id_a long, id_b long"))
    assert groups.count() == 1000
    assert [r.component for r in groups.select("component").distinct().collect()] == [1]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 7, 10])
def test_index_pairs_enumerate_every_pair_once(spark, n):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(n)], "key string").repartition(3)
    indexed = with_dense_index(df, "key")
    idx = sorted((r.key, r.idx) for r in indexed.collect())
    assert [i for _, i in idx] == list(range(n))
    assert [k for k, _ in idx] == sorted(k for k, _ in idx)
    pairs = [(r.i, r.j) for r in all_index_pairs(indexed, n).collect()]
    assert sorted(pairs) == list(itertools.combinations(range(n), 2))


def test_top_k_matches_ties_by_smaller_id(spark):
    # Made-up scores: partner 3 and 2 tie for document 1.
    scored = spark.createDataFrame(
        [(1, 2, 0.5), (1, 3, 0.5), (1, 4, 0.9), (2, 3, 0.1)], "id_a long, id_b long, cosine double"
    )
    got = [(r.id, r.rank, r.match_id) for r in SR.top_k_matches(scored, 2).where(F.col("id") == 1).collect()]
    assert sorted(got) == [(1, 1, 4), (1, 2, 2)]


def test_blocked_pairs_are_complete_and_bounded(spark):
    rows = [("hot", i) for i in range(60)] + [("cold", 3), ("cold", 9), ("alone", 5)]
    members = spark.createDataFrame(rows, "term string, id long")
    pairs = SR.blocked_pairs(members, ["term"], block=8)
    got = [(r.term, r.a.id, r.b.id) for r in pairs.collect()]
    assert len(got) == len(set(got))
    assert set(got) == {("hot", a, b) for b in range(60) for a in range(b)} | {("cold", 3, 9)}
    # However frequent the term, no join key makes many more pairs than a block has squared.
    assert pairs.groupBy("term", "i", "j").count().agg(F.max("count")).first()[0] <= 4 * 8 * 8


def test_similarity_of_frequent_terms_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(SR, "BLOCK_MEMBERS", 5)
    counts = {(d, f"w{t}"): 1 + (d * t) % 4 for d in range(40) for t in range(6) if (d + t) % 5}
    tf = spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "book_id long, term string, tf long")
    got = {(r.id_a, r.id_b): (r.c, r.dot) for r in SR.sparse_similarity(tf).collect()}
    want = {}
    for a, b in itertools.combinations(range(40), 2):
        products = [counts[a, t] * counts[b, t] for t in (f"w{i}" for i in range(6)) if (a, t) in counts and (b, t) in counts]
        if products:
            want[a, b] = (len(products), sum(products))
    assert got == want
