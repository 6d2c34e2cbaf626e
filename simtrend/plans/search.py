"""Catalog-wide similarity jobs: matrices, nearest books, threshold joins, SimHash, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.functions import hashing as HSH
from simtrend.functions.measures import ratio
from simtrend.operators import search as SR
from simtrend.operators.indexing import all_index_pairs, with_dense_index
from simtrend.operators.terms import stored_book_term_counts, vocabulary_stats
from simtrend.operators.topics import topic_report
from simtrend.runtime import materialize
from simtrend.sources.tables import read_table


def _tf(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    books = read_table(spark, folder, "books")
    return books, stored_book_term_counts(books, read_table(spark, folder, "book_lines"))["standard"]


def _scores(pairs: DataFrame) -> list:
    return [
        ratio(F.col("c"), F.col("v_a") + F.col("v_b") - F.col("c")).alias("jaccard"),
        ratio(F.col("dot"), F.sqrt(F.col("q_a").cast("double") * F.col("q_b").cast("double"))).alias("cosine"),
    ]


def book_similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of catalogued books sharing a term, with shared terms, Jaccard and cosine."""
    _, tf = _tf(spark, folder)
    pairs = SR.with_pair_norms(SR.sparse_similarity(tf), vocabulary_stats(tf))
    return pairs.select(
        F.col("id_a").alias("book_a"), F.col("id_b").alias("book_b"), F.col("c").alias("shared"), *_scores(pairs)
    )


def most_similar_books(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every book with terms, the ``k`` other books with the highest cosine."""
    _, tf = _tf(spark, folder)
    pairs = SR.with_pair_norms(SR.sparse_similarity(tf, best=k), vocabulary_stats(tf))
    scored = pairs.select("id_a", "id_b", *_scores(pairs)).drop("jaccard")
    return SR.top_k_matches(scored, k).select(F.col("id").alias("book_id"), "rank", "match_id", "cosine")


def similarity_join(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    """All pairs of catalogued books with vocabulary Jaccard of at least ``t``."""
    _, tf = _tf(spark, folder)
    return SR.similarity_join(tf, t).select(
        F.col("id_a").alias("book_a"), F.col("id_b").alias("book_b"), "jaccard"
    )


def near_duplicate_groups(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    """Books grouped by connected components of the similarity-join graph at ``t``."""
    _, tf = _tf(spark, folder)
    comps = SR.connected_components(SR.similarity_links(tf, t))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("book_id"), F.col("component").alias("group_id"), "group_size"
    )


def book_topics(spark: SparkSession, folder: str, topics: int = 8) -> DataFrame:
    """Each book's mix of the themes that run through the catalog, and every theme's leading terms."""
    return topic_report(_tf(spark, folder)[1], topics)


def book_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """A 60-bit SimHash signature per catalogued book with terms."""
    _, tf = _tf(spark, folder)
    return SR.simhash(tf)


def simhash_hamming(spark: SparkSession, folder: str) -> DataFrame:
    """Differing signature bits for each requested pair; NULL when a book has no signature."""
    requests = read_table(spark, folder, "compare_requests")
    sigs = book_simhash(spark, folder)
    out = requests.join(
        sigs.select(F.col("book_id").alias("book_a"), F.col("signature").alias("sig_a")), "book_a", "left"
    ).join(sigs.select(F.col("book_id").alias("book_b"), F.col("signature").alias("sig_b")), "book_b", "left")
    return out.select("request_id", "book_a", "book_b", HSH.hamming(F.col("sig_a"), F.col("sig_b")).alias("distance"))


def simhash_near_pairs(spark: SparkSession, folder: str, d: int = 3) -> DataFrame:
    """All pairs of books whose signatures differ in at most ``d`` bits."""
    return SR.simhash_near_pairs(book_simhash(spark, folder), d).select(
        F.col("id_a").alias("book_a"), F.col("id_b").alias("book_b"), "distance"
    )


def author_similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard and cosine for every pair of authors, each author's books pooled.

    Author pairs are enumerated from a dense author index (no cross join);
    shared-term sums come from the sparse term join and are left-joined, so
    authors sharing no term still get a row.
    """
    books, tf = _tf(spark, folder)
    authored = books.where(F.col("author").isNotNull()).select("book_id", "author")
    pooled = materialize(SR.pool_term_counts(tf, authored, "book_id", "author"), "author-terms")
    stats = vocabulary_stats(pooled, "author")
    authors = with_dense_index(authored.select("author").distinct(), "author")
    count = authors.count()
    pairs = all_index_pairs(authors, count)
    names = authors.select(F.col("idx"), F.col("author"))
    pairs = pairs.join(names.withColumnRenamed("idx", "i").withColumnRenamed("author", "x"), "i").join(
        names.withColumnRenamed("idx", "j").withColumnRenamed("author", "y"), "j"
    ).select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"))
    shared = SR.sparse_similarity(pooled, "author")
    scored = pairs.join(shared, ["id_a", "id_b"], "left").fillna({"c": 0, "dot": 0})
    scored = SR.with_pair_norms(scored, stats, "author").fillna({"v_a": 0, "v_b": 0, "q_a": 0, "q_b": 0})
    return scored.select(F.col("id_a").alias("author_a"), F.col("id_b").alias("author_b"), *_scores(scored))
