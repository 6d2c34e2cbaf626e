"""Themes of a collection of books, learnt from their term counts.

Probabilistic latent semantic analysis (Hofmann, 1999): each book is a mix of topics,
each topic a distribution over terms. Both are fitted by expectation maximisation.

Counts are dealt by term into slices and packed there once. A slice holds all counts of
its terms, so a step adds up their shares on the spot; only the books' mixes travel
between slices, and no task ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simtrend.operators import matching
from simtrend.runtime import materialize

SMOOTHING = 1e-9


def telling_terms(tf: DataFrame, id_col: str = "book_id", max_share: float = 0.5) -> DataFrame:
    """``tf`` without terms of a single book or of more than ``max_share`` of all books, which tell no themes apart."""
    books = tf.select(id_col).distinct().count()
    holders = tf.groupBy("term").agg(F.count(F.lit(1)).alias("books"))
    return tf.join(holders.where((F.col("books") > 1) & (F.col("books") <= max_share * books)).select("term"), "term", "left_semi")


def _shares(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
    return F.transform(values, lambda x: x / total)


def _in_order(rows: pa.Table) -> pa.Table:
    """One slice's counts in one row: its books and terms, and each count with their places in these lists."""
    book, term = (rows[c].combine_chunks().dictionary_encode() for c in ("id", "term"))
    order = pa.array(np.lexsort((book.indices.to_numpy(), term.indices.to_numpy())))
    lists = book.dictionary, term.dictionary, book.indices.take(order), term.indices.take(order), rows["tf"].combine_chunks().take(order)
    return pa.table([rows["slice"][:1], *(pa.array([x], pa.list_(x.type)) for x in lists)], ["slice", "books", "terms", "book", "term", "tf"])


def pack_slices(tf: DataFrame, id_col: str = "book_id") -> DataFrame:
    """Term counts as one row for each slice of the vocabulary: ``(slice, books, terms, book, term, tf)``."""
    slices = max(tf.sparkSession.sparkContext.defaultParallelism, -(-tf.count() // matching.COUNTS_PER_SLICE))
    dealt = tf.select(F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"), F.col(id_col).alias("id"), "term", F.col("tf").cast("long"))
    kind = dict(tf.dtypes)[id_col]
    return dealt.groupBy("slice").applyInArrow(
        _in_order, f"slice int, books array<{kind}>, terms array<string>, book array<int>, term array<int>, tf array<long>")


def _lists(packed: pa.Table) -> list[pa.Array]:
    return [packed[c][0].values for c in ("books", "terms", "book", "term", "tf")]


def seed_books(tf: DataFrame, packed: DataFrame, topics: int, id_col: str = "book_id") -> list:
    """``topics`` books to start from: the one with most terms, then always the one least like those before.

    Likeness is the cosine of term counts with the nearest seed; ties go to the smaller id.
    """
    norms = tf.groupBy(id_col).agg(F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"), F.count(F.lit(1)).alias("terms"))
    near = materialize(norms.select("*", F.lit(0.0).alias("likeness")), "topic-seeds")
    chosen = []
    for _ in range(topics):
        best = near.where(~F.col(id_col).isin(chosen)).orderBy("likeness", F.desc("terms"), id_col).first()
        if best is None:
            break
        chosen.append(best[id_col])
        dots = packed.groupBy("slice").applyInArrow(_products_with(best[id_col]), f"id {dict(tf.dtypes)[id_col]}, dot long")
        like = dots.groupBy(F.col("id").alias(id_col)).agg((F.sum("dot") / best["norm"]).alias("dot"))
        near = materialize(near.join(like, id_col, "left").select(
            id_col, "norm", "terms", F.greatest("likeness", F.coalesce(F.col("dot") / F.col("norm"), F.lit(0.0))).alias("likeness")), "topic-seeds")
    return chosen


def _seed_counts(lists: list[pa.Array], seed: object) -> np.ndarray:
    """How often the book ``seed`` uses each term of a slice."""
    books, terms, book, term, tf = lists
    own = book.to_numpy() == books.index(pa.scalar(seed, books.type)).as_py()
    return np.bincount(term.to_numpy()[own], tf.to_numpy()[own], minlength=len(terms))


def _products_with(seed: object) -> Callable[[pa.Table], pa.Table]:
    def multiply(packed: pa.Table) -> pa.Table:
        books, _, book, term, tf = lists = _lists(packed)
        dot = np.bincount(book.to_numpy(), tf.to_numpy() * _seed_counts(lists, seed)[term.to_numpy()], minlength=len(books))
        some = np.flatnonzero(dot)
        return pa.table([books.take(pa.array(some)), pa.array(dot[some].astype(np.int64))], ["id", "dot"])

    return multiply


def _weights(packed: pa.Table, by_book: np.ndarray, by_term: np.ndarray) -> pa.Table:
    """A slice's part of its books' weights in each topic, and in a row without a book those of its terms and their sums."""
    books, topics = packed["books"][0].values, by_book.shape[1]
    sums = np.concatenate([by_book, by_term.sum(axis=0, keepdims=True)])
    ends = pa.array(np.arange(len(sums) + 1) * topics, pa.int32())
    return pa.table(
        [
            pa.repeat(packed["slice"][0], len(sums)), pa.concat_arrays([books, pa.nulls(1, books.type)]),
            pa.ListArray.from_arrays(ends, pa.array(sums.ravel())),
            pa.array([None] * len(books) + [by_term.ravel()], pa.list_(pa.float64())),
        ],
        ["slice", "id", "sums", "weights"],
    )


def _start(seeds: list, topics: int) -> Callable[[pa.Table], pa.Table]:
    """Every term starts a little in all topics and mostly in those of the seeds that use it; books start evenly."""

    def start(packed: pa.Table) -> pa.Table:
        lists = _lists(packed)
        by_term = np.full((len(lists[1]), topics), 0.1)
        for topic, seed in enumerate(seeds):
            by_term[:, topic] += _seed_counts(lists, seed)
        return _weights(packed, np.ones((len(lists[0]), topics)), by_term)

    return start


def _fit(totals: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Split each count of a slice between the topics, then sum up the parts by book and by term."""

    def fit(packed: pa.Table, state: pa.Table) -> pa.Table:
        books, terms, book, term, tf = _lists(packed)
        book, term, tf, topics = book.to_numpy(), term.to_numpy(), tf.to_numpy(), len(totals)
        of_terms = pc.is_valid(state["weights"])
        shares = state.filter(of_terms)["weights"][0].values.to_numpy().reshape(-1, topics) / totals
        mixes = state.filter(pc.invert(of_terms))
        mix = pc.list_flatten(mixes["sums"]).to_numpy().reshape(-1, topics)[pc.index_in(books, mixes["id"].combine_chunks()).to_numpy()]
        by_book, by_term = np.zeros((len(books), topics)), np.zeros((len(terms), topics))
        for at in range(0, len(tf), matching.ROWS_AT_ONCE):
            b, t = book[at : at + matching.ROWS_AT_ONCE], term[at : at + matching.ROWS_AT_ONCE]
            own = mix[b] * (shares[t] + SMOOTHING)
            own *= (tf[at : at + matching.ROWS_AT_ONCE] / own.sum(axis=1))[:, None]
            for topic in range(topics):
                by_book[:, topic] += np.bincount(b, own[:, topic], minlength=len(books))
                by_term[:, topic] += np.bincount(t, own[:, topic], minlength=len(terms))
        return _weights(packed, by_book, by_term)

    return fit


def _named_shares(totals: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def name(packed: pa.Table, state: pa.Table) -> pa.Table:
        terms = packed["terms"][0].values
        shares = state["weights"][0].values.to_numpy().reshape(-1, len(totals)) / totals
        ends = pa.array(np.arange(len(terms) + 1) * len(totals), pa.int32())
        return pa.table([terms, pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], ["term", "shares"])

    return name


def learn_topics(tf: DataFrame, topics: int = 8, rounds: int = 10, id_col: str = "book_id") -> tuple[DataFrame, DataFrame]:
    """Fit ``topics`` themes to term counts (id, term, tf) in ``rounds`` steps. Counts without a book or term are left out.

    Returns each book's mix (id, mix) and each term's share of every topic (term,
    shares): arrays with one entry per topic. The mix of a book adds up to 1, and so
    do a topic's shares over all terms.
    """
    tf = materialize(tf.select(id_col, "term", "tf").dropna(), "topic-terms")
    packed = materialize(pack_slices(tf, id_col), "topic-slices")
    slices = packed.groupBy("slice")
    schema = f"slice int, id {dict(tf.dtypes)[id_col]}, sums array<double>, weights array<double>"
    state = materialize(slices.applyInArrow(_start(seed_books(tf, packed, topics, id_col), topics), schema), "topic-fit")
    for _ in range(rounds):
        # A book's mix goes back to the slices that have terms of it, the terms' weights to their own slice.
        mixes = _mixes(state, topics).select(F.explode("slices").alias("slice"), "id", F.col("mix").alias("sums"), F.lit(None).cast("array<double>").alias("weights"))
        known = mixes.unionByName(state.where("weights is not null"))
        state = materialize(slices.cogroup(known.groupBy("slice")).applyInArrow(_fit(_totals(state, topics)), schema), "topic-fit")
    own = state.where("weights is not null").select("slice", "weights").groupBy("slice")
    terms = slices.cogroup(own).applyInArrow(_named_shares(_totals(state, topics)), "term string, shares array<double>")
    return _mixes(state, topics).select(F.col("id").alias(id_col), "mix"), terms


def _mixes(state: DataFrame, topics: int) -> DataFrame:
    """Each book's weights over all slices as shares of its topics, and the slices it has terms in."""
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(topics)])
    return state.where("weights is null").groupBy("id").agg(sums.alias("sums"), F.collect_list("slice").alias("slices")).select(
        "id", "slices", _shares(F.col("sums")).alias("mix"))


def _totals(state: DataFrame, topics: int) -> np.ndarray:
    """The weight of each topic over all terms."""
    total = state.where("weights is not null").agg(*[F.sum(F.col("sums")[i]) for i in range(topics)]).first()
    return np.array([float(x or 1.0) for x in total])


def topic_report(tf: DataFrame, topics: int = 8, rounds: int = 10, top_terms: int = 10, id_col: str = "book_id") -> DataFrame:
    """One row per book and topic: (id, topic, share, terms), with the topic's most frequent terms."""
    books, terms = learn_topics(telling_terms(tf, id_col), topics, rounds, id_col)
    w = Window.partitionBy("topic").orderBy(F.desc("share"), "term")
    ranked = terms.select("term", F.posexplode("shares").alias("topic", "share")).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_terms)
    names = ranked.groupBy("topic").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda x: x.term).alias("terms"))
    return books.select(id_col, F.posexplode("mix").alias("topic", "share")).join(F.broadcast(names), "topic").select(id_col, "topic", "share", "terms")
