"""Pair operators: the comparison of two books recast as joins over term counts.

Requests name ``(book_a, book_b)``. The work is done once per distinct
unordered pair ``(lo, hi)`` and joined back to the requests, so repeated and
reversed requests cost nothing extra. Shared terms come from an equi-join on
``(book, term)``; there is no nested loop and nothing is collected.

The terms of all pairs are many times the term counts themselves, so they are not
shuffled: counts are dealt by term and matched there for every pair (``matching``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtrend import runtime
from simtrend.operators.matching import pair_sums, pair_terms
from simtrend.operators.terms import STAT_DEFAULTS, vocabulary_stats
from simtrend.runtime import broadcast_if_small, materialize

SHARED_DEFAULTS = {"c": 0, "e": 0, "dot": 0, "hab": 0, "p": 0, "rdot": 0.0, "rp": 0.0}


def unordered_pairs(requests: DataFrame, a: str = "book_a", b: str = "book_b") -> DataFrame:
    """Distinct unordered pairs ``(lo, hi)`` named by the requests."""
    return requests.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct()


def _listed(pairs: DataFrame) -> DataFrame:
    """``pairs``, broadcast unless there are very many; a row is a few numbers."""
    return broadcast_if_small(pairs, 5 * runtime.DEFAULT_BROADCAST_ROWS)


def _side(tf: DataFrame, id_name: str, tf_name: str, id_col: str = "book_id") -> DataFrame:
    return tf.select(F.col(id_col).alias(id_name), "term", F.col("tf").alias(tf_name))


def smaller_side_terms(pairs: DataFrame, tf: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """The terms of each pair's book with the smaller vocabulary: ``(lo, hi, small, large, term, tf_small)``.

    A huge book named by many pairs is thus never copied once for each of them.
    ``sizes`` holds ``(book_id, v)``, counted from ``tf`` when not given.
    """
    if sizes is None:
        sizes = tf.groupBy("book_id").agg(F.count(F.lit(1)).alias("v"))
    for side in ("lo", "hi"):
        pairs = pairs.join(sizes.select(F.col("book_id").alias(side), F.col("v").alias(f"v_{side}")), side)
    swap = F.col("v_hi") < F.col("v_lo")
    ends = pairs.select(
        "lo", "hi", F.when(swap, F.col("hi")).otherwise(F.col("lo")).alias("small"),
        F.when(swap, F.col("lo")).otherwise(F.col("hi")).alias("large"),
    )
    return _side(tf, "small", "tf_small").join(_listed(ends), "small")


def pair_shared_terms(pairs: DataFrame, tf: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Terms both books of each ``(lo, hi)`` pair use: ``(lo, hi, term, tf_lo, tf_hi)``, or ``columns``."""
    return pair_terms(pairs, tf, columns=columns)


def pair_joint_terms(pairs: DataFrame, tf: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Terms either book of each pair uses, counts zero-filled: ``(lo, hi, term, tf_lo, tf_hi)``, or ``columns``."""
    return pair_terms(pairs, tf, joint=True, columns=columns)


def shared_sums(pairs: DataFrame, tf: DataFrame) -> DataFrame:
    """Per pair, over shared terms: c, e, dot, hab, p, rdot, rp."""
    return pair_sums(pairs, tf)


def _with_pair_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("lo", F.least("book_a", "book_b")).withColumn(
        "hi", F.greatest("book_a", "book_b")
    )


def _asked(requests: DataFrame) -> DataFrame:
    """Requests as pairs to match, ``book_a`` in ``lo``; a missing book stands for the other one, as in ``unordered_pairs``."""
    return requests.select(
        "request_id", "book_a", "book_b", F.coalesce("book_a", "book_b").alias("lo"), F.coalesce("book_b", "book_a").alias("hi")
    )


def pair_statistics(requests: DataFrame, tf: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every per-pair and per-book sum the measures need, one row per request.

    Disjoint pairs and unknown or empty books are kept with zero sums.
    """
    if stats is None:
        stats = materialize(vocabulary_stats(tf), "vocabulary-stats")
    pairs = unordered_pairs(requests)
    sums = shared_sums(pairs, tf)
    out = _with_pair_key(requests).join(sums, ["lo", "hi"], "left").fillna(SHARED_DEFAULTS)
    for suffix, key in (("a", "book_a"), ("b", "book_b")):
        side = stats.select(
            F.col("book_id").alias(key),
            *[F.col(k).alias(f"{k}_{suffix}") for k in STAT_DEFAULTS],
        )
        out = out.join(side, key, "left").fillna({f"{k}_{suffix}": v for k, v in STAT_DEFAULTS.items()})
    return out.drop("lo", "hi")


BOTH_COUNTS = ["request_id", "book_a", "book_b", "term", "tf_lo", "tf_hi"]


def shared_terms(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, terms both books use with both counts."""
    return pair_shared_terms(_asked(requests), tf, BOTH_COUNTS).withColumnsRenamed({"tf_lo": "tf_a", "tf_hi": "tf_b"})


def aligned_vectors(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, both count vectors over the joint vocabulary, zero where absent."""
    return pair_joint_terms(_asked(requests), tf, BOTH_COUNTS).withColumnsRenamed({"tf_lo": "tf_a", "tf_hi": "tf_b"})


def tuple_intersection(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, the (term, count) tuples found identically in both books."""
    return pair_terms(_asked(requests), tf, equal=True, columns=["request_id", "term", "tf_lo"]).withColumnRenamed("tf_lo", "tf")


def tf_union_all(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, both books' (term, count) tuples with duplicates kept, tagged by side."""
    # Stored counts of a small corpus may lie in one file; dealt anew, they keep every core busy.
    tf = tf.select("book_id", "term", "tf").repartition("term")
    sides = []
    for side, key in (("a", "book_a"), ("b", "book_b")):
        sides.append(
            tf.join(_listed(requests.select("request_id", F.col(key).alias("book_id"))), "book_id")
            .select("request_id", F.lit(side).alias("side"), "term", "tf")
        )
    return sides[0].unionByName(sides[1])


def vocabulary_intersection(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, the distinct terms both books use."""
    return pair_shared_terms(_asked(requests), tf, ["request_id", "term"])


def vocabulary_union(requests: DataFrame, tf: DataFrame) -> DataFrame:
    """Per request, the distinct terms either book uses."""
    return pair_joint_terms(_asked(requests), tf, ["request_id", "term"])
