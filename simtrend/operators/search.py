"""Catalog-wide similarity search over term counts ``(id, term, tf)``.

* ``sparse_similarity``: every pair of documents sharing a term, as a product of
  the table of counts with itself, block by block.
* ``similarity_join``: exact Jaccard threshold join with prefix filtering
  (Bayardo, Ma and Srikant, WWW 2007), so frequent terms never pair up.
* SimHash signatures and a band join for near signatures (Manku, Jain and
  Das Sarma, WWW 2007).
* ``connected_components``: alternating star steps, checkpointed every round.
"""

from __future__ import annotations

from decimal import Decimal
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtrend.functions import hashing as HSH
from simtrend.operators.indexing import with_dense_index
from simtrend.operators.matching import all_pair_products
from simtrend.runtime import broadcast_if_small, materialize, reliable_checkpoint


# Members of a term's or band's group that one block holds; two blocks make at most this many squared pairs.
BLOCK_MEMBERS = 2000


def sparse_similarity(tf: DataFrame, id_col: str = "book_id", best: int | None = None) -> DataFrame:
    """``(id_a, id_b, c, dot)`` for every pair id_a < id_b sharing at least one term.

    With ``best``, only pairs that may be among the ``best`` highest cosines of either document.
    """
    return all_pair_products(tf.select(F.col(id_col).alias("id"), "term", "tf"), best)


def blocked_pairs(members: DataFrame, keys: list[str], block: int | None = None) -> DataFrame:
    """All pairs of ``members`` rows with equal ``keys``, once each: structs ``a`` and ``b`` with ``a.id < b.id``,
    and the blocks ``i`` and ``j`` that they met in.

    A group of more than ``block`` members is cut into blocks by a hash of the id,
    and each two blocks meet under a join key of their own. So one key makes about
    ``block`` squared pairs at most, however large the group is, and none is left out.
    """
    block = block or BLOCK_MEMBERS
    large = (
        members.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
        .select(*keys, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    )
    row = F.struct(*[c for c in members.columns if c not in keys])
    cut = members.join(broadcast_if_small(large), keys, "left").select(
        *keys, row.alias("row"), F.coalesce("blocks", F.lit(1)).alias("blocks")
    ).withColumn("own", F.pmod(F.xxhash64("row.id"), F.col("blocks")).cast("int"))
    left = cut.select(*keys, F.col("row").alias("x"), F.col("own").alias("i"),
                      F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = cut.select(*keys, F.col("row").alias("y"), F.col("own").alias("j"),
                       F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    ordered = F.col("x.id") < F.col("y.id")
    return left.join(right, [*keys, "i", "j"]).where(
        ordered | ((F.col("i") < F.col("j")) & (F.col("x.id") > F.col("y.id")))
    ).select(
        *keys, "i", "j", F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("b"),
    )


def with_pair_norms(pairs: DataFrame, stats: DataFrame, id_col: str = "book_id") -> DataFrame:
    """Attach ``v`` and ``q`` of both documents to ``(id_a, id_b, ...)`` rows.

    There are far more pairs than documents, so the pairs stay where they are if the documents are few enough.
    """
    out, stats = pairs, broadcast_if_small(materialize(stats.select(id_col, "v", "q"), "pair-norms"))
    for side in ("a", "b"):
        out = out.join(
            stats.select(F.col(id_col).alias(f"id_{side}"), F.col("v").alias(f"v_{side}"), F.col("q").alias(f"q_{side}")),
            f"id_{side}",
            "left",
        )
    return out


def top_k_matches(scored: DataFrame, k: int, score: str = "cosine") -> DataFrame:
    """For each document, its ``k`` best partners (both directions of each pair).

    Ties within 12 decimals go to the smaller partner id. The row_number
    filter keeps at most ``k`` rows per document on each task before the
    shuffle, so a document with many partners never gathers them all.
    """
    both = scored.select(F.col("id_a").alias("id"), F.col("id_b").alias("match_id"), score).unionByName(
        scored.select(F.col("id_b").alias("id"), F.col("id_a").alias("match_id"), score)
    )
    w = Window.partitionBy("id").orderBy(F.round(score, 12).desc(), F.col("match_id"))
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "id", F.col("rank").cast("int"), "match_id", score
    )


def _decimal(t: float | str | Decimal) -> Decimal:
    return t if isinstance(t, Decimal) else Decimal(str(t))


def prefixes(vocab: DataFrame, t: Decimal, buckets: int = 4096) -> DataFrame:
    """Each document's prefix under the global term order: ``(id, term, v)``.

    The global order is (document frequency, term), rarest first. A document of V terms
    keeps its first ``p = V - ceil(t*V) + 1`` terms. No document is ranked whole in one
    task: terms are numbered in the global order by a distributed dense index and
    the numbers grouped into at most ``buckets`` ranges. A per-document
    histogram over ranges (at most ``buckets`` rows each) locates the range
    holding the p-th term, and only terms inside that one range, at most one
    range's width, are ranked exactly.
    """
    dfs = vocab.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    ordered = with_dense_index(dfs, "df", "term", index_col="g")
    width = max(1, -(-ordered.count() // buckets))
    v = vocab.join(ordered.select("term", "g"), "term").withColumn("bucket", F.floor(F.col("g") / width))
    sizes = v.groupBy("id").agg(F.count(F.lit(1)).alias("v"))
    sizes = sizes.withColumn("p", F.col("v") - F.ceil(F.col("v") * F.lit(t)) + 1)
    hist = v.groupBy("id", "bucket").agg(F.count(F.lit(1)).alias("k")).join(sizes, "id")
    upto = F.sum("k").over(Window.partitionBy("id").orderBy("bucket"))
    hist = hist.withColumn("upto", upto)
    cut = hist.where((F.col("upto") - F.col("k") < F.col("p")) & (F.col("upto") >= F.col("p"))).select(
        "id", "v", F.col("bucket").alias("cut"), (F.col("p") - (F.col("upto") - F.col("k"))).alias("need")
    )
    tagged = v.join(cut, "id")
    whole = tagged.where(F.col("bucket") < F.col("cut")).select("id", "term", "v")
    edge = tagged.where(F.col("bucket") == F.col("cut"))
    edge = edge.withColumn("r", F.row_number().over(Window.partitionBy("id", "bucket").orderBy("g")))
    return whole.unionByName(edge.where(F.col("r") <= F.col("need")).select("id", "term", "v"))


def vocabulary_classes(tf: DataFrame, id_col: str = "book_id") -> DataFrame:
    """Documents with the same set of terms, by two 64-bit hashes of it: ``(id, first_id)``, the class's smallest id."""
    sets = tf.groupBy(F.col(id_col).alias("id")).agg(
        F.count(F.lit(1)).alias("v"), F.bit_xor(F.xxhash64("term")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "term")).alias("y")
    )
    first = sets.groupBy("v", "x", "y").agg(F.min("id").alias("first_id"))
    return materialize(sets.join(first, ["v", "x", "y"]).select("id", "first_id"), "vocabulary-classes")


def similarity_join(tf: DataFrame, threshold: float | str | Decimal = 0.8, id_col: str = "book_id", buckets: int = 4096) -> DataFrame:
    """All pairs id_a < id_b whose vocabularies have Jaccard >= ``threshold``, exactly.

    Documents with equal vocabularies are compared as one, and their pairs made at the end.
    """
    classes = vocabulary_classes(tf, id_col)
    between = class_pairs(tf, classes, threshold, id_col, buckets)
    for side in "ab":
        between = between.join(classes.select(F.col("first_id").alias(f"first_{side}"), F.col("id").alias(f"id_{side}")), f"first_{side}")
    within = blocked_pairs(classes, ["first_id"]).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    return between.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "jaccard").unionByName(within)


def similarity_links(tf: DataFrame, threshold: float | str | Decimal = 0.8, id_col: str = "book_id") -> DataFrame:
    """Links ``(id_a, id_b)`` that connect the same documents as the pairs of ``similarity_join``, one for each further copy."""
    classes = vocabulary_classes(tf, id_col)
    copies = classes.where("id <> first_id").select(F.col("first_id").alias("id_a"), F.col("id").alias("id_b"))
    return class_pairs(tf, classes, threshold, id_col).select(F.col("first_a").alias("id_a"), F.col("first_b").alias("id_b")).unionByName(copies)


def class_pairs(tf: DataFrame, classes: DataFrame, threshold: float | str | Decimal, id_col: str = "book_id", buckets: int = 4096) -> DataFrame:
    """Pairs ``(first_a, first_b, jaccard)`` of different vocabularies that reach the threshold.

    Prefix filtering: two documents can only reach the threshold if their
    prefixes (``prefixes``) share a term and their sizes are within a factor
    t; frequent terms sit at the end of the order and rarely enter a prefix.
    All terms that two documents share are in both prefixes or in the rest of the one
    whose prefix ends first, so pairs that cannot share enough are dropped as well.
    Candidates are then verified against the exact rational
    ``C / (V_a + V_b - C) >= t``.
    """
    t = _decimal(threshold)
    if not (Decimal(0) < t <= Decimal(1)):
        raise ValueError("threshold must be in (0, 1]")
    t_lit = F.lit(t)
    vocab = tf.select(F.col(id_col).alias("id"), "term").join(broadcast_if_small(classes.where("id = first_id").select("id")), "id", "left_semi")
    near = (F.col("v_b") >= F.col("v_a") * t_lit) & (F.col("v_a") >= F.col("v_b") * t_lit)
    sized = materialize(prefixes(vocab, t, buckets), "prefixes")
    sizes = materialize(sized.groupBy("id", "v").agg((F.col("v") - F.count(F.lit(1))).alias("rest")), "prefix-sizes")

    def with_sizes(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            own = sizes.select(F.col("id").alias(f"id_{side}"), F.col("v").alias(f"v_{side}"), F.col("rest").alias(f"rest_{side}"))
            pairs = pairs.join(broadcast_if_small(own), f"id_{side}")
        return pairs.where(near)

    union = F.col("v_a") + F.col("v_b") - F.col("c")
    most = F.col("c") + F.greatest("rest_a", "rest_b")
    candidates = with_sizes(all_pair_products(sized.select("id", "term", F.lit(1).alias("tf")))).where(
        most >= (F.col("v_a") + F.col("v_b") - most) * t_lit
    )
    compared = materialize(candidates.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct(), "candidates")
    products = all_pair_products(vocab.join(broadcast_if_small(compared), "id", "left_semi").select("id", "term", F.lit(1).alias("tf")))
    return with_sizes(products).where(F.col("c") >= union * t_lit).select(
        F.col("id_a").alias("first_a"), F.col("id_b").alias("first_b"), (F.col("c").cast("double") / union.cast("double")).alias("jaccard")
    )


def simhash(tf: DataFrame, id_col: str = "book_id", bits: int = HSH.SIGNATURE_BITS) -> DataFrame:
    """One SimHash signature per document from count-weighted term hashes.

    All ``bits`` votes are sums in one aggregate, combined map-side.
    """
    hashed = tf.select(F.col(id_col), F.col("tf"), HSH.term_hash(F.col("term")).alias("h"))
    votes = [F.sum(HSH.signed_vote(F.col("h"), F.col("tf"), j)).alias(f"w{j}") for j in range(bits)]
    summed = hashed.groupBy(id_col).agg(*votes)
    return summed.select(id_col, HSH.assemble_signature([F.col(f"w{j}") for j in range(bits)]).alias("signature"))


def simhash_near_pairs(signatures: DataFrame, max_distance: int = 3, id_col: str = "book_id",
                       bits: int = HSH.SIGNATURE_BITS) -> DataFrame:
    """All pairs id_a < id_b whose signatures differ in at most ``max_distance`` bits.

    Signatures are cut into ``max_distance + 1`` bands; by the pigeonhole
    principle a close pair agrees exactly on at least one band, so an
    equi-join on (band, value) finds every candidate. Only different signatures are
    compared, each two in the first band they share; their documents are paired at the end.
    """
    layout = HSH.band_layout(bits, max_distance + 1)
    documents = materialize(signatures.where("signature is not null").select(F.col(id_col).alias("id"), "signature"), "signatures")
    bands = F.array(*[HSH.band(F.col("signature"), s, w) for s, w in layout])
    different = documents.select("signature").distinct().select(F.col("signature").alias("id"), bands.alias("bands"))
    exploded = different.select("id", "bands", F.posexplode("bands").alias("band", "value"))
    distance = HSH.hamming(F.col("a.id"), F.col("b.id")).alias("distance")
    first_shared = F.array_position(F.zip_with("a.bands", "b.bands", lambda x, y: x == y), True) == F.col("band") + 1
    close = blocked_pairs(exploded, ["band", "value"]).where(first_shared).select(F.col("a.id").alias("signature_a"), F.col("b.id").alias("signature_b"), distance)
    close = close.where(F.col("distance") <= max_distance)
    for side in "ab":
        close = close.join(documents.select(F.col("signature").alias(f"signature_{side}"), F.col("id").alias(f"id_{side}")), f"signature_{side}")
    equal = blocked_pairs(documents, ["signature"]).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(0).alias("distance"))
    return close.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "distance").unionByName(equal)


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """``(id, component)`` for every node of an undirected edge list; component = smallest id.

    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) link
    every node to the smallest node near it until only stars are left. The number
    of rounds grows with the logarithm of the longest chain, and the loop ends
    only when a round changes nothing. Minima are combined before the shuffle, so
    a node with very many neighbours is never gathered in one task.
    """
    given = reliable_checkpoint(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    links = given.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    before = None
    while True:
        links = reliable_checkpoint(_small_star(_large_star(links)))
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u").cast("long"))).first()
        if after == before:
            break
        before = after
    roots = given.select("u", F.col("u").alias("v")).unionByName(given.select(F.col("v").alias("u"), "v"))
    return links.unionByName(roots).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, itself included."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them; every link runs from larger to smaller."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def pool_term_counts(tf: DataFrame, groups: DataFrame, id_col: str, group_col: str) -> DataFrame:
    """Sum term counts of the documents in each group: ``(group, term, tf)``."""
    return (
        tf.join(groups.select(id_col, group_col), id_col)
        .groupBy(group_col, "term")
        .agg(F.sum("tf").alias("tf"))
    )

