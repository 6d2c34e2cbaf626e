"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. Candidates meet in hash tables whose keys combine a band
of one small collection of minhashes with a band of another: 17 bands on each side
give 289 tables from 102 minhash values, where independent tables would take 1734.

A band that no other document shares cannot lead to a partner, so only shared
bands are combined into keys. Exact copies of a set are merged first. In a table's
bucket each member is compared with five of the bucket's members: those that agree
with the most and with the fewest documents, the first, the last and a random one. A
bucket's work thus grows with its size and not with its square, and similar documents
share some fifty buckets.

All links are confirmed on the full shingle sets. Each document first tries the few
partners it shares the most buckets with; its other candidates are then tried only
where they would join two groups.

In a large bucket some members never meet. All documents of such buckets are searched
exactly: two sets that are similar enough share one of their rarest shingles, so the
documents of different groups are compared wherever they do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtrend.llm.words import LOWER, Words, mix, run_hashes, slices
from simtrend.operators.search import connected_components
from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 17
BAND_ROWS = 3
FIRST_PARTNERS = 4
BLOCK_DOCUMENTS = 1000

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"
SHINGLES = "doc_id long, shingles array<long>"


def near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group ``documents`` (doc_id, text) that are linked directly or through others.

    Returns one row per row: doc_id, n_shingles, component_id (the smallest doc_id
    of the group) and kept (whether the row is that document). Words are lower-cased
    in A-Z. A text of one to four words has one shingle, all of it. Texts without
    words, null ones included, are linked with nothing. Rows that share a doc_id
    count as one document; a row with a null doc_id is kept and has no group.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(rows.mapInArrow(_sketch_texts, SKETCH), "shingle-sketches")
    same = ["n_shingles", "set_a", "set_b"]
    full = sketches.filter("doc_id is not null and n_shingles > 0")
    copies = full.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    chosen = full.join(copies, same).filter("doc_id = first_id").dropDuplicates(["doc_id"])
    members = bucket_members(chosen)
    centres = bucket_centres(members)
    candidates = materialize(candidate_pairs(members, centres, percent), "candidate-pairs")
    unmet = materialize(members.join(centres.filter("unmet"), "bucket").select("doc.doc_id").distinct(), "unmet-ids")
    shingles = shingle_sets(rows, candidates.select(F.explode(F.array("id_a", "id_b")).alias("doc_id")).unionByName(unmet))
    links = materialize(confirm_pairs(shingles, candidates.filter(F.col("rank") <= FIRST_PARTNERS), percent), "first-links")
    group = materialize(connected_components(links), "first-groups")
    rest = candidates.filter((F.col("rank") > FIRST_PARTNERS) & ~F.col("searched"))
    for x in "ab":
        rest = rest.join(group.select(F.col("id").alias(f"id_{x}"), F.col("component").alias(f"group_{x}")), f"id_{x}", "left")
        rest = rest.join(broadcast_if_small(unmet.select(F.col("doc_id").alias(f"id_{x}"), F.lit(True).alias(f"unmet_{x}"))), f"id_{x}", "left")
    apart = F.coalesce("group_a", "id_a") != F.coalesce("group_b", "id_b")
    searched = F.col("unmet_a").isNotNull() & F.col("unmet_b").isNotNull()
    rest = rest.filter(apart & ~searched).select("id_a", "id_b")
    sets = shingles.join(broadcast_if_small(unmet), "doc_id").join(group.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    exact = rare_shingle_pairs(sets.select("doc_id", "shingles", F.coalesce("component", "doc_id").alias("group_id")), percent)
    groups = connected_components(links.unionByName(confirm_pairs(shingles, rest.unionByName(exact), percent)))
    grouped = copies.join(groups, copies["first_id"] == groups["id"], "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return sketches.join(grouped, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stand for their groups, all columns kept; rows with a null doc_id stay."""
    dropped = materialize(near_duplicates(documents).filter("not kept").select("doc_id"), "near-duplicate-ids")
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*documents.columns)


def bucket_members(sketches: DataFrame) -> DataFrame:
    """The documents (doc) of each bucket, one bucket for each key of two bands that others share."""
    band = sketches.select("doc_id", "n_shingles", F.lit(0).alias("side"), F.explode("left").alias("band")).unionByName(
        sketches.select("doc_id", "n_shingles", F.lit(1).alias("side"), F.explode("right").alias("band"))
    )
    shared = band.groupBy("band").agg(F.count("*").alias("holders")).filter("holders > 1")
    bands_of = (
        band.join(shared, "band")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.collect_list(F.when(F.col("side") == 0, F.col("band"))).alias("left"),
            F.collect_list(F.when(F.col("side") == 1, F.col("band"))).alias("right"),
            F.sum("holders").alias("agreement"),
        )
    )
    member = bands_of.select("doc_id", "n_shingles", "agreement", "right", F.explode("left").alias("a")).select(
        F.struct("agreement", "doc_id", "n_shingles").alias("doc"), "a", F.explode("right").alias("b")
    )
    return materialize(member.select(F.xxhash64("a", "b").alias("bucket"), "doc"), "buckets")


def bucket_centres(members: DataFrame) -> DataFrame:
    """The members that all others of a bucket are compared with; ``unmet`` tells whether that leaves out pairs."""
    by_id = F.struct("doc.doc_id", "doc.agreement", "doc.n_shingles")
    by_chance = F.struct(F.xxhash64("bucket", "doc.doc_id"), "doc.doc_id", "doc.n_shingles")
    chosen = {"most": F.max("doc"), "fewest": F.min("doc"), "first": F.min(by_id), "last": F.max(by_id), "any": F.min(by_chance)}
    centre = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"), *(x.alias(name) for name, x in chosen.items()))
        .filter("members > 1")
        .select(
            "bucket",
            "members",
            F.array_distinct(
                F.array(*(F.struct(F.col(f"{x}.doc_id").alias("id"), F.col(f"{x}.n_shingles").alias("n")) for x in chosen))
            ).alias("centres"),
        )
    )
    return materialize(centre.select("bucket", "centres", (F.col("members") > F.size("centres") + 1).alias("unmet")), "bucket-centres")


def candidate_pairs(members: DataFrame, centres: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Pairs (id_a, id_b) of a bucket's members and its centres whose set sizes allow a link.

    ``rank`` orders the partners of id_a, at most five for each of its 289 keys, by
    how many buckets they share. ``searched`` pairs share a bucket that leaves out
    others, so both documents are in the exact search.
    """
    pair = members.join(centres, "bucket").select("doc", "unmet", F.explode("centres").alias("other"))
    near = F.least("doc.n_shingles", "other.n") * 100 >= F.greatest("doc.n_shingles", "other.n") * percent
    partner = (
        pair.filter((F.col("doc.doc_id") != F.col("other.id")) & near)
        .groupBy(F.col("doc.doc_id").alias("id_a"), F.col("other.id").alias("id_b"))
        .agg(F.count("*").alias("buckets"), F.max("unmet").alias("searched"))
    )
    rank = F.row_number().over(Window.partitionBy("id_a").orderBy(F.desc("buckets"), "id_b"))
    return partner.select("id_a", "id_b", "searched", rank.alias("rank"))


def rare_shingle_pairs(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Pairs (id_a, id_b) of different groups, with every pair of ``sets`` (doc_id, shingles, group_id) that can be linked.

    With all shingles in one order, rarest first, linked sets share one near their
    beginnings. Its places there limit what the sets can have in common. The group
    with the most documents of a shingle is not compared with itself, and the
    documents of a frequent shingle are dealt into blocks.
    """
    each = sets.select("doc_id", "group_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = (
        each.join(shared, "shingle")
        .groupBy("doc_id", "group_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
        .withColumn("alone", F.col("n") - F.size("common"))
    )
    begin = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")
    rare = ordered.select("doc_id", "group_id", "n", "alone", F.posexplode(F.slice("common", 1, F.greatest(begin, F.lit(0)).cast("int"))))
    rare = materialize(
        rare.select("doc_id", "group_id", "n", (F.col("alone") + F.col("pos")).alias("place"), F.col("col.shingle").alias("shingle")),
        "rare-shingles",
    )
    largest = (
        rare.groupBy("shingle", "group_id")
        .agg(F.count("*").alias("documents"))
        .groupBy("shingle")
        .agg(F.max(F.struct("documents", "group_id"))["group_id"].alias("largest"), F.sum("documents").alias("documents"), F.count("*").alias("groups"))
        .filter("groups > 1")
        .select("shingle", "largest", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))
    )
    held = rare.join(largest, "shingle").withColumn("outside", F.col("group_id") != F.col("largest"))
    doc = F.struct("doc_id", "group_id", "n", "place", "outside")
    a = held.filter("outside").select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), doc.alias("a"))
    b = held.select("shingle", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), doc.alias("b"))
    once = ~F.col("b.outside") | (F.col("a.doc_id") < F.col("b.doc_id"))
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    enough = most * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    same = (a["shingle"] == b["shingle"]) & (a["block"] == b["block"])
    pairs = a.join(b, same & (F.col("a.group_id") != F.col("b.group_id")) & once & enough)
    return pairs.select(F.col("a.doc_id").alias("id_a"), F.col("b.doc_id").alias("id_b")).distinct()


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets (doc_id, shingles) of all documents in ``ids``."""
    wanted = materialize(ids.distinct(), "candidate-ids")
    texts = documents.join(broadcast_if_small(wanted), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_shingle_texts, SHINGLES).dropDuplicates(["doc_id"]), "candidate-shingles")


def confirm_pairs(shingles: DataFrame, pairs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity, each once."""
    once = pairs.select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()
    side = [shingles.select(F.col("doc_id").alias(f"id_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return once.join(side[0], "id_a").join(side[1], "id_b").filter(common * 100 >= union * percent).select("id_a", "id_b")


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of all texts in a row, sorted in each, and where each text's begin."""
    words = Words(texts)
    hashes = words.hashes(LOWER)
    runs, begins = words.runs(hashes, SHINGLE_WORDS)
    owner = words.text_of()[begins]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == size)
        runs = np.append(runs, run_hashes(hashes, size)[words.first[short]] + np.uint64(size) if len(short) else runs[:0])
        owner = np.append(owner, short)
    order = np.argsort(owner, kind="stable")
    runs, first = runs[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[first[:-1][first[:-1] < first[1:]]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[first]


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and minhash bands of each text's shingle set."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 1 << 31, 2 * BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 1 << 32, len(factors), np.uint32)
    for batch in batches:
        for part in slices(batch):
            shingles, first = _shingle_sets(part.column("text"))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((len(sizes), 2 * BANDS), np.uint64)
            if len(full):
                starts = first[:-1][full]
                sums[0, full] = np.add.reduceat(shingles, starts)
                sums[1, full] = np.bitwise_xor.reduceat(mix(shingles), starts)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(2 * BANDS):
                    band = np.full(len(full), i, np.uint64)
                    for j in range(i * BAND_ROWS, (i + 1) * BAND_ROWS):
                        least = np.minimum.reduceat((short ^ offsets[j]) * factors[j], starts)
                        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + least)
                    bands[full, i] = band
            lists = [_lists(bands[:, i : i + BANDS]) for i in (0, BANDS)]
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(x.view(np.int64)) for x in sums), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])


def _lists(values: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))


def _shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            shingles, first = _shingle_sets(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
