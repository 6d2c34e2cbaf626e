"""The prefix tree of conversations: where they share their first turns, and what that saves.

Each different sequence of first turns is a node, and the conversations that start
with it are its members. A node is named by its smallest member and its depth, which
also lead to its text: the last of the first ``depth`` turns of that conversation.

Totals over subtrees come from parallel tree contraction. Each round rakes all leaves
into their parents, then compresses chains: of nodes with a single child, every second one
is spliced out, as a binary digit of the depths tells. Long chains thus shrink by half a
round, and the number of rounds grows with the logarithm of the depth.
Spliced nodes get their totals afterwards, by doubling the steps that lead to a raked node.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simtrend.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
ID_BLOCK = 1 << 16


class Trie(NamedTuple):
    """``nodes`` of the tree, and for each conversation the node where it ends (conv_id, node_conv_id, depth)."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; turns of equal number keep an order that
    depends on their contents alone, so repeated rows are turns of their own. A null
    role or text counts as empty. ``conversations`` may list further conv_ids, which
    have no turns if ``turns`` lacks them. Rows without a conv_id are left out.

    Each node has conv_id (its smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (nodes without children in its
    subtree, itself included) and saved_tokens: what the subtree's shared turns would
    cost again without sharing, in words.
    """
    filled = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    hashed = filled.select("conv_id", "turn", F.xxhash64("role", "text").alias("content"),
                           F.xxhash64("text", F.lit("|"), "role").alias("check"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    every = filled.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    start = every.distinct().select("conv_id", *(F.lit(0).cast("long").alias(x) for x in ("depth", "prefix", "prefix_check", "before", "before_check", "words")))
    prefixes = materialize(start.unionByName(_prefixes(hashed)), "conversation-prefixes")
    prefix = ["depth", "prefix", "prefix_check"]
    grouped = materialize(
        prefixes.groupBy(*prefix).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(x).alias(x) for x in ("before", "before_check", "words"))
        ),
        "conversation-nodes",
    )
    parent = grouped.select(
        (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("before"), F.col("prefix_check").alias("before_check"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    linked = grouped.join(parent.hint("merge"), ["depth", "before", "before_check"], "left").select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "n_convs",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = linked.join(children.hint("merge"), "node", "left").fillna({"n_children": 0})
    nodes = materialize(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")), "conversation-tree")
    totals = subtree_totals(nodes.select("node", "parent", "leaf", "saved"), ["leaf", "saved"])
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("last")).select("conv_id", "last.*")
    return Trie(
        nodes.select("node", "parent", "n_convs", "n_children").join(totals.hint("merge"), "node").select(
            "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children",
            F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        ),
        last.join(grouped.select(*prefix, F.col("conv_id").alias("node_conv_id")).hint("merge"), prefix).select("conv_id", "node_conv_id", "depth"),
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, two hashes of the sequence up to it and up to the turn before.

    The hash of a sequence combines one hash for each of its turns and their places. Conversations
    may be cut anywhere between tasks: turns are counted and combined within each range of the
    sorted table, and what the ranges before hold is added.
    """
    sorted_rows = turns.repartitionByRange("conv_id", "turn", "content", "check")
    ranged = materialize(sorted_rows.withColumn("part", F.spark_partition_id()), "conversation-ranges")
    part = Window.partitionBy("conv_id", "part").orderBy("turn", "content", "check")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def from_earlier(rows: DataFrame, **sums: Column) -> DataFrame:
        each = rows.groupBy("conv_id", "part").agg(*(x.alias(name) for name, x in sums.items()))
        combine = {name: F.sum(name) if name == "turns_before" else F.bit_xor(name) for name in sums}
        held = each.select("conv_id", "part", *(F.coalesce(x.over(earlier), F.lit(0)).alias(name) for name, x in combine.items()))
        return rows.join(held.hint("merge"), ["conv_id", "part"])

    placed = from_earlier(ranged, turns_before=F.count("*")).withColumn("depth", F.col("turns_before") + F.row_number().over(part))
    own = placed.withColumn("own", F.xxhash64("depth", "content", "check")).withColumn("own_check", F.xxhash64("check", "depth", "content"))
    by_depth = Window.partitionBy("conv_id", "part").orderBy("depth")
    both = from_earlier(own, held=F.bit_xor("own"), held_check=F.bit_xor("own_check"))
    for name, x, held in (("prefix", "own", "held"), ("prefix_check", "own_check", "held_check")):
        both = both.withColumn(name, F.bit_xor(x).over(by_depth).bitwiseXOR(F.col(held)))
    return both.select(
        "conv_id", "depth", "prefix", "prefix_check",
        F.col("prefix").bitwiseXOR(F.col("own")).alias("before"),
        F.col("prefix_check").bitwiseXOR(F.col("own_check")).alias("before_check"),
        "words",
    )


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of each node of ``tree`` (node, parent, *values); roots have a null parent.

    ``node`` and ``parent`` are structs with a field ``depth``. Joins are merge joins, as the
    broadcast tables of many rounds would pile up on the driver. ``extra_*`` is what a node adds to its parent's total besides its own: the values
    of nodes that were spliced out between them.
    """
    extra = [f"extra_{x}" for x in values]
    kids = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    live = tree.join(kids.hint("merge"), "node", "left").fillna({"kids": 0}).select("node", "parent", "kids", *values, *(F.lit(0).cast("long").alias(x) for x in extra))
    live = step = materialize(live, "contraction")
    digits = (live.agg(F.max("node.depth")).first()[0] or 1).bit_length()
    raked, spliced = [], []
    while not step.isEmpty():
        leaves = live.filter("kids = 0")
        raked.append(leaves.select("node", *values))
        gone = leaves.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *(F.sum(F.col(x) + F.col(y)).alias(f"gone_{x}") for x, y in zip(values, extra))
        )
        rest = live.filter("kids > 0").join(gone.hint("merge"), "node", "left").select(
            "node", "parent", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *((F.col(x) + F.coalesce(f"gone_{x}", F.lit(0))).alias(x) for x in values), *extra,
            (F.shiftright("node.depth", (len(raked) - 1) % digits) % 2 == 1).alias("second"),
        ).withColumn("picked", F.expr("kids = 1 and parent is not null and second"))
        # A picked node goes unless its only child is picked too; the child then hangs below its grandparent.
        above = rest.filter("picked").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent"),
            *((F.col(x) + F.col(y)).alias(f"above_{x}") for x, y in zip(values, extra)), *(F.col(x).alias(f"own_{x}") for x in values),
        )
        step = rest.join(above.withColumn("picked", F.lit(False)).hint("merge"), ["parent", "picked"], "left")
        step = materialize(step, "contraction")
        out = step.filter("grandparent is not null")
        spliced.append(out.select(F.col("parent").alias("node"), F.col("node").alias("next"), *((F.col(f"own_{x}") + F.col(y)).alias(x) for x, y in zip(values, extra))))
        live = step.join(out.select(F.col("parent").alias("node")).hint("merge"), "node", "left_anti").select(
            "node", F.coalesce("grandparent", "parent").alias("parent"), "kids", *values,
            *((F.col(y) + F.coalesce(f"above_{x}", F.lit(0))).alias(y) for x, y in zip(values, extra)),
        )
    if not raked:
        return tree.select("node", *values)
    done = reduce(DataFrame.unionByName, raked)
    steps = reduce(DataFrame.unionByName, spliced)
    # Each doubling lets a step lead twice as far; a chain of steps is no longer than the rounds.
    for _ in range(math.ceil(math.log2(len(spliced) + 1))):
        steps = materialize(steps, "contraction-steps")
        far = steps.select(F.col("node").alias("next"), F.col("next").alias("after"), *(F.col(x).alias(f"far_{x}") for x in values))
        steps = steps.join(far.hint("merge"), "next", "left").select(
            "node", F.coalesce("after", "next").alias("next"), *((F.col(x) + F.coalesce(f"far_{x}", F.lit(0))).alias(x) for x in values)
        )
    ends = done.select(F.col("node").alias("next"), *(F.col(x).alias(f"end_{x}") for x in values))
    return done.unionByName(steps.join(ends.hint("merge"), "next").select("node", *((F.col(x) + F.col(f"end_{x}")).alias(x) for x in values)))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node (conv_id, depth) where conversations end, the SHA-256 of their ids: rising, joined by commas.

    Ids are joined in blocks of bounded size, and the digest reads the blocks of a node one by one.
    """
    node = ["node_conv_id", "depth"]
    blocks = ends.groupBy(*node, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, value = None, None
        for batch in batches:
            done = []
            for key_id, depth, ids in zip(*(batch.column(x).to_pylist() for x in (*node, "ids"))):
                if (key_id, depth) == current:
                    value.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, value.hexdigest()))
                    current, value = (key_id, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*current, value.hexdigest())] if current else [])

    return blocks.repartition(*node).sortWithinPartitions(*node, "block").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["conv_id", "depth", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree, each with the digest of the conversations that end there."""
    trie = conversation_trie(turns, conversations)
    digests = end_digests(trie.ends)
    nodes = trie.nodes.join(digests.hint("merge"), ["conv_id", "depth"], "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
