"""The prefix tree of conversations against one built in plain Python; all turns are made up."""

import hashlib
import random
from collections import defaultdict

from simtrend.llm.conversation_trie import trie_report

TURNS = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, children, out = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [out[x] for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        ends = ",".join(str(x) for x in sorted(members[node]) if len(conversations[x]) == len(node))
        out[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(x[5] for x in below) or 1, own + sum(x[6] for x in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda x: x[:2])


def check(spark, conversations, extra_rows=()):
    rows = [(c, i, role or None, text or None, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, *extra_rows], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = trie_report(table, ids).select(*COLUMNS).orderBy("conv_id", "depth").collect()
    assert [tuple(x) for x in found] == plain_trie(conversations)


def test_random_trees(spark):
    rng = random.Random(8)
    conversations = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "b c"])) for _ in range(rng.randint(0, 7))] for c in range(-5, 150)}
    check(spark, conversations, [(None, 0, "user", "without an id", 1)])


def test_long_shared_chain_and_hot_ending(spark):
    long = [("user", f"turn {i}") for i in range(300)]
    conversations = {c: long[:2] for c in range(100, 200)} | {1: long, 2: long[:150] + [("user", "other")], 70_000: long[:2]}
    check(spark, conversations)


def test_equal_and_missing_turn_numbers(spark):
    rows = [(c, turn, "user", text, 0) for c, texts in ((1, "xy"), (2, "yx")) for turn, text in zip((3, 3), texts)]
    rows += [(c, None, "user", "first", 0) for c in (1, 2)]
    nodes = trie_report(spark.createDataFrame(rows, TURNS))
    assert [x.n_convs for x in nodes.orderBy("depth").collect()] == [2, 2, 2, 2]


def test_no_conversations(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).count() == 0
