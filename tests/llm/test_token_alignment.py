"""Token alignment against pairs found one by one; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from simtrend.llm.perfect_hash import PerfectHash, bucket_of, build_bucket
from simtrend.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, align_documents, byte_values

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_VOCABULARY, PIECE_MODEL)]


def made_up_texts():
    rng = random.Random(4)
    parts = ["word", "Étude", " ", "  ", "\n", "\t", ".", "'s", "1234", "漢字", "🙂", "\x00", " ", "　", "<|endoftext|>", "<s>", "<0x41>", "ﬁ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    return [*texts, None, "", " ", "a ", " a", "a▁b", "▁", texts[0], "long words here " * 4000]


def aligned(text, byte_level, pieces):
    """Tokens of both sides with their byte ranges, or none if a side changes the text."""
    if not text:
        return [], []
    value = byte_values()
    a = [(i, bytes(value[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    sides = []
    for side in (a, b):
        end, ranges = 0, []
        for i, x in side:
            ranges.append((i, end, end + len(x)))
            end += len(x)
        sides.append(ranges)
    return tuple(sides)


@pytest.mark.parametrize("table_pairs", [1_000_000, 20, 0])
def test_alignment_equals_a_plain_one(spark, table_pairs):
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    texts = made_up_texts()
    table = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, row_id int").repartition(3)
    links, groups, sizes = {}, {}, {}
    for i, text in enumerate(texts):
        a, b = aligned(text, byte_level, pieces)
        own, j = [], 0
        for x, start, end in a:
            while j < len(b) and b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                own.append((x, b[k][0]))
                k += 1
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        parts = [[",".join(str(x) for x, s, e in side if low <= s and e <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)] \
            if len(a) < 500 else None
        links[i], sizes[i] = own, (len(a), len(b), len(cuts))
        groups[i] = parts and hashlib.sha256(";".join("|".join(x) for x in parts).encode()).hexdigest()
    counts = Counter(x for own in links.values() for x in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = align_documents(table, *FILES, table_pairs=table_pairs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = links[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (*sizes[row.doc_id], len(own))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own))
        if sizes[row.doc_id][0] < 500:
            assert row.groups_sha256 == (groups[row.doc_id] if own else "")


def test_perfect_hash_numbers_all_keys_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 50, 30_000))
    present, others = keys[::2], keys[1::2]
    buckets = {}
    for bucket in np.unique(bucket_of(present)).tolist():
        own = present[bucket_of(present) == bucket]
        sizes, slots, order = build_bucket(own)
        buckets[bucket] = sizes, slots, own[order]
    numbers = PerfectHash(buckets)
    found = numbers.find(present)
    assert sorted(found.tolist()) == list(range(len(present)))
    assert (numbers.keys[found] == present).all()
    assert (numbers.find(others) == -1).all()


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
