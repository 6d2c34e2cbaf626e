"""Tokenizers against hand-worked lines, including separators, tabs and odd characters."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from simtrend.functions.tokens import TOKENIZERS, legacy_tokens, regex_terms, standard_tokens
from simtrend.operators.terms import term_frequency, tokenize

# Made-up lines, each with its legacy tokens.
LEGACY_CASES = [
    ("a b", ["a", "b"]),
    ("a, b", ["a", "b"]),
    ('a," b', ["a", "", "b"]),
    ("a     b", ["a", "", "", "b"]),
    ('"a', ["", "a"]),
    ("   a", ["", "", "a"]),
    ("a...", ["a"]),
    ("", [""]),
    ("...", []),
    ("don't", ["don", "t"]),
    ("The the", ["The", "the"]),
    ("a\tb", ["a\tb"]),
    ("a—b，c", ["a—b，c"]),
    ("   ", []),
    ("a ", ["a"]),
    ("﻿Start", ["﻿Start"]),
]


def _apply(spark, fn, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("t")).orderBy("i").collect()
    return [list(r.t) for r in rows]


def test_legacy_tokens_match_hand_worked_cases(spark):
    got = _apply(spark, legacy_tokens, [c[0] for c in LEGACY_CASES])
    assert got == [c[1] for c in LEGACY_CASES]


def test_standard_tokens_never_empty_and_split_on_tabs(spark):
    lines = [c[0] for c in LEGACY_CASES]
    got = _apply(spark, standard_tokens, lines)
    for line, (legacy_line, legacy), tokens in zip(lines, LEGACY_CASES, got):
        assert all(tokens), line
        if "\t" not in line:
            assert tokens == [t for t in legacy if t], line
    assert _apply(spark, standard_tokens, ["a\tb\u000bc\fd\re\nf"]) == [["a", "b", "c", "d", "e", "f"]]
    # No-break spaces, curly quotes and em-dashes stay inside tokens.
    assert _apply(spark, standard_tokens, ["x y “q” a—b"]) == [["x y", "“q”", "a—b"]]


@pytest.mark.parametrize(
    "line, terms",
    [
        ("Don't", ["don", "t"]),
        ("ren-ka", ["ren", "ka"]),
        ("Élan 42nd ÜBER", ["élan", "42nd", "über"]),
        ("a_b", ["a", "b"]),
        ("ΟΔΟΣ İstanbul", ["οδοσ", "istanbul"]),
        ("", []),
    ],
)
def test_regex_terms(spark, line, terms):
    assert _apply(spark, regex_terms, [line]) == [terms]


@pytest.mark.parametrize("tokenizer", ["standard", "legacy"])
def test_words_are_counted_before_they_become_rows(spark, tokenizer):
    # Made-up lines of separators and letters.
    pick = random.Random(5)
    lines = [(pick.randrange(4) or None, "".join(pick.choices(" ,-ab\té“\n", k=pick.randrange(12)))) for _ in range(3000)]
    docs = spark.createDataFrame([*lines, (1, None), (2, ""), (3, "  ")], "book_id long, value string")
    counts = term_frequency(docs, "book_id", "value", tokenizer)
    expected = tokenize(docs, "book_id", "value", TOKENIZERS[tokenizer]).groupBy("book_id", "term").count()
    assert Counter(map(tuple, counts.collect())) == Counter(map(tuple, expected.collect()))
    assert "Generate" not in counts._jdf.queryExecution().toString()  # no row for each token
