"""Property tests: random made-up corpora scored by Spark against a plain-Python brute force."""

import itertools
import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simtrend.functions import measures as M
from simtrend.operators.pairs import pair_statistics
from simtrend.operators.terms import term_frequency

PUNCT = ",.;:?!-()\"'`"


def java_split_legacy(line: str) -> list[str]:
    """The legacy tokenizer written the plain way: replace, collapse once, Java-style split."""
    for ch in PUNCT:
        line = line.replace(ch, " ")
    line = line.replace("  ", " ")
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def standard_split(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f\v,.;:?!\-()\"'`]+", line) if t]


def brute_scores(a: Counter, b: Counter) -> dict:
    shared = a.keys() & b.keys()
    c = len(shared)
    e = sum(1 for t in shared if a[t] == b[t])
    dot = sum(a[t] * b[t] for t in shared)
    va, vb = len(a), len(b)
    qa, qb = sum(x * x for x in a.values()), sum(x * x for x in b.values())
    ha, hb = sum(1 for x in a.values() if x == 1), sum(1 for x in b.values() if x == 1)
    hab = sum(1 for t in shared if a[t] == 1 and b[t] == 1)

    def div(x, y):
        return None if y == 0 or x is None or y is None else x / y

    cos = div(dot, math.sqrt(qa * qb))
    legacy_j = div(100 * e, va + vb)
    factor = div(div(c, sum((a[t] == 1) + (b[t] == 1) for t in shared)), div(va + vb, ha + hb))
    return {
        "legacy_jaccard": legacy_j,
        "legacy_cosine_distance": None if cos is None else 100 * (1 - cos),
        "legacy_reciprocal_cosine": div(100 * hab, math.sqrt(ha * hb)),
        "legacy_harmonic_jaccard": None if legacy_j is None or factor is None else legacy_j * factor,
        "jaccard": div(c, va + vb - c),
        "cosine": cos,
    }


# Made-up texts from a tiny alphabet, so that words repeat and pairs share terms.
line = st.text(alphabet="ab c,.-'\t", max_size=12)
doc = st.lists(line, min_size=0, max_size=4)
corpus = st.lists(doc, min_size=2, max_size=6)


def _close(x, y):
    if x is None or y is None:
        return x is None and y is None
    return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(corpus)
def test_scores_match_brute_force(spark, docs):
    rows = [(i, n, text) for i, lines in enumerate(docs) for n, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "book_id long, line_no long, value string").repartition(3)
    pairs = list(itertools.combinations_with_replacement(range(len(docs)), 2))
    requests = spark.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)] + [(1000 + k, b, a) for k, (a, b) in enumerate(pairs)],
        "request_id long, book_a long, book_b long",
    )
    for tokenizer, split in (("legacy", java_split_legacy), ("standard", standard_split)):
        counts = [Counter(t for text in lines for t in split(text)) for lines in docs]
        tf = term_frequency(df, "book_id", "value", tokenizer)
        got_tf = {(r.book_id, r.term): r.tf for r in tf.collect()}
        want_tf = {(i, t): n for i, c in enumerate(counts) for t, n in c.items()}
        assert got_tf == want_tf
        stats = pair_statistics(requests, tf)
        cols = {
            "legacy_jaccard": M.legacy_jaccard(), "legacy_cosine_distance": M.legacy_cosine_distance(),
            "legacy_reciprocal_cosine": M.legacy_reciprocal_cosine(),
            "legacy_harmonic_jaccard": M.legacy_harmonic_jaccard(), "jaccard": M.jaccard(), "cosine": M.cosine(),
        }
        got = {r.request_id: r for r in stats.select("request_id", *[c.alias(k) for k, c in cols.items()]).collect()}
        for k, (a, b) in enumerate(pairs):
            want = brute_scores(counts[a], counts[b])
            for name in cols:
                assert _close(got[k][name], want[name]), (tokenizer, a, b, name, got[k][name], want[name])
                # Reversed requests get the same scores.
                assert _close(got[1000 + k][name], got[k][name])
            if a == b and counts[a]:
                assert got[k]["jaccard"] == 1 and _close(got[k]["cosine"], 1.0)
            j = got[k]["legacy_jaccard"]
            assert j is None or j <= 50 + 1e-9


def java_legacy_fields(line: str) -> list[str]:
    """Legacy station split the plain way: Java trim, triple then double spaces, Java split."""
    start, end = 0, len(line)
    while start < end and ord(line[start]) <= 0x20:
        start += 1
    while end > start and ord(line[end - 1]) <= 0x20:
        end -= 1
    text = line[start:end].replace("   ", " ").replace("  ", " ")
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up station-like lines: digits, signs, dots, spaces, tabs and a stray letter.
station_line = st.text(alphabet="0123456789 .-\t9x", max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(station_line, min_size=1, max_size=40))
def test_station_field_splits_match_plain_python(spark, lines):
    from simtrend.functions.station_fields import legacy_fields, standard_fields

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", legacy_fields(F.col("line")).alias("l"), standard_fields(F.col("line")).alias("s")).collect()
    got = {r.i: (list(r.l), list(r.s)) for r in rows}
    for i, line in enumerate(lines):
        assert got[i][0] == java_legacy_fields(line), line
        assert got[i][1] == re.findall(r"[^ \t\n\x0b\f\r]+", line), line
