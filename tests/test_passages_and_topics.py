"""Shared passages against a plain search, and topics of books from two vocabularies; all texts are made up."""

import random

import pytest

from simtrend.operators import matching, passages, topics
from simtrend.operators.topics import learn_topics, topic_report
from simtrend.runtime import materialize

LINES = "book_id long, line_no long, value string"


def plain_passages(a, b, least):
    found = set()
    for i in range(len(a)):
        for j in range(len(b)):
            if a[i][1] == b[j][1] and not (i and j and a[i - 1][1] == b[j - 1][1]):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n][1] == b[j + n][1]:
                    n += 1
                if n >= least:
                    found.add((a[i][0], a[i + n - 1][0], b[j][0], b[j + n - 1][0], n))
    return found


def check(spark, books, least=3):
    rows = [(book, 2 * i + 1, line) for book, lines in books.items() for i, line in enumerate(lines)]
    requests = [(i * 10 + j, a, b) for i, a in enumerate(books) for j, b in enumerate(books)] + [(999, 1, 12345), (998, 1, 2)]
    frame = spark.createDataFrame(requests, "request_id long, book_a long, book_b long")
    rows = passages.shared_passages(frame, spark.createDataFrame(rows, LINES), least).collect()
    found = {}
    for request, *passage in rows:
        found.setdefault(request, []).append(tuple(passage))
    worded = {book: [(2 * i + 1, tuple(x.replace(",", " ").split())) for i, x in enumerate(lines) if x.strip(" ,")] for book, lines in books.items()}
    for request, a, b in requests:
        expected = plain_passages(worded.get(a, []), worded.get(b, []), least)
        assert sorted(found.get(request, [])) == sorted(expected)


def test_passages_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(passages, "LINE_BLOCK", 7)
    monkeypatch.setattr(passages, "SEED_BLOCK", 3)
    rng = random.Random(2)
    base = [rng.choice(["a b", "a, b", "c", "", " , ", "d e f", "g"]) for _ in range(60)]
    books = {1: base, 2: base[:25] + ["new line"] + base[26:], 3: [rng.choice("abcg") for _ in range(40)], 4: ["g"] * 30, 5: ["a b"], 6: [""]}
    check(spark, books)
    check(spark, {1: base, 2: base[30:] + base[:30]}, least=1)


def test_topics_separate_two_vocabularies(spark):
    rng = random.Random(3)
    rows = []
    for book in range(12):
        for term in rng.sample(range(40), 25):
            rows.append((book, f"{'sea' if book % 2 else 'hill'}{term}", rng.randint(1, 9)))
    tf = spark.createDataFrame(rows, "book_id long, term string, tf long")
    books, terms = learn_topics(tf, topics=2, rounds=8)
    mixes = {x.book_id: x.mix for x in books.collect()}
    first = mixes[0].index(max(mixes[0]))
    assert all(abs(sum(x) - 1) < 1e-9 for x in mixes.values())
    assert all(mix[first if book % 2 == 0 else 1 - first] > 0.99 for book, mix in mixes.items())
    assert all(abs(sum(x.shares[i] for x in terms.collect()) - 1) < 1e-9 for i in range(2))
    report = topic_report(tf, topics=2, rounds=8).collect()
    assert len(report) == 24 and all(len({x[:3] for x in row.terms}) == 1 for row in report)


def test_topics_of_nothing(spark):
    assert topic_report(spark.createDataFrame([], "book_id long, term string, tf long")).count() == 0


def test_topics_do_not_depend_on_slices(spark, monkeypatch):
    rng = random.Random(4)
    counts = {(book, f"w{rng.randrange(60)}"): rng.randint(1, 9) for book in range(20) for _ in range(25)}
    tf = spark.createDataFrame([(*key, n) for key, n in counts.items()], "book_id long, term string, tf long")
    results = []
    for size in (1_000_000, 30):
        monkeypatch.setattr(matching, "COUNTS_PER_SLICE", size)
        monkeypatch.setattr(matching, "ROWS_AT_ONCE", size)
        books, terms = learn_topics(tf, topics=3, rounds=2)
        results.append({r[0]: list(r[1]) for r in books.collect() + terms.collect()})
    assert results[0].keys() == results[1].keys() == {x for key in counts for x in key}
    assert all(results[0][x] == pytest.approx(results[1][x]) for x in results[0])


def test_counts_are_packed_once_for_all_steps(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(topics, "materialize", lambda df, name: plans.append((name, df._jdf.queryExecution().toString())) or materialize(df, name))
    tf = spark.createDataFrame([(b, f"w{t}", 1 + b * t % 3) for b in range(6) for t in range(9)], "book_id long, term string, tf long")
    learn_topics(tf, topics=2, rounds=1)
    fits = [plan for name, plan in plans if name == "topic-fit"]
    assert len(fits) == 2 and not any("Join" in plan for plan in fits)
