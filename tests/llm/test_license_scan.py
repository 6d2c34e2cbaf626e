"""Licence notices against a plain search; all texts are made up around public notices."""

import random
import re


from simtrend.llm.license_scan import SuffixAutomaton, scan_licenses
from simtrend.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def test_matching_statistics_equal_a_plain_search():
    rng = random.Random(5)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(8)]
    runs = {tuple(x[i:j]) for x in sequences for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
    automaton = SuffixAutomaton(sequences)
    text = rng.choices(range(4), k=300)
    for end, (state, length) in enumerate(automaton.statistics(text), 1):
        assert length == max([n for n in range(1, end + 1) if tuple(text[end - n : end]) in runs], default=0)
        places = {(i, j) for i, x in enumerate(sequences) for j in range(length, len(x) + 1) if x[j - length : j] == text[end - length : end]}
        assert length == 0 or set(automaton.places[state]) == places


def test_phrases_and_notices(spark):
    rng = random.Random(6)
    filler = "the of license mit general apache public gnu work licensed under to é ß 版".split()
    texts = [" ".join(rng.choices(filler, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", " \n", "The MIT\n  License.mit-license", "submit license", "mit licensé", "x " * 30_000 + "Apache License"]
    notices = {label: f"Made up. {text.upper()} End." for label, text in NOTICES.items()}
    rows = list(enumerate([*texts, *notices.values()])) + [(None, "mit license"), (3, texts[3])]
    table = spark.createDataFrame([(i, x, 1) for i, x in rows], "doc_id long, text string, spans int")
    found = scan_licenses(table).collect()
    assert sorted((x.doc_id is not None, x.doc_id) for x in found) == sorted((i is not None, i) for i, _ in rows)
    plain = dict(rows)
    for row in found:
        words = lower_words(plain[row.doc_id])
        places = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((x.label, x.word) for x in row.phrases) == sorted(places)
    by_id = {x.doc_id: x for x in found}
    for i, (label, text) in enumerate(notices.items(), len(texts)):
        (span,) = by_id[i].spans
        assert (span.label, span.first_word, span.share) == (label, 2, 1.0)
        assert span.end_word == len(lower_words(text)) - 1


def test_changed_notice_is_one_span(spark):
    words = lower_words(NOTICES["bsd"])
    for i in range(10, len(words), 25):
        words[i] = "otherwise"
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:12]))], "doc_id long, text string")
    changed, short = scan_licenses(table).orderBy("doc_id").collect()
    assert [x.label for x in changed.spans] == ["bsd"] and 0.8 < changed.spans[0].share < 1
    assert short.spans == []


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
