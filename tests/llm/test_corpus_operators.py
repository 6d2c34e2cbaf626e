"""Operators for training corpora against brute-force versions, on small made-up tables with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from simtrend.llm import (
    chat_format,
    decontamination,
    line_rules,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    toxicity,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, row_key string, spans int, doc int"


def made_up_texts(seed: int = 1) -> list:
    """Invented word salad with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [rng.choice("bdklmnrst") + rng.choice("aeiou") + rng.choice(["", "n", "rt", "é"]) + str(i % 7 or "") for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    for i in range(0, 30, 3):
        changed = texts[i].split()
        changed[len(changed) // 2] = "changed"
        texts += [texts[i], " ".join(changed), texts[i].upper(), " ".join(changed[: len(changed) // 2] * 2)]
    passage = " ".join(rng.choices(words, k=40))
    texts += [f"{x}\n{passage}\t {y}" for x, y in zip(texts[:20], texts[20:40])]
    return [*texts, None, "", " \n\t ", "one", "one", "two\x0bwords", "é é " * 30, "same " * 70, "x" * 50_000, "\n".join(["line a b"] * 9)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"s{i % 2}" if i % 5 else None, "x", 1, 2) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCUMENTS).cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text: str) -> set:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_near_duplicates_link_every_pair_of_a_large_bucket(spark):
    # Invented texts: all are 70% alike and share buckets, but only two and two are 76% alike.
    base = " ".join(f"w{i}" for i in range(204))
    tail = [" ".join(f"p{i // 2}x{j}" for j in range(9)) + " " + " ".join(f"d{i}x{j}" for j in range(33)) for i in range(1600)]
    frame = spark.createDataFrame([(i, f"{base} {x}") for i, x in enumerate(tail)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == {i: i - i % 2 for i in range(1600)}


def test_keep_one_of_each_keeps_all_columns(documents):
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert kept.count() == near_duplicates.near_duplicates(documents).filter("kept").count()


def test_repeated_passages_match_a_scan_in_order(documents, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text)
        left = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                left[at : at + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(word for word, stays in zip(words, left) if stays)
        expected[i] = (len(words), left.count(False), hashlib.sha256(kept.encode()).hexdigest())
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_line_rules_counts(documents, texts):
    got = {r.doc_id: r for r in line_rules.quality_rules(documents).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, lines, seen, repeated = WORD.findall(text), text.split("\n"), set(), set()
        runs = collections.Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        for j in range(len(words) - 2):
            if runs[tuple(words[j : j + 3])] > 1:
                repeated |= {j, j + 1, j + 2}
        twice = sum(bool(WORD.search(x)) and (x in seen or bool(seen.add(x))) for x in lines)
        row = got[i]
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (len(words), twice, len(repeated))
        assert row.word_chars == sum(map(len, words))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_reject_documents_made_of_common_lines(spark):
    menu = "\n".join(f"menu entry number {i} " + " ".join("abcdefgh"[i:]) for i in range(8))
    own = " ".join(f"word{i}" for i in range(120))
    rows = [(i, f"{menu}\n{i}" if i < 30 else f"{own} {i}\n{menu}", "host") for i in range(60)]
    got = {r.doc_id: r for r in line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i].kept for i in range(30)) and all(got[i].kept for i in range(30, 60))


def test_line_rules_limit_does_not_rise_with_the_host(spark):
    # Invented pages: a long footer on 30 of 4,000, and a host whose pages all have 200 copies.
    footer = " ".join(f"footer{i}" for i in range(60))
    own = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(4000)]
    rows = [(i, f"{x}\n{footer}" if i < 30 else x, "large") for i, x in enumerate(own)]
    rows += [(10_000 + i, f"{own[i % 30]}\n{footer}", "copied") for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r.doc_id for r in line_rules.quality_rules(frame).filter("not kept").collect()}
    assert dropped == {i for i, text, _ in rows if footer in text}


def test_line_rules_return_texts_without_common_lines(spark):
    # Invented pages with one menu; it stands twice in each, once in capitals.
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(30)]
    rows = [(i, f"Home  About\n\n{x}\nHOME about\n {i} \n", "host") for i, x in enumerate(own)] + [(99, None, "host"), (98, "a\n\nb", "host")]
    got = {r.doc_id: r.text for r in line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"\n{x}\n {i} \n" for i, x in enumerate(own)} | {99: None, 98: "a\n\nb"}


def base_spans(text: str) -> list[str]:
    """The identifiers by the plain patterns, each kind on its own."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", m) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in re.sub("[^0-9]", "", m[0])][::-1]
        if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in found]


def test_personal_data_spans(spark):
    # Invented addresses and numbers, cut up and joined at random.
    parts = ["a", "1", "25", "256", ".", ".", "@", "-", " ", "+", "_", "(", "é", "😀", "\n", "4111 1111 1111 1111", "x.y@b.c", "1.2.3.4", "+1 (269) 555-3296"]
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(800)] + [(-1, None), (-2, ""), (-3, "1" * 40_000)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "term"] for r in found}
    assert got == {i: base_spans(text or "") for i, text in rows}


def test_terms_beside_one_number_are_personal(spark):
    # An invented person whose name always stands beside an invented number.
    filler = [" ".join(random.Random(i).choices(["lorem", "ipsum", "dolor", "amet", "sit"], k=40)) for i in range(60)]
    rows = [(i, f"{x} Zebulon calls +1 269 555 3296 {x}" if i < 5 else x + " calls") for i, x in enumerate(filler)] + [(99, "ask Zebulon.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(frame).collect()}
    assert clean[99] == "ask [term]."
    assert "[term] calls [phone]" in clean[0] and clean[10] == rows[10][1]


def test_copies_of_a_text_do_not_hide_its_personal_terms(spark):
    # An invented person beside an invented number, in three texts that have ten copies each.
    filler = [" ".join(random.Random(i).choices(["lorem", "ipsum", "dolor", "amet", "sit"], k=40)) for i in range(60)]
    rows = [(i, f"{x} Zebulon calls +1 269 555 3296 {x}" if i % 60 < 3 else x + " calls") for i, x in enumerate(filler * 10)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(("[term] calls [phone]" in clean[i]) == (i % 60 < 3) for i in clean)


def test_token_ids_stay_out_of_the_packed_groups(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    plan = packing.pack_documents(documents, path)._jdf.queryExecution().analyzed().toString()
    groups = [line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line]
    assert groups and not any("ids#" in line for line in groups)


def test_packing_round_trip(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = [r.asDict() for r in packing.pack_documents(documents, path, group_documents=50).collect()]
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        at = 0
        for piece in sorted(by_document[i], key=lambda x: x["start"]):
            own = ids[at : at + piece["length"]]
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            assert piece["ids"] == own
            assert piece["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
            at += piece["length"]
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda x: x["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= packing.SEQUENCE_TOKENS


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 100) for _ in range(300)), reverse=True)
    room, expected = [], []
    for length in lengths:
        at = next((i for i, left in enumerate(room) if left >= length), len(room))
        room += [100] * (at == len(room))
        expected.append((at, 100 - room[at]))
        room[at] -= length
    bins, offsets = packing.first_fit_decreasing(packing.np.array(lengths), 100)
    assert list(zip(bins.tolist(), offsets.tolist())) == expected


def test_decontamination_matches_all_pairs(spark, documents, texts):
    items = [(i, text) for i, text in texts.items() if i % 6 == 0] + [(900, None), (901, "")]
    benchmark = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id long, text string, doc_id int")
    def split(text: str) -> set:
        return shingles(text.lower())

    expected = {
        (i, item) for i, text in texts.items() for item, other in items
        if (wanted := split(other or "")) and 100 * len(wanted & split(text)) >= 75 * len(wanted)
    }
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()} == expected
    assert decontamination.drop_contaminated(documents, benchmark).count() == len(texts) - len({i for i, _ in expected})


def test_contaminated_rows_without_an_id_are_dropped(spark):
    item = "one two three four five six seven eight"
    rows = [(None, f"so {item} then"), (None, "quite another text that is clean"), (None, None), (1, f"{item} nine"), (2, "clean")]
    left = decontamination.drop_contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert sorted(left.collect(), key=str) == sorted([(2, "clean"), (None, rows[1][1]), (None, None)], key=str)


def test_toxicity_on_held_out_rows(spark):
    # Invented insults; the labels follow them.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        toxic = int(rng.random() < 0.3)
        rows.append((i, " ".join(rng.choices(words, k=40) + [rng.choice(["blorgface", "snarkwad"])] * toxic), toxic))
    frame = spark.createDataFrame([*rows, (-1, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.table_model(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scored = frame.withColumn("score", toxicity.score("text", model)).filter(toxicity.held_out() & frame.toxic.isNotNull()).collect()
    assert sum((r.score >= 0.7) == r.toxic for r in scored) > 0.98 * len(scored)
    assert len(model.features) < 5000


def test_url_rules_and_model(spark):
    urls = {
        "HTTP://Www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, None),
        "http://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://telecom/fr/": ("telecom", "/fr/", None, None),
        "no scheme/": ("", "", None, None),
        None: ("", "", None, None),
    }
    spam = [f"http://casino{i}.com/de/win" for i in range(60)] + [f"http://library{i}.com/fr/read" for i in range(60)]
    rows = [(i, url, "x") for i, url in enumerate([*urls, *spam, "http://casino.net/win", "http://library.net/read"])]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict)
    assert [got[i].verdict for i in (len(rows) - 2, len(rows) - 1)] == ["block", "allow"]


def test_chats_recover_hidden_roles(spark):
    # Made-up chat turns; every third role is missing.
    turns = []
    for conv in range(60):
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            text = f"what is {conv} plus {turn}?" if role == "user" else f"It is {conv + turn}. " * 5
            turns.append((conv, turn, None if (conv + turn) % 3 == 0 else role, text))
    turns += [(100, 0, None, "User: hello\nthere\nAI: hi"), (101, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_chats(frame).collect()}
    assert all(got[conv].roles == "uauaua" for conv in range(60))
    assert got[100].chat == "<|user|>\nhello\nthere<|end|>\n<|assistant|>\nhi<|end|>"
    assert got[101].n_turns == 1
