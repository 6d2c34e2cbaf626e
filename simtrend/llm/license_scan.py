"""Licence notices in documents, found with a suffix automaton of their words.

The automaton holds every run of words of all notices and phrases. A document is
streamed through it word by word; the state after a word tells the longest run
ending there that also stands in a notice, and where it stands there. Runs of
``LONG_MATCH`` words or more that follow each other in the document and in one
notice are chained into a span. A span counts if it covers enough of its notice;
where spans of several notices overlap, the one that covers most words stands.
Phrases are found by the same walk: a phrase ends at a word if the state there
descends from the phrase's own.

Words are runs of letters, digits and non-ASCII characters, without regard to case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.llm.license_texts import NOTICES, PHRASES
from simtrend.llm.words import IS_PUNCTUATION, LOWER, Words, slices
from simtrend.sources.tables import read_table

LONG_MATCH = 4
MAX_GAP = 12
MIN_SHARE = 0.6
MIN_WORDS = 25

PLACES = "doc_id long, n_words long, phrases array<struct<label string, word int>>, " \
    "spans array<struct<label string, first_word int, end_word int, covered int, share double>>"


class SuffixAutomaton:
    """All runs of words of several sequences; state 0 is the empty run.

    ``next[s]`` leads on by a word, ``link[s]`` to the longest shorter ending that
    occurs elsewhere too, ``length[s]`` is the longest run of the state, and
    ``places[s]`` lists (sequence, end) for each occurrence of its runs.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        self.whole: list[int] = []  # the state of each full sequence
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.places[state].append((number, end))
            self.whole.append(state)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        shorter = self._add(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _add(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append([])
        return len(self.link) - 1

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run that ends there and occurs in a sequence."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class Match(NamedTuple):
    """Words ``start`` to ``end`` of a document equal words up to ``notice_end`` of a notice."""

    start: int
    end: int
    notice: int
    notice_end: int


class Span(NamedTuple):
    label: str
    first_word: int
    end_word: int
    covered: int
    share: float


class Scanner:
    """Finds ``phrases`` (text to label) and ``notices`` (label to text) in columns of texts."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        words = Words(pa.array([*phrases, *notices.values()]), IS_PUNCTUATION)
        self.known, ids = np.unique(words.hashes(LOWER), return_inverse=True)
        sequences = [ids[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        self.labels = [*phrases.values(), *notices]
        self.sizes = [len(x) for x in sequences]
        self.automaton = SuffixAutomaton(sequences)
        self.follows = np.zeros((len(self.known), len(self.known)), bool)
        for sequence in sequences:
            self.follows[sequence[:-1], sequence[1:]] = True
        # The phrases that end wherever a state is reached, its own shorter endings included.
        self.ending: list[list[int]] = [[] for _ in self.automaton.link]
        for phrase in range(len(phrases)):
            self.ending[self.automaton.whole[phrase]].append(phrase)
        self.phrases = len(phrases)
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = self.ending[state] + self.ending[self.automaton.link[state]]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list, list]]]:
        """Words in each text, and the phrases and spans of those texts that have any."""
        words = Words(texts, IS_PUNCTUATION)
        hashes = words.hashes(LOWER)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[at] == hashes
        pair = known[:-1] & known[1:] & self.follows[at[:-1], at[1:]]
        pair[words.first[(words.first > 0) & (words.first < len(hashes))] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], pair, [False]]).astype(np.int8)))
        found: dict[int, tuple[list, list]] = {}
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            self._walk(at[start : end + 1].tolist(), start, words.first, found)
        return words.counts, {text: (phrases, self._spans(matches)) for text, (phrases, matches) in found.items()}

    def _walk(self, run: list[int], start: int, first: np.ndarray, found: dict) -> None:
        """Collect the phrases and the longest matches of one run of words that notices have in a row."""
        phrases, matches, before = [], [], (0, 0)
        for end, (state, length) in enumerate(self.automaton.statistics(run), 1):
            phrases += [(self.labels[x], end - self.sizes[x]) for x in self.ending[state] if self.sizes[x] <= length]
            if length <= before[1]:
                matches.append((end - 1, *before))
            before = state, length
        matches = [x for x in [*matches, (len(run), *before)] if x[2] >= LONG_MATCH]
        if not phrases and not matches:
            return
        text = int(np.searchsorted(first, start, side="right")) - 1
        base = start - int(first[text])
        own = found.setdefault(text, ([], []))
        own[0].extend((label, base + word) for label, word in phrases)
        for end, state, length in matches:
            places = [x for x in self.automaton.places[state] if x[0] >= self.phrases]
            own[1].extend(Match(base + end - length, base + end, notice, place) for notice, place in places)

    def _spans(self, matches: list[Match]) -> list[Span]:
        """Chain matches that rise in both texts, and keep the best of overlapping chains."""
        best: list[tuple[int, int]] = []  # for each match, the words covered up to it and where its chain starts
        recent: dict[int, list[int]] = {}
        for i, match in enumerate(matches):
            covered, first = match.end - match.start, match.start
            near = [j for j in recent.get(match.notice, []) if matches[j].end + MAX_GAP >= match.start]
            for j in near:
                other = matches[j]
                more = min(match.end - max(match.start, other.end), match.notice_end - other.notice_end)
                if more > 0 and best[j][0] + more > covered:
                    covered, first = best[j][0] + more, best[j][1]
            best.append((covered, first))
            recent[match.notice] = [*near, i]
        chains = []
        for (covered, first), match in zip(best, matches):
            share = min(1.0, covered / self.sizes[match.notice])
            if share >= MIN_SHARE or covered >= MIN_WORDS:
                chains.append(Span(self.labels[match.notice], first, match.end, covered, share))
        chains.sort(key=lambda x: (-x.covered, -x.share, x.first_word, x.label))
        return _apart(chains)


def _apart(spans: list[Span]) -> list[Span]:
    """The spans that overlap none before them, in the order of the text."""
    kept: dict[int, Span] = {}
    for span in spans:
        if not any(word in kept for word in range(span.first_word, span.end_word)):
            kept.update(dict.fromkeys(range(span.first_word, span.end_word), span))
    return sorted(set(kept.values()), key=lambda x: x.first_word)


@functools.cache
def _scanner(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases), dict(notices))


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Places of ``phrases`` and ``notices`` in every row of ``documents`` (doc_id, text).

    Returns for each row doc_id, n_words, phrases (label and first word of each
    place, words counted from 0) and spans (label, first_word, end_word after the last,
    covered words and their share of the notice). A null text counts as empty; rows
    with a null or repeated doc_id are scanned each on their own.
    """
    texts = tuple(phrases.items()), tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*texts)
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int32())]))),
            ("spans", pa.list_(pa.struct([
                ("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()),
                ("covered", pa.int32()), ("share", pa.float64()),
            ]))),
        ])
        for batch in batches:
            for part in slices(batch):
                counts, found = scanner.scan(part.column("text"))
                places = [found.get(i, ((), ())) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array([[{"label": a, "word": b} for a, b in x[0]] for x in places], schema.field("phrases").type),
                    pa.array([[s._asdict() for s in x[1]] for x in places], schema.field("spans").type),
                ], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, PLACES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the documents table: places of the base phrases, all labels and a score.

    ``score`` is the largest share of a notice that the text covers, 1 where a phrase stands.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    base, every = F.col("phrases.label"), F.concat("phrases.label", "spans.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").cast("long").alias("first_word"),
        F.array_max("phrases.word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
        "spans",
    )
