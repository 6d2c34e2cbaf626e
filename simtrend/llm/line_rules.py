"""Quality rules for web text, with boilerplate found by how many documents of a host repeat a line.

A line that many different documents of one host carry (a menu, a notice, a
footer) says nothing about any of them. Lines are normalised to lower-case words,
hashed and counted per host; lines above the limit are taken out, and a document
that loses too many of its words that way is rejected. Simple per-document rules
on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.llm.words import LOWER, Words, mix, slices, span_hashes
from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
NEWLINE = 10

PROFILE_SCHEMA = (
    "row_id long, row_key long, doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, lines array<struct<hash: long, words: int>>, line_hashes array<long>"
)


def quality_rules(
    documents: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    line_documents: int = 20,
    min_left_percent: int = 50,
) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text and the ``host`` column).

    A line is boilerplate on its host if more than ``line_documents`` different
    texts carry it, however large the host is. Exact copies of a text count once.
    A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeat_percent`` percent of them lie in repeated three-word runs, or if less
    than ``min_left_percent`` percent of them are left without boilerplate lines.

    Every row gets its own result, also with a null or repeated doc_id. A null text
    counts as empty and is rejected; rows with a null or empty host form one host. Other
    columns are ignored. Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_boilerplate_words, base_failed, kept and text, which
    is the given text without its boilerplate lines.
    """
    chosen = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text"
    ).withColumn("row_key", F.xxhash64("doc_id", "host", "text"))
    numbered = chosen.withColumn("row_id", F.monotonically_increasing_id())
    profile = materialize(numbered.mapInArrow(profile_texts, PROFILE_SCHEMA), "line-profile")
    line = profile.select("row_id", "host", "text_hash", F.explode("lines").alias("line")).select(
        "row_id", "host", "text_hash", F.col("line.hash").alias("line_hash"), F.col("line.words").alias("line_words")
    )
    common = (
        line.select("host", "text_hash", "line_hash")
        .distinct()
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("carriers"))
        .filter(F.col("carriers") > line_documents)
        .select("host", "line_hash")
    )
    common = broadcast_if_small(materialize(common, "common-lines"))
    removed = (
        line.join(common, ["host", "line_hash"])
        .groupBy("row_id")
        .agg(F.sum("line_words").alias("boilerplate"), F.collect_list("line_hash").alias("common_lines"))
    )
    own_lines = F.transform("line_hashes", lambda x: ~F.array_contains("common_lines", x))
    lost = F.coalesce(F.col("boilerplate"), F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    verdict = profile.join(removed, "row_id", "left").select(
        "row_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        lost.alias("n_boilerplate_words"),
        failed.alias("base_failed"),
        (~failed & (100 * (F.col("n_words") - lost) >= min_left_percent * F.col("n_words"))).alias("kept"),
        F.when(F.col("common_lines").isNotNull(), own_lines).alias("own_lines"),
    )
    own_text = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: F.get("own_lines", i)), "\n")
    return (
        chosen.select("row_key", "doc_id", "text")
        .join(verdict.dropDuplicates(["row_key"]), "row_key")  # rows equal in all columns have one verdict
        .withColumn("text", F.when(F.col("own_lines").isNull(), F.col("text")).otherwise(own_text))
        .select("doc_id", *(x for x in verdict.columns if x not in ("row_key", "own_lines")), "text")
    )


def profile_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word, symbol and repetition counts of each text, and its lines as hashes with their word counts."""
    for batch in batches:
        for part in slices(batch):
            yield _profile(part)


def _profile(part: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(part.column("text"))
    rows = len(words.counts)
    hashes = words.hashes()
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    word_chars = _per_text(letters[words.end] - letters[words.start], words.text_of(), rows)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])

    line_start, line_end, line_text = _lines(words)
    line_first = np.searchsorted(words.start, line_start)
    line_words = np.searchsorted(words.start, line_end) - line_first
    full = line_words > 0
    every_line = np.zeros(len(full), np.uint64)  # blank lines keep 0
    every_first = np.searchsorted(line_text, np.arange(rows + 1))
    line_start, line_end, line_text, line_first, line_words = (
        x[full] for x in (line_start, line_end, line_text, line_first, line_words)
    )
    exact = span_hashes(words.data, line_start, line_end)
    dup = _per_text(_seen_before(line_text, exact), line_text, rows)

    runs, begins = words.runs(hashes, 3)
    again = _repeated(words.text_of()[begins], runs)
    covered = np.zeros(len(hashes), bool)
    for j in range(3):
        covered[begins[again] + j] = True

    folded = np.concatenate([[np.uint64(0)], np.cumsum(_placed(words.hashes(LOWER), line_first, line_words))])
    normal = mix(folded[line_first + line_words] - folded[line_first]) if len(line_first) else exact
    every_line[full] = normal
    first_of_kind = ~_seen_before(line_text, normal)
    total = np.bincount(_group(line_text, normal), line_words).astype(np.int32) if len(normal) else line_words
    order = _group(line_text, normal)
    lines = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(line_text[first_of_kind], np.arange(rows + 1)), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(normal[first_of_kind].view(np.int64)), pa.array(total[order[first_of_kind]], pa.int32())],
            ["hash", "words"],
        ),
    )
    text_hash = span_hashes(words.data, words.offsets[:-1], words.offsets[1:])
    return pa.RecordBatch.from_arrays(
        [
            part.column("row_id"),
            part.column("row_key"),
            part.column("doc_id"),
            part.column("host"),
            pa.array(text_hash.view(np.int64)),
            pa.array(words.counts.astype(np.int64)),
            pa.array(word_chars),
            pa.array(symbols[words.offsets[1:]] - symbols[words.offsets[:-1]], pa.int64()),
            pa.array(dup),
            pa.array(_per_text(covered, words.text_of(), rows)),
            lines,
            pa.ListArray.from_arrays(pa.array(every_first, pa.int32()), pa.array(every_line.view(np.int64))),
        ],
        [
            *("row_id", "row_key", "doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols"),
            *("n_dup_lines", "n_repeat_words", "lines", "line_hashes"),
        ],
    )


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all lines, and the text of each; every text has one line at least."""
    breaks = np.flatnonzero(words.data == NEWLINE)
    start = np.concatenate([words.offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(words.counts)), np.searchsorted(words.offsets, breaks, side="right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    last = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
    end = np.where(last, words.offsets[text + 1], np.append(start[1:], 0) - 1)
    return start, end, text


def _placed(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Word hashes weighted by their place in the line, so that a line's sum depends on the order of its words."""
    place = np.arange(len(hashes)) - np.repeat(first, counts)
    return mix(hashes + mix(place.astype(np.uint64) + np.uint64(1)))


def _group(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each different (text, hash)."""
    return np.unique(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True)[1]


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same (text, hash) stands earlier in the arrays."""
    seen = np.ones(len(hashes), bool)
    seen[np.unique(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)[1]] = False
    return seen


def _repeated(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same (text, hash) stands anywhere else in the arrays."""
    group = _group(text, hashes)
    return np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)


def _per_text(values: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(text, values, minlength=rows).astype(np.int64)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts and texts without boilerplate for the documents table, with each document's source as its host."""
    return quality_rules(read_table(spark, folder, "documents"))
