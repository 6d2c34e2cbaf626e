"""Removal of passages that an earlier document, or an earlier part of the same one, already has.

The corpus is parsed against itself as in relative Lempel-Ziv coding. Every
passage of 20 words is indexed by its first occurrence. A document is factored
greedily: a factor starts at a passage with an earlier occurrence and grows while
the next passages continue the same source; at a factor's end the next passage is
looked up anew, so that repeats across the boundary of two sources count too.
The words under the factors are removed.

Whole copies are found first, as one factor. In other texts only passages around
shared anchors are looked up. An anchor is the eight-word run with the smallest
hash in a passage; equal passages have equal anchors, and a text has about one
anchor for every seven words, so most of the corpus is ruled out cheaply.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.llm.words import Words, mix, run_hashes, slices
from simtrend.operators.indexing import with_dense_index
from simtrend.runtime import materialize
from simtrend.sources.tables import read_table

PASSAGE_WORDS = 20
ANCHOR_WORDS = 8
#: A place is a text's number in the order of doc_id times this, plus a word's number in the text.
TEXT_SPAN = 1 << 28

SCANNED = "doc_id long, row_key long, n_words long, words_a long, words_b long, whole_sha256 string, anchors array<long>"
LOOKED_UP = "text_no long, starts array<int>, passages array<long>"
CUT = "row_key long, n_removed long, kept_sha256 string, kept string, factors array<struct<start: int, words: int, source: long>>"


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every repeated passage of 20 words out of ``documents`` (doc_id, text).

    "Earlier" means a smaller doc_id, or an earlier start in the same text; null
    doc_ids come first. Words are compared as they are. Null and empty texts have
    nothing to remove. Rows equal in both columns count as one document and get
    the same result. Returns doc_id, n_words, n_removed, kept_sha256 (of the kept
    words joined by single spaces), kept (that text, only where a part was removed)
    and factors (start, words and source place of each, only where a part was removed).
    """
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    scanned = materialize(rows.mapInArrow(_scan_texts, SCANNED), "scanned-texts")
    numbered = with_dense_index(scanned.select("doc_id", "row_key").distinct(), "doc_id", "row_key", index_col="text_no")
    same = ["n_words", "words_a", "words_b"]
    texts = scanned.select("row_key", *same).dropDuplicates(["row_key"]).join(numbered.select("row_key", "text_no"), "row_key")
    first = texts.groupBy(*same).agg(F.min("text_no").alias("first_no"))
    copy = (F.col("text_no") > F.col("first_no")) & (F.col("n_words") >= PASSAGE_WORDS)
    standing = materialize(texts.join(first, same).select("row_key", "text_no", copy.alias("is_copy")), "whole-copies")

    anchor = (
        scanned.select("row_key", "anchors")
        .join(standing.filter("not is_copy"), "row_key")
        .select("row_key", "text_no", F.explode("anchors").alias("anchor"))
    )
    shared = anchor.groupBy("anchor").agg(F.count("*").alias("uses")).filter("uses > 1").select("anchor")
    suspects = anchor.join(shared, "anchor").groupBy("row_key", "text_no").agg(F.collect_set("anchor").alias("anchors"))
    looked_up = materialize(
        rows.join(suspects, "row_key").select("text_no", "text", "anchors").mapInArrow(_look_up, LOOKED_UP), "passages"
    )
    passage = looked_up.select("text_no", F.explode(F.arrays_zip("starts", "passages")).alias("p")).select(
        F.col("p.passages").alias("passage"), (F.col("text_no") * TEXT_SPAN + F.col("p.starts")).alias("place")
    )
    index = passage.groupBy("passage").agg(F.min("place").alias("source"), F.count("*").alias("uses")).filter("uses > 1")
    repeats = (
        passage.join(index.select("passage", "source"), "passage")
        .filter("place > source")
        .groupBy(F.floor(F.col("place") / TEXT_SPAN).alias("text_no"))
        .agg(F.collect_list(F.struct((F.col("place") % TEXT_SPAN).alias("start"), "source")).alias("repeats"))
        .join(numbered, "text_no")
        .select("row_key", "repeats")
    )
    cut = rows.select("row_key", "text").join(repeats, "row_key").mapInArrow(_cut, CUT).dropDuplicates(["row_key"])
    copies = standing.filter("is_copy").select("row_key", "is_copy")
    whole = F.col("is_copy").isNotNull()
    return (
        scanned.select("doc_id", "row_key", "n_words", "whole_sha256")
        .join(copies, "row_key", "left")
        .join(cut, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
            "kept",
            "factors",
        )
    )


def _scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield _scan(part)


def _scan(part: pa.RecordBatch) -> pa.RecordBatch:
    """Word count, fingerprint, checksum and anchors of each text."""
    words = Words(part.column("text"))
    hashes, text = words.hashes(), words.text_of()
    place = (np.arange(len(text)) - words.first[:-1][text]).astype(np.uint64)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place + np.uint64(k))))]) for k in (1, 1 << 40)]
    prints = [x[words.first[1:]] - x[words.first[:-1]] for x in sums]
    content, ends = _joined(words, np.ones(len(hashes), bool))
    shas = [hashlib.sha256(content[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    anchors, _, begins, nearest = _anchors(words, hashes)
    chosen = np.unique(nearest)
    ends = np.searchsorted(chosen, words.first)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(anchors[chosen].view(np.int64)))
    columns = [part.column("doc_id"), part.column("row_key"), pa.array(words.counts, pa.int64()), *(pa.array(x.view(np.int64)) for x in prints)]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(shas, pa.string()), lists],
        ["doc_id", "row_key", "n_words", "words_a", "words_b", "whole_sha256", "anchors"],
    )


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all anchor-sized runs; passages' hashes, first words, and the first word of each one's anchor."""
    passages, begins = words.runs(hashes, PASSAGE_WORDS)
    runs = run_hashes(hashes, ANCHOR_WORDS)
    best, at = runs.copy(), np.arange(len(runs))
    for step in range(1, PASSAGE_WORDS - ANCHOR_WORDS + 1):
        less = np.flatnonzero(runs[step:] < best[: len(runs) - step])
        best[less], at[less] = runs[less + step], less + step
    return runs, passages, begins, at[begins]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text whose anchors are shared, as hashes with their first words."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"))
            hashes = words.hashes()
            anchors, passages, begins, nearest = _anchors(words, hashes)
            lists = part.column("anchors")
            text = words.text_of()
            owner = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            known = lists.values.to_numpy()[lists.offsets[0].as_py() : lists.offsets[-1].as_py()].view(np.uint64)
            salt = mix(np.arange(part.num_rows, dtype=np.uint64) + np.uint64(1))
            shared = np.flatnonzero(np.isin(anchors[nearest] ^ salt[text[begins]], known ^ salt[owner]))
            ends = pa.array(np.searchsorted(begins[shared], words.first), pa.int32())
            starts = begins[shared] - words.first[:-1][text[begins[shared]]]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("text_no"),
                    pa.ListArray.from_arrays(ends, pa.array(starts, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(passages[shared].view(np.int64))),
                ],
                ["text_no", "starts", "passages"],
            )


def factor(starts: np.ndarray, sources: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy factors (start, words, source) of one text from its repeated passages and their first places."""
    order = np.argsort(starts)
    starts, sources = starts[order], sources[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(sources) != 1)
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, len(starts))) + PASSAGE_WORDS - 1
    return list(zip(starts[first].tolist(), words.tolist(), sources[first].tolist()))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words under its factors."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"))
            lists = part.column("repeats")
            bounds, values = lists.offsets.to_numpy(), lists.values
            starts, sources = values.field("start").to_numpy(), values.field("source").to_numpy()
            kept = np.ones(len(words.start), bool)
            factors = []
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                factors.append(factor(starts[a:b], sources[a:b]))
                for start, size, _ in factors[-1]:
                    kept[words.first[i] + start : words.first[i] + start + size] = False
            content, ends = _joined(words, kept)
            pieces = [content[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            left = np.concatenate([[0], np.cumsum(kept)])[words.first]
            yield pa.RecordBatch.from_pydict(
                {
                    "row_key": part.column("row_key"),
                    "n_removed": pa.array(words.counts - np.diff(left), pa.int64()),
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in pieces],
                    "kept": [x.decode() for x in pieces],
                    "factors": pa.array(
                        [[{"start": s, "words": n, "source": o} for s, n, o in x] for x in factors],
                        pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64())])),
                    ),
                }
            )


def _joined(words: Words, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of all texts, joined by one space inside a text, and where each text's begin."""
    start, size = words.start[kept], (words.end - words.start)[kept]
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    text = np.repeat(np.arange(len(words.counts)), np.diff(left))
    gap = np.ones(len(start), np.int64)  # a space before each word but a text's first
    gap[left[:-1][np.diff(left) > 0]] = 0
    ends = np.cumsum(size + gap)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    if len(ends):
        inside = np.ones(len(out), bool)
        inside[(ends - size - gap)[gap == 1]] = False
        edge = np.zeros(len(words.data) + 1, np.int8)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + size, -1)
        out[inside] = words.data[np.cumsum(edge[:-1]).astype(bool)]
    bounds = np.concatenate([[0], ends])[left]
    return out.tobytes(), bounds


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table with repeated passages removed: doc_id, n_words, n_removed and kept_sha256."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")
