"""Words of many lines counted together, on the bytes of an Arrow column.

Every separator of the standard and the legacy tokenizer is a single byte that never
occurs inside another character, so words are found without making a string for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from simtrend.functions.tokens import PUNCTUATION
from simtrend.operators.matching import steps

# The bytes that separate words, for each tokenizer that can be counted here.
SEPARATORS = {
    name: np.isin(np.arange(256), list((PUNCTUATION + spaces).encode()))
    for name, spaces in {"standard": " \t\n\v\f\r", "legacy": " "}.items()
}
# Bytes of text that are counted at a time.
BYTES_AT_ONCE = 16_000_000


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, so that a word is counted once where it came in many of them."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(1).nbytes
        if size >= BYTES_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def count_words(batches: Iterator[pa.RecordBatch], tokenizers: list[str]) -> Iterator[pa.RecordBatch]:
    """``(tokenizer, id, term, tf)`` for batches of ``(id, text)`` without null texts; a term may come in several parts."""
    for batch in _together(batches):
        ids = batch.column(0).dictionary_encode(null_encoding="encode")
        texts = batch.column(1).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        for part in steps(np.diff(ends), BYTES_AT_ONCE):
            at = ends[part.start : part.stop + 1]
            content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
            owner = ids.indices.to_numpy()[part].astype(np.int64)
            for name in tokenizers:
                document, terms, tf = _count(content, at - at[0], owner, name)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, len(tf)), ids.dictionary.take(pa.array(document)), terms, pa.array(tf)], ["tokenizer", "id", "term", "tf"]
                )


def _count(content: np.ndarray, at: np.ndarray, owner: np.ndarray, tokenizer: str) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    inside = ~SEPARATORS[tokenizer][content]
    edge = np.zeros(len(content) + 1, bool)
    edge[at] = True
    begins, closes = edge[:-1].copy(), edge[1:].copy()
    begins[1:] |= ~inside[:-1]
    closes[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & begins), np.flatnonzero(inside & closes) + 1
    line = np.repeat(np.arange(len(owner)), np.diff(np.searchsorted(start, at)))
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(content[inside])).dictionary_encode()
    width = max(1, len(words.dictionary))
    found, tf = np.unique(owner[line] * width + words.indices.to_numpy(), return_counts=True)
    document, terms = found // width, words.dictionary.take(pa.array(found % width)).cast(pa.string())
    if tokenizer == "legacy":
        empty = np.bincount(owner, _empty_tokens(start, end, line, at)).astype(np.int64)
        some = np.flatnonzero(empty)
        document, tf = np.append(document, some), np.append(tf, empty[some])
        terms = pa.concat_arrays([terms, pa.repeat("", len(some))])
    return document, terms, tf


def _empty_tokens(start: np.ndarray, end: np.ndarray, line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many empty tokens the legacy rules leave in each line (see ``legacy_tokens``)."""
    first = np.diff(line, prepend=-1) > 0
    gap = start - np.where(first, at[line], np.append(0, end[:-1])[: len(start)])
    left = np.bincount(line, (gap + 1) // 2 - ~first, minlength=len(at) - 1)
    return left + (np.diff(at) == 0)
