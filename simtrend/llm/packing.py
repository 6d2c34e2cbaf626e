"""Packing of tokenized documents into fixed-length training sequences.

Each document is tokenized and closed with an end token. Whole sequences are cut
off its front; the rest, shorter than a sequence, is placed first-fit decreasing.
A tournament tree over the room left in each sequence finds the first one that
fits in logarithmic time. Documents are dealt into random groups of bounded size
that are packed on their own, so that the work spreads over any number of tasks.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simtrend.llm.words import IS_PUNCTUATION, IS_SPACE, slices, span_hashes, text_bytes
from simtrend.runtime import materialize
from simtrend.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
GROUP_DOCUMENTS = 20_000
VOCABULARY_FILE = "byte_bpe_50k.json"

PIECES = "row_id long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
PLACES = "row_id long, start long, sequence_id long, offset long"
PACKED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    tokens: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Pack every row of ``documents`` (doc_id, text) into sequences of at most ``tokens`` tokens.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file that every
    executor can read. A null text counts as empty and gives its end token alone.
    Rows with a null or repeated doc_id are packed each on their own. Returns one
    row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset (its place there, without gaps from 0) and ids. The ids of a
    sequence are those of its pieces in the order of offset.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch):
                yield _pieces(part, encoder, tokens)

    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    pieces = materialize(rows.mapInArrow(cut, PIECES), "token-pieces")
    groups = -(-pieces.filter("start + length = doc_tokens").count() // group_documents)
    group = F.pmod(F.xxhash64("row_id"), F.lit(max(groups, 1)))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row_id", "ascending"), ("start", "ascending")])
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), tokens)
        group = group.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
        return group.append_column("offset", pa.array(offset)).select(["row_id", "start", "sequence_id", "offset"])

    # Only lengths matter for the places, so a group is packed without its ids.
    lengths = pieces.select("row_id", "start", "length")
    places = lengths.groupBy(group.alias("pack_group")).applyInArrow(pack, PLACES)
    return pieces.join(places, ["row_id", "start"]).select(PACKED)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each length; ``lengths`` fall and are at most ``capacity``.

    The inner nodes of the tree hold the most room below them, so one walk from
    the root finds the first bin with enough. Lengths that fill a bin skip the tree.
    """
    full = int(np.count_nonzero(lengths == capacity))
    rest = len(lengths) - full
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    leaves = 1 << max(rest - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    for i, length in enumerate(lengths[full:].tolist(), full):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = full + node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


class ChunkEncoder:
    """Encodes texts by their chunks, each different chunk once.

    Chunks start at white space, and at punctuation after a letter or digit. A
    byte-level encoder never joins tokens across such a place, so the ids of a
    text are those of its chunks in a row. Cuts after characters that might be
    wide spaces or symbols are left out; the chunk is then longer. Up to about
    ``remember`` chunks are kept for later calls.
    """

    def __init__(self, vocabulary: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.places = np.zeros(0, np.int64)  # of the chunk with that hash in ``ends``
        self.ids = np.zeros(0, np.uint16)
        self.ends = np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 if it is new."""
        found = np.full(len(hashes), -1)
        if len(self.hashes):
            order = np.argsort(hashes)  # sorted needles search much faster
            at = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1)
            found[order] = np.where(self.hashes[at] == hashes[order], self.places[at], -1)
        return found

    def _learn(self, hashes: np.ndarray, encoded: list[list[int]]) -> np.ndarray:
        """Add chunks that are not there yet, and return their places."""
        places = len(self.ends) - 1 + np.arange(len(hashes))
        fresh = np.argsort(hashes)
        every = np.concatenate([self.hashes, hashes[fresh]])
        order = np.argsort(every, kind="stable")  # merges two sorted runs
        self.hashes, self.places = every[order], np.concatenate([self.places, places[fresh]])[order]
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in encoded]))
        self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(encoded), np.uint16))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry at the end)."""
        data, offsets = text_bytes(texts)
        content = data.tobytes()
        start = _chunk_starts(data, offsets, not any(x in content for x in self.special))
        end = np.append(start[1:], len(data))
        codes, different = pd.factorize(span_hashes(data, start, end))
        place = self._find(different)
        new = np.flatnonzero(place < 0)
        if len(new):
            if len(self.hashes) > self.remember:
                self._forget()
                new = np.arange(len(different))
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
            chunks = [content[start[i] : end[i]].decode() for i in first[new]]
            encoded = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            place[new] = self._learn(different[new], [x.ids for x in encoded])
        chunk = place[codes]
        counts = (self.ends[1:] - self.ends[:-1])[chunk]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[chunk] - total[:-1], counts)]
        return ids, total[np.searchsorted(start, offsets)]


@functools.cache
def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of this process, which keeps its chunks from task to task."""
    return ChunkEncoder(vocabulary)


def _chunk_starts(data: np.ndarray, offsets: np.ndarray, at_punctuation: bool) -> np.ndarray:
    """Starts of chunks: of each text, of white space after other text, and of punctuation after letters or digits."""
    space = IS_SPACE[data]
    accented = np.zeros(len(data), bool)  # two-byte Latin letters; two of that range are signs
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] & ((data[:-1] < 128) | accented[:-1])
    if at_punctuation:
        punctuation = IS_PUNCTUATION[data] & (data > 32) & (data < 127)
        cut[1:-1] |= punctuation[1:] & (~IS_PUNCTUATION[data[:-1]] & (data[:-1] < 128) | accented[:-1])
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _pieces(part: pa.RecordBatch, encoder: ChunkEncoder, tokens: int) -> pa.RecordBatch:
    ids, first = encoder.encode(part.column("text"))
    counts = np.diff(first) + 1
    cuts = -(-counts // tokens)
    row = np.repeat(np.arange(len(counts)), cuts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * tokens
    length = np.minimum(tokens, counts[row] - start)
    ids = np.insert(ids.astype("<i4"), first[1:], END_TOKEN)
    ends = np.concatenate([[0], np.cumsum(length)])  # the pieces follow each other in ``ids``
    sums = [zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(ends.tolist())]
    return pa.RecordBatch.from_arrays(
        [
            part.column("row_id").take(pa.array(row)),
            part.column("doc_id").take(pa.array(row)),
            *(pa.array(x, pa.int64()) for x in (start, length, sums, counts[row])),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
        ],
        ["row_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into 1024-token sequences with the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
