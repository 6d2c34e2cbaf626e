"""Alignment of two tokenizers over a corpus, and which of their tokens go together.

Both cut the same bytes, so their tokens are laid side by side by byte offsets. Two
tokens are linked where their bytes overlap; places where both end a token cut a
text into groups. How often two token ids are linked in the whole corpus tells how
well one stands for the other.

The pairs of ids are counted in one pass. A minimal perfect hash numbers all
different pairs, and each task's counts become dense vectors over these numbers,
summed in a tree. A second pass aligns the documents again and looks up the count of
each link. It carries the ``table_pairs`` most frequent pairs with it; a pair that is
not there, as its stored key shows, is joined with its count afterwards.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.llm.perfect_hash import BUCKETS, PerfectHash, bucket_of, build_bucket
from simtrend.llm.words import slices
from simtrend.runtime import materialize
from simtrend.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TABLE_PAIRS = 4_000_000
TASK_PAIRS = 1_000_000
REMEMBER_CHUNKS = 400_000
ALIGN_CHUNKS = 500
TREE_WIDTH = 64
#: A pair of ids is one number: a's id above this many bits for b's.
ID_BITS = 32

#: How byte-level vocabularies cut a text before merging bytes.
CHUNKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_COUNTS = np.zeros(0, np.int64), np.zeros(0, np.int64)
COUNTED = "part long, bucket int, pairs array<long>, counts array<long>"
HASHED = "bucket int, sizes array<long>, slots binary, pairs array<long>, counts array<long>"
VECTORS = "bucket int, node long, vector array<long>"
ALIGNED = (
    "row_id long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, others array<long>"
)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, the others from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level vocabulary (a) with a piece model (b); token bytes are those of a space and the text.

    No token of either side goes on from other text into a space, so texts are cut
    there into chunks, and each different chunk is aligned once. ``number`` gives a
    chunk its row in the arrays ``counts`` (tokens of a, of b, and groups), ``known``
    (whether both sides keep its bytes) and, if asked for, ``groups``; its links are the entries
    ``first[row]`` to ``first[row + 1]`` of ``pairs``.
    """

    CUT = re.compile(r"(?<=\S) (?!\Z)")

    def __init__(self, vocabulary: str, model: str, with_groups: bool = True):
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"]}
        value = byte_values()
        ranks = {bytes(value[c] for c in x): i for x, i in content["model"]["vocab"].items() if x not in special}
        self.tokens_a = tiktoken.Encoding("bytes", pat_str=CHUNKS, mergeable_ranks=ranks, special_tokens={})
        self.tokens_b = sentencepiece.SentencePieceProcessor(model_file=model)
        self.bytes_a = {i: x for x, i in ranks.items()}
        self.bytes_b = {
            i: bytes([int(x[3:5], 16)]) if self.tokens_b.is_byte(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(map(self.tokens_b.id_to_piece, range(self.tokens_b.get_piece_size())))
        }
        # Every id with what may follow it: its own side of a group, the other one, a new group or the next chunk.
        self.written = [f"{i}{x}" for i in range(len(self.bytes_a)) for x in ",|"] if with_groups else []
        self.written += [f"{i}{x}" for i in range(len(self.bytes_b)) for x in ",;\n"] if with_groups else []
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.new: list[tuple[np.ndarray, ...]] = []
        self.counts = np.zeros((0, 3), np.int64)
        self.known = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all chunks of ``texts``, and the text each belongs to; texts without tokens are left out."""
        chunks = [self.CUT.split(x) if x else [] for x in texts.to_pylist()]
        every = list(itertools.chain.from_iterable(chunks))
        self._learn([x for x in dict.fromkeys(every) if x not in self.number])
        rows = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        text = np.repeat(np.arange(len(chunks)), [len(x) for x in chunks])
        changed = np.zeros(len(chunks), bool)
        changed[text[~self.known[rows]]] = True
        return rows[~changed[text]], text[~changed[text]]

    def _learn(self, chunks: list[str]) -> None:
        """Align new chunks, many in one text unless a chunk ends in a space that would run on into the next."""
        closed = [x for x in chunks if not x[-1].isspace()]
        for i in range(0, len(closed), ALIGN_CHUNKS):
            self._align(closed[i : i + ALIGN_CHUNKS])
        for chunk in chunks:
            if chunk[-1].isspace():
                self._align([chunk])
        if self.new:
            counts, known, pairs, links = map(np.concatenate, zip(*self.new))
            self.counts = np.concatenate([self.counts, counts])
            self.known = np.append(self.known, known)
            self.pairs = np.append(self.pairs, pairs)
            self.first = np.append(self.first, self.first[-1] + np.cumsum(links))
            self.new.clear()

    def _align(self, chunks: list[str]) -> None:
        text = " ".join(chunks)
        given = (" " + text).encode()
        a, b = self.tokens_a.encode_ordinary(" " + text), self.tokens_b.encode(text)
        sides = [list(map(t.__getitem__, x)) for t, x in ((self.bytes_a, a), (self.bytes_b, b))]
        if any(b"".join(x) != given for x in sides):
            if len(chunks) > 1:
                self._align(chunks[: len(chunks) // 2])
                self._align(chunks[len(chunks) // 2 :])
            else:
                self._add(chunks, np.zeros((1, 3), np.int64), False, NO_COUNTS[0], np.zeros(1, np.int64), [""])
            return
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = (np.cumsum(np.fromiter(map(len, x), np.int64, len(x))) for x in sides)
        last = np.cumsum([len(x.encode()) + 1 for x in chunks])
        at = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, at)] << ID_BITS | b[np.searchsorted(ends_b, at)]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        counts = [np.diff(np.searchsorted(x, last, side="right"), prepend=0) for x in (ends_a, ends_b, both, at)]
        groups = self._written(a, b, ends_a, ends_b, both, last) if self.written else []
        self._add(chunks, np.stack(counts[:3], axis=1), True, pairs, counts[3], groups)

    def _written(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, both: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of each chunk as text: groups end at ``both``, chunks at ``last``."""
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        closes_a = np.append(group_a[1:] != group_a[:-1], True)
        closes_b = (both[group_b] == ends_b) + (last[np.searchsorted(last, ends_b)] == ends_b).astype(int)
        code = np.concatenate([a * 2 + closes_a, b * 3 + closes_b + 2 * len(self.bytes_a)])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        return "".join(map(self.written.__getitem__, code[order].tolist())).split("\n")[:-1]

    def _add(self, chunks: list[str], counts: np.ndarray, known: bool, pairs: np.ndarray, links: np.ndarray, groups: list[str]) -> None:
        self.number.update(zip(chunks, range(len(self.number), len(self.number) + len(chunks))))
        self.groups += groups
        self.new.append((counts, np.full(len(chunks), known), pairs, links))

    def link_counts(self, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of all chunks, each as often as ``uses`` says for its row."""
        used = np.zeros(len(self.number), np.int64)
        used[: len(uses)] = uses
        return self.pairs, np.repeat(used, np.diff(self.first))


@functools.cache
def _aligner(vocabulary: str, model: str, with_groups: bool) -> Aligner:
    """An aligner of this process, which keeps its chunks from task to task."""
    return Aligner(vocabulary, model, with_groups)


def linked_pairs(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """How often each task's documents link two ids: rows of (part, bucket, pairs, counts).

    A task adds up its links and hands over its counts, dealt into buckets, whenever it
    holds more than ``TASK_PAIRS`` different pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model, False)
        part = TaskContext.get().partitionId() << 32
        held, uses = NO_COUNTS, np.zeros(0, np.int64)
        for batch in batches:
            for texts in slices(batch):
                if len(aligner.number) > REMEMBER_CHUNKS:
                    held, uses = _added(held, aligner.link_counts(uses)), uses[:0]
                    aligner.forget()
                    if len(held[0]) > TASK_PAIRS:
                        yield _dealt(part, *held)
                        held, part = NO_COUNTS, part + 1
                rows, _ = aligner.cut(texts.column("text"))
                more = np.bincount(rows, minlength=len(aligner.number))
                more[: len(uses)] += uses
                uses = more
        yield _dealt(part, *_added(held, aligner.link_counts(uses)))

    return materialize(documents.select("text").mapInArrow(count, COUNTED), "linked-pairs")


def _added(*counts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([x for x, _ in counts]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate([x for _, x in counts]))
    return pairs[total > 0], total[total > 0]


def _dealt(part: int, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    bucket = bucket_of(pairs)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(first, len(pairs)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order], pa.int64())) for x in (pairs, counts)]
    columns = [pa.array(np.full(len(present), part), pa.int64()), pa.array(present, pa.int32()), *lists]
    return pa.RecordBatch.from_arrays(columns, ["part", "bucket", "pairs", "counts"])


def pair_numbers(pairs: DataFrame) -> DataFrame:
    """A minimal perfect hash of the different ``pairs`` (bucket, pair, count), one row for each bucket.

    Pairs and counts are listed by number. A bucket holds a share of all pairs that two
    vocabularies can form, so its size has a bound whatever the corpus.
    """

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = group["pair"].to_numpy(), group["count"].to_numpy()
        sizes, slots, order = build_bucket(pairs)
        packed = np.packbits(slots).tobytes()
        return pd.DataFrame({"bucket": [key[0]], "sizes": [sizes], "slots": [packed], "pairs": [pairs[order]], "counts": [counts[order]]})

    return pairs.groupBy("bucket").applyInPandas(build, HASHED)


def _hash_of(rows: pd.DataFrame) -> PerfectHash:
    slots = [np.unpackbits(np.frombuffer(x, np.uint8), count=int(sum(n))).astype(bool) for x, n in zip(rows.slots, rows.sizes)]
    return PerfectHash(dict(zip(rows.bucket, zip(rows.sizes, slots, rows.pairs))))


def pair_counts(linked: DataFrame) -> DataFrame:
    """How often the whole corpus links each pair: (bucket, pair, count), from the counts of all tasks."""
    different = linked.select("bucket", F.explode("pairs").alias("pair")).distinct()
    numbers = materialize(pair_numbers(different.withColumn("count", F.lit(0).cast("long"))), "pair-numbers")
    parts = linked.groupBy("bucket").count().agg(F.max("count")).first()[0] or 1

    def to_vector(key: tuple, group: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        known = _hash_of(numbers)
        vector = np.zeros(len(known.keys), np.int64)
        for pairs, counts in zip(group.pairs, group.counts):
            vector[known.find(pairs)] += counts
        return pd.DataFrame({"bucket": [key[0]], "node": [key[1]], "vector": [vector]})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "node": [key[1]], "vector": [sum(group.vector)]})

    nodes = -(-parts // TREE_WIDTH)
    spread = numbers.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nodes - 1).cast("long"))).alias("node"))
    dealt = linked.withColumn("node", F.pmod(F.xxhash64("part"), F.lit(nodes)))
    vectors = dealt.groupBy("bucket", "node").cogroup(spread.groupBy("bucket", "node")).applyInPandas(to_vector, VECTORS)
    while nodes > 1:
        nodes = -(-nodes // TREE_WIDTH)
        vectors = vectors.groupBy("bucket", F.pmod("node", F.lit(nodes)).alias("node")).applyInPandas(add, VECTORS)
    each = numbers.join(vectors, "bucket").select("bucket", F.explode(F.arrays_zip("pairs", "vector")).alias("x"))
    return materialize(each.select("bucket", F.col("x.pairs").alias("pair"), F.col("x.vector").alias("count")), "pair-counts")


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the pairs: all whose count has at least so many binary digits."""
    digits = F.length(F.bin("count"))
    sizes = counts.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect()
    total = np.cumsum([x["count"] for x in sizes])
    kept = [x.digits for x, n in zip(sizes, total) if n <= most]
    return counts.filter(digits >= min(kept, default=64 + 1))


def align_documents(documents: DataFrame, vocabulary: str, model: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How the tokens of ``vocabulary`` (a) and ``model`` (b) go together in every row of ``documents`` (doc_id, text).

    ``vocabulary`` is a byte-level ``tokenizers`` file, ``model`` a ``sentencepiece`` one;
    every executor can read both. Special tokens in a text are plain text. Returns for
    each row doc_id, the numbers of tokens, groups and links, ``n_best`` (links as
    frequent in the corpus as any of their b token), ``count_sum`` (the corpus counts of
    all links) and ``groups_sha256`` (of the groups, written as ``5,6|7;8|9`` with the ids of a before those of b;
    empty without tokens). Null
    and empty texts, and those that a tokenizer changes, have no tokens. Rows with a
    null or repeated doc_id are aligned each on their own.
    """
    counts = pair_counts(linked_pairs(documents, vocabulary, model))
    own_b = F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("id_b")
    best = materialize(counts.groupBy(own_b).agg(F.max("count").alias("best")), "best-counts")
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(pair_numbers(frequent_pairs(counts, table_pairs)).toArrow().to_pandas())
    highest = spark.sparkContext.broadcast(best.toArrow().to_pandas())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model, True)
        measures = LinkMeasures(aligner, table.value, highest.value)
        for batch in batches:
            for part in slices(batch):
                if len(aligner.number) > REMEMBER_CHUNKS:
                    aligner.forget()
                    measures.forget()
                yield _measured(part, aligner, measures)

    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    aligned = materialize(rows.mapInArrow(align, ALIGNED), "aligned-documents")
    others = aligned.select("row_id", F.explode("others").alias("pair")).groupBy("row_id", "pair").agg(F.count("*").alias("links"))
    late = (
        others.join(counts, "pair")
        .join(F.broadcast(best), own_b == best["id_b"])
        .groupBy("row_id")
        .agg(
            F.sum(F.when(F.col("count") == F.col("best"), F.col("links")).otherwise(0)).alias("late_best"),
            F.sum(F.col("links") * F.col("count")).alias("late_sum"),
        )
    )
    return aligned.join(late, "row_id", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("late_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("late_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


class LinkMeasures:
    """For each chunk of an aligner, how its links do in the corpus: ``best`` and ``total``, and pairs not in the table."""

    def __init__(self, aligner: Aligner, table: pd.DataFrame, highest: pd.DataFrame):
        self.aligner = aligner
        self.numbers = _hash_of(table)
        self.corpus = np.concatenate([NO_COUNTS[0], *table.counts[table.bucket.argsort()]])
        self.most = np.zeros(aligner.tokens_b.get_piece_size(), np.int64)
        self.most[highest.id_b] = highest.best
        self.forget()

    def forget(self) -> None:
        self.best = self.total = self.others = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def update(self) -> None:
        """Add the chunks that the aligner has learnt since."""
        old, new = len(self.best), len(self.aligner.number)
        begin = self.aligner.first[old]
        pairs = self.aligner.pairs[begin:]
        chunk = np.repeat(np.arange(new - old), np.diff(self.aligner.first[old:]))
        number = self.numbers.find(pairs)
        found = number >= 0
        count = self.corpus[number[found]]
        best = count == self.most[pairs[found] & ((1 << ID_BITS) - 1)]
        self.best = np.append(self.best, np.bincount(chunk[found][best], minlength=new - old))
        total = np.zeros(new - old, np.int64)
        np.add.at(total, chunk[found], count)
        self.total = np.append(self.total, total)
        self.others = np.append(self.others, pairs[~found])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(np.bincount(chunk[~found], minlength=new - old)))


def _measured(part: pa.RecordBatch, aligner: Aligner, measures: LinkMeasures) -> pa.RecordBatch:
    rows, text = aligner.cut(part.column("text"))
    measures.update()
    count = part.num_rows

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(count, np.int64)
        np.add.at(sums, text, values)
        return sums

    cuts = np.searchsorted(text, np.arange(count + 1)).tolist()
    own = rows.tolist()
    written = [";".join(map(aligner.groups.__getitem__, own[i:j])) for i, j in zip(cuts, cuts[1:])]
    digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written]
    sizes = np.diff(measures.first)[rows]
    late = measures.others[np.arange(sizes.sum()) + np.repeat(measures.first[rows] - np.cumsum(sizes) + sizes, sizes)]
    others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total(sizes))]), pa.int32()), pa.array(late))
    numbers = [
        *(total(aligner.counts[rows, i]) for i in range(3)),
        total(np.diff(aligner.first)[rows]),
        total(measures.best[rows]),
        total(measures.total[rows]),
    ]
    columns = [part.column("row_id"), part.column("doc_id"), *(pa.array(x, pa.int64()) for x in numbers), pa.array(digests), others]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in ALIGNED.split(", ")])


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table aligned with the two vocabularies in TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_VOCABULARY, PIECE_MODEL)]
    return align_documents(read_table(spark, folder, "documents"), *files)
