"""Terms that documents share, found slice by slice of the vocabulary.

The counts of a slice of terms for many documents fit one task. There they are matched
with numpy for every pair in question, so the terms of all pairs, which are many times
the counts themselves, never cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtrend.operators.indexing import with_dense_index
from simtrend.runtime import broadcast_if_small

# Term counts that one task matches at a time, and rows that it makes at a time.
COUNTS_PER_SLICE = 1_000_000
ROWS_AT_ONCE = 500_000
# Most documents in a block of the all-pairs product, and terms in a dense part of it.
BLOCK_DOCUMENTS = 2048
DENSE_TERMS = 512
# Sums over the terms that two books share: their number, those with equal counts, the counts' products, terms
# used once in both books, uses of once in either, and the products and sums of the reciprocal counts.
PAIR_SUMS = {"c": np.int64, "e": np.int64, "dot": np.int64, "hab": np.int64, "p": np.int64, "rdot": float, "rp": float}


def steps(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of successive items whose ``sizes`` add up to about ``limit``."""
    step = (np.cumsum(sizes) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(step)) + 1), len(sizes)]
    return (slice(a, b) for a, b in zip(bounds, bounds[1:]) if b > a)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each item, ``sizes`` of them, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _match(rows: pa.Table, joint: bool) -> Iterator[tuple]:
    """Matched counts of one slice, some at a time: the pairs, and for each match the pair's place among them, the
    term's number, the terms and both counts."""
    asked = pc.is_valid(rows["hi"])
    pairs, counts = rows.filter(asked).combine_chunks(), rows.filter(pc.invert(asked))
    if not len(pairs) or not len(counts):
        return
    terms = counts["term"].combine_chunks().dictionary_encode()
    book, books_of = counts["lo"].to_numpy(), [pairs[c].to_numpy() for c in ("lo", "hi")]
    books, width = np.unique(book), len(terms.dictionary)
    key = np.searchsorted(books, book) * width + terms.indices.to_numpy()
    order = np.argsort(key)
    key, tf = key[order], counts["tf"].to_numpy()[order]
    # A book without terms here gets the number after the last one, which has no keys.
    starts = np.searchsorted(key, np.arange(len(books) + 2) * width)
    sizes = np.diff(starts)
    known = [np.minimum(np.searchsorted(books, x), len(books) - 1) for x in books_of]
    lo, hi = (np.where(books[k] == x, k, len(books)) for k, x in zip(known, books_of))
    swap = sizes[hi] < sizes[lo]
    # Shared terms are looked up from the side with fewer terms; all terms from both sides.
    passes = [(lo, hi, False, lo >= 0), (hi, lo, True, lo != hi)] if joint else [(lo, hi, False, ~swap), (hi, lo, True, swap)]
    for own, other, flipped, use in passes:
        chosen = np.flatnonzero(use & (sizes[own] > 0))
        for step in steps(sizes[own[chosen]], ROWS_AT_ONCE):
            pair = chosen[step]
            n = sizes[own[pair]]
            at = _spread(starts[own[pair]], n)
            wanted = key[at] + np.repeat((other[pair] - own[pair]) * width, n)
            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            found = key[place] == wanted
            keep = found if not joint else ~found if flipped else np.ones(len(at), bool)
            at, pair = at[keep], np.repeat(pair, n)[keep]
            mine, theirs = tf[at], np.where(found, tf[place], 0)[keep]
            yield pairs, pair, key[at] % width, terms.dictionary, theirs if flipped else mine, mine if flipped else theirs


def _matched_terms(batches: Iterator[pa.RecordBatch], joint: bool, equal: bool, columns: list[str]) -> Iterator[pa.RecordBatch]:
    for pairs, pair, term, terms, tf_lo, tf_hi in _match(pa.Table.from_batches(batches), joint):
        if equal:
            same = tf_lo == tf_hi
            pair, term, tf_lo, tf_hi = pair[same], term[same], tf_lo[same], tf_hi[same]
        counts = {"tf_lo": tf_lo, "tf_hi": tf_hi}
        made = []
        for name in columns:
            if name in counts:
                made.append(pa.array(counts[name]))
            else:
                values, at = (terms, term) if name == "term" else (pairs[name].chunk(0), pair)
                made.append(values.take(pa.array(at)))
        yield pa.RecordBatch.from_arrays(made, columns)


def _matched_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = None
    for pairs, pair, _, _, a, b in _match(pa.Table.from_batches(batches), False):
        if sums is None:
            sums = [np.zeros(len(pairs), kind) for kind in PAIR_SUMS.values()]
        # A step's pairs come in order, each with all its matches next to each other.
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        one_a, one_b, x, y = a == 1, b == 1, 1 / a, 1 / b
        for total, values in zip(sums, (np.ones(len(a)), a == b, a * b, one_a & one_b, one_a.astype(int) + one_b, x * y, x + y)):
            if len(first):
                total[pair[first]] += np.add.reduceat(values.astype(total.dtype), first)
    if sums is not None:
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (pairs["lo"].to_numpy(), pairs["hi"].to_numpy(), *sums)], ["lo", "hi", *PAIR_SUMS])


def _dealt(pairs: DataFrame, tf: DataFrame) -> DataFrame:
    """Counts dealt by term into slices, and all pairs in each slice, in rows without a term."""
    slices = max(tf.sparkSession.sparkContext.defaultParallelism, -(-tf.count() // COUNTS_PER_SLICE))
    counts = tf.select(
        F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"), F.col("book_id").cast("long").alias("lo"),
        F.lit(None).cast("long").alias("hi"), "term", F.col("tf").cast("long").alias("tf"),
    )
    asked = pairs.where("lo is not null and hi is not null").select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.col("lo").cast("long"), F.col("hi").cast("long"),
        *[name for name in pairs.columns if name not in ("lo", "hi")],
    )
    # One slice for each task: dealt by a hash, some tasks would get several and others none.
    return counts.unionByName(asked, allowMissingColumns=True).repartitionById(slices, "slice")


def pair_terms(pairs: DataFrame, tf: DataFrame, joint: bool = False, equal: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Terms that both books of each ``(lo, hi)`` pair use, or either if ``joint``: ``(lo, hi, term, tf_lo, tf_hi)``.

    With ``equal``, only terms with the same count in both. ``columns`` names what to return
    instead, other columns of ``pairs`` included, so that no join has to add them to each term.
    """
    columns = columns or ["lo", "hi", "term", "tf_lo", "tf_hi"]
    kinds = dict(pairs.dtypes) | {"lo": "long", "hi": "long", "term": "string", "tf_lo": "long", "tf_hi": "long"}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _matched_terms(batches, joint, equal, columns)

    return _dealt(pairs, tf).groupBy("slice").applyInArrow(match, ", ".join(f"{name} {kinds[name]}" for name in columns))


def pair_sums(pairs: DataFrame, tf: DataFrame) -> DataFrame:
    """``(lo, hi)`` and ``PAIR_SUMS`` over the terms that both books of a pair use; pairs without such terms are left out.

    A slice's terms are summed up where they are matched, so only one row for each pair leaves it.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _matched_sums(batches)

    kinds = ", ".join(f"{name} {'double' if kind is float else 'long'}" for name, kind in PAIR_SUMS.items())
    parts = _dealt(pairs, tf).groupBy("slice").applyInArrow(match, f"lo long, hi long, {kinds}")
    return parts.groupBy("lo", "hi").agg(*[F.sum(name).alias(name) for name in PAIR_SUMS])


def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the terms of one part of the vocabulary, and put the part's counts in one row of lists for each block."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    own, part = rows["own"].to_numpy(), rows["part"][0].as_py()
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.diff(own[order], prepend=-1))
    ends = pa.array(np.append(first, len(order)), pa.int32())
    term = rows["term"].combine_chunks().dictionary_encode().indices
    counts = [x.take(pa.array(order)) for x in (rows["id"].combine_chunks(), term, rows["tf"].combine_chunks())]
    yield pa.RecordBatch.from_arrays(
        [pa.array(own[order[first]]), pa.repeat(pa.scalar(part, pa.int32()), len(first)), *(pa.ListArray.from_arrays(ends, c) for c in counts)],
        ["own", "part", "id", "term", "tf"],
    )


def _add_products(shared: np.ndarray, dot: np.ndarray, first: tuple, second: tuple) -> None:
    """Add the shared terms and products of one part of the vocabulary, given as (document, term, tf) for both blocks."""
    width = max(first[1].max(), second[1].max()) + 1
    sides = []
    for slot, term, tf in (first, second):
        order = np.argsort(term, kind="stable")
        sides.append((slot[order], term[order], tf[order].astype(float), np.bincount(term, minlength=width)))
    (slot_a, term_a, tf_a, n_a), (slot_b, term_b, tf_b, n_b) = sides
    # Terms of many documents are multiplied as matrices, the pairs of all others are listed.
    dense = n_a * n_b * 100 > shared.size
    number = np.cumsum(dense) - 1
    for start in range(0, int(dense.sum()), DENSE_TERMS):
        # Counts are ordered by term, so this part's are next to each other.
        bounds = np.searchsorted(number, [start, start + DENSE_TERMS])
        parts = []
        for slot, terms, values, size in ((slot_a, term_a, tf_a, shared.shape[0]), (slot_b, term_b, tf_b, shared.shape[1])):
            here = np.arange(*np.searchsorted(terms, bounds))
            here = here[dense[terms[here]]]
            part = np.zeros((size, DENSE_TERMS))
            part[slot[here], number[terms[here]] - start] = values[here]
            parts.append(part)
        dot += parts[0] @ parts[1].T
        shared += (parts[0] > 0).astype(np.float32) @ (parts[1] > 0).astype(np.float32).T
    starts = np.cumsum(n_b) - n_b
    rare = np.flatnonzero(~dense[term_a] & (n_b[term_a] > 0))
    for step in steps(n_b[term_a[rare]], 8 * ROWS_AT_ONCE):
        a = rare[step]
        n = n_b[term_a[a]]
        b, a = _spread(starts[term_a[a]], n), np.repeat(a, n)
        cell = slot_a[a].astype(np.int64) * shared.shape[1] + slot_b[b]
        shared += np.bincount(cell, minlength=shared.size).reshape(shared.shape)
        dot += np.bincount(cell, tf_a[a] * tf_b[b], minlength=dot.size).reshape(shared.shape)


def _best(scores: np.ndarray, best: int) -> np.ndarray:
    """Marks the ``best`` highest scores of each row, the first of equal ones."""
    marked = np.zeros(scores.shape, bool)
    np.put_along_axis(marked, np.argsort(-scores, axis=1, kind="stable")[:, :best], True, axis=1)
    return marked


def multiply_blocks(batches: Iterator[pa.RecordBatch], blocks: int, size: int, best: int | None = None) -> Iterator[pa.RecordBatch]:
    """Products of every two documents of two blocks, whose packed counts arrive one part of the vocabulary after the other."""
    rows = ({c: batch[c][at] for c in batch.schema.names} for batch in batches for at in range(len(batch)))
    for (i, j), met in groupby(rows, key=lambda row: (row["i"].as_py(), row["j"].as_py())):
        shared, dot, squares = np.zeros((size, size)), np.zeros((size, size)), {i: np.zeros(size), j: np.zeros(size)}
        for _, part in groupby(met, key=lambda row: row["part"].as_py()):
            counts = {row["own"].as_py(): tuple(row[c].values.to_numpy() for c in ("id", "term", "tf")) for row in part}
            for own, (slot, _, tf) in counts.items():
                squares[own] += np.bincount(slot, tf.astype(float) ** 2, minlength=size)
            if i in counts and j in counts:
                _add_products(shared, dot, counts[i], counts[j])
        wanted = shared > 0
        if i == j:
            np.fill_diagonal(wanted, False)
        if best:
            norms = np.sqrt(np.maximum(squares[i][:, None] * squares[j], 1))
            scores = np.where(wanted, np.round(dot / norms, 12), -1)
            wanted &= _best(scores, best) | _best(scores.T, best).T
        if i == j:
            wanted = np.triu(wanted | wanted.T)
        x, y = np.nonzero(wanted)
        for at in range(0, len(x), ROWS_AT_ONCE):
            a, b = x[at : at + ROWS_AT_ONCE], y[at : at + ROWS_AT_ONCE]
            ends = a * blocks + i, b * blocks + j
            values = np.minimum(*ends), np.maximum(*ends), shared[a, b], dot[a, b]
            yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in values], ["a", "b", "c", "dot"])


def all_pair_products(tf: DataFrame, best: int | None = None) -> DataFrame:
    """``(id_a, id_b, c, dot)`` for every two documents of ``tf`` (id, term, tf) that share a term, ``id_a < id_b``.

    A product of the table of counts with itself. Documents are dealt into blocks, and each
    two blocks meet in one task, which reads their counts one part of the vocabulary after
    the other. So each pair is summed up where it is made, and no partial sums are shuffled.

    With ``best``, pairs are left out that are surely not among the ``best`` highest cosines
    of either document.
    """
    numbers = with_dense_index(tf.select("id").distinct(), "id", index_col="number")
    rows, documents = tf.count(), numbers.count()
    parts = max(1, -(-rows // COUNTS_PER_SLICE))
    # Enough blocks for every core to have some pairs of them, where there is much to do.
    busy = int((4 * tf.sparkSession.sparkContext.defaultParallelism) ** 0.5) + 1
    blocks = max(1, -(-documents // BLOCK_DOCUMENTS), min(busy, parts))
    size = -(-documents // blocks)
    dealt = tf.join(broadcast_if_small(numbers), "id").select(
        (F.col("number") % blocks).cast("int").alias("own"), F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part"),
        F.floor(F.col("number") / blocks).cast("int").alias("id"), "term", F.col("tf").cast("long"),
    )
    # Every count meets all blocks, so it travels as numbers, in one row with the others of its block.
    packed = dealt.groupBy("part").applyInArrow(pack_counts, "own int, part int, id array<int>, term array<int>, tf array<long>")
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "part", "own", "id", "term", "tf"
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return multiply_blocks(batches, blocks, size, best)

    ordered = met.repartition(2 * blocks * (blocks + 1), "i", "j").sortWithinPartitions("i", "j", "part")
    products = ordered.mapInArrow(multiply, "a long, b long, c long, dot long")
    for side in "ab":
        products = products.join(broadcast_if_small(numbers.select(F.col("number").alias(side), F.col("id").alias(f"id_{side}"))), side)
    return products.select("id_a", "id_b", "c", "dot")
