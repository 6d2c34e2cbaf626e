"""Term counting and per-book vocabulary statistics.

A book's text is the set of its distinct lines; term counts are a sparse long
table ``(book_id, term, tf)`` so that no book's vocabulary has to fit in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simtrend.functions.tokens import TOKENIZERS
from simtrend.operators.counting import SEPARATORS, count_words
from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import distinct_rows


# Successive lines of a text that are dealt to one task together.
LINES_TOGETHER = 4096


def _distinct_in_stretches(lines: DataFrame, id_col: str) -> DataFrame:
    """Distinct ``(id, line_no, value)`` rows, with each stretch of a text in one task.

    Most repeats of a word are near each other, so a count of words that follows adds
    them up before its shuffle. A very long text still spreads over many tasks.
    """
    stretch = F.floor(F.col("line_no") / LINES_TOGETHER).alias("stretch")
    dealt = lines.select(id_col, stretch, "line_no", "value").repartition(id_col, "stretch")
    return distinct_rows(dealt, id_col, "stretch", "line_no", "value").drop("stretch")


def distinct_lines(book_lines: DataFrame) -> DataFrame:
    """Distinct ``(file_name, line_no, value)`` rows; reloaded copies collapse."""
    return _distinct_in_stretches(book_lines, "file_name")


def catalog_lines(books: DataFrame, book_lines: DataFrame) -> DataFrame:
    """Distinct lines of catalogued books as ``(book_id, line_no, value)``.

    Every catalog row whose ``file_name`` matches gets the file's lines. The
    join runs before de-duplication, so lines of files the catalog lacks are
    never shuffled; a book has one file, so distinct ``(book_id, line_no,
    value)`` equals distinct lines per book. The catalog side is broadcast
    only when its size is checked to be small; otherwise the join shuffles
    and AQE splits the hot file's partition.
    """
    return _distinct_in_stretches(stored_lines(books, book_lines), "book_id")


def stored_lines(books: DataFrame, book_lines: DataFrame) -> DataFrame:
    """All stored lines of catalogued books, reloaded copies included, for results that copies cannot change."""
    catalog = books.select("book_id", "file_name").where(F.col("file_name").isNotNull())
    return book_lines.select("file_name", "line_no", "value").join(broadcast_if_small(catalog), "file_name")


def tokenize(docs: DataFrame, id_col: str, text_col: str, tokenizer: Callable[[Column], Column]) -> DataFrame:
    """One row per token: ``(id, term)``."""
    return docs.select(F.col(id_col), F.explode(tokenizer(F.col(text_col))).alias("term"))


def term_frequency(docs: DataFrame, id_col: str = "book_id", text_col: str = "value",
                   tokenizer: str | Callable[[Column], Column] = "standard") -> DataFrame:
    """Count tokens per document and term: ``(id, term, tf)``.

    The count is a partial aggregate on each task before the shuffle, so a huge
    document only ships its vocabulary, not its tokens.
    """
    if tokenizer in SEPARATORS:
        return term_frequencies(docs, [tokenizer], id_col, text_col).drop("tokenizer")
    fn = TOKENIZERS[tokenizer] if isinstance(tokenizer, str) else tokenizer
    return (
        tokenize(docs, id_col, text_col, fn)
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def term_frequencies(docs: DataFrame, tokenizers: list[str], id_col: str = "book_id",
                     text_col: str = "value") -> DataFrame:
    """Term counts for the standard or legacy tokenizer, or both, from one pass: ``(tokenizer, id, term, tf)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_words(batches, tokenizers)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    parts = texts.mapInArrow(count, f"tokenizer string, id {dict(texts.dtypes)['id']}, term string, tf long")
    return parts.groupBy("tokenizer", F.col("id").alias(id_col), "term").agg(F.sum("tf").alias("tf"))


def stored_book_term_counts(books: DataFrame, book_lines: DataFrame,
                            tokenizers: tuple[str, ...] = ("standard",)) -> dict[str, DataFrame]:
    """Term counts of catalogued books for each tokenizer, computed in one scan and stored once.

    For jobs that use the counts more than once (both sides of a pair join,
    per-book statistics): they read the stored table instead of tokenizing
    the corpus again for every use.
    """
    counts = materialize(term_frequencies(catalog_lines(books, book_lines), list(tokenizers)), "term_counts")
    return {n: counts.where(F.col("tokenizer") == n).drop("tokenizer") for n in tokenizers}


def book_term_counts(books: DataFrame, book_lines: DataFrame, tokenizer: str = "standard") -> DataFrame:
    """Term counts ``(book_id, term, tf)`` of every catalogued book."""
    return term_frequency(catalog_lines(books, book_lines), "book_id", "value", tokenizer)


def vocabulary_stats(tf: DataFrame, id_col: str = "book_id") -> DataFrame:
    """Per document: V distinct terms, N tokens, Q squared norm, H hapax count, R and R2.

    R is the sum of 1/tf and R2 the sum of 1/tf^2, with true division.
    """
    tfd = F.col("tf").cast("double")
    return tf.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("v"),
        F.sum("tf").alias("n"),
        F.sum(F.col("tf") * F.col("tf")).alias("q"),
        F.count_if(F.col("tf") == 1).alias("h"),
        F.sum(F.lit(1.0) / tfd).alias("r"),
        F.sum(F.lit(1.0) / (tfd * tfd)).alias("r2"),
    )


STAT_DEFAULTS = {"v": 0, "n": 0, "q": 0, "h": 0, "r": 0.0, "r2": 0.0}


def catalog_vocabulary_stats(books: DataFrame, tf: DataFrame) -> DataFrame:
    """Vocabulary statistics for every catalogued book, zeros for books without text."""
    ids = books.select("book_id").distinct()
    stats = ids.join(vocabulary_stats(tf), "book_id", "left").fillna(STAT_DEFAULTS)
    return stats.select(
        "book_id", "v", "n", "q", F.sqrt(F.col("q").cast("double")).alias("norm"), "h", "r", "r2"
    )


def top_terms(tf: DataFrame, k: int, id_col: str = "book_id") -> DataFrame:
    """The ``k`` most frequent terms per document, ties by term in code-point order.

    Strings compare by UTF-8 bytes, which is code-point order. The filter on
    ``row_number`` lets Spark keep only ``k`` rows per document on each task
    before the shuffle.
    """
    w = Window.partitionBy(id_col).orderBy(F.col("tf").desc(), F.col("term"))
    return (
        tf.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(id_col, F.col("rank").cast("int"), "term", "tf")
    )
