"""Book comparison jobs: term counts, pair scores and catalog checks.

Tables: ``books`` (catalog), ``book_lines`` (raw text, one row per line) and
``compare_requests`` (pairs of books someone asked to compare).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.functions import measures as M
from simtrend.functions.tokens import legacy_tokens, standard_tokens
from simtrend.operators import pairs as P
from simtrend.operators import passages
from simtrend.operators.terms import (
    book_term_counts,
    catalog_lines,
    catalog_vocabulary_stats,
    distinct_lines,
    stored_book_term_counts,
    stored_lines,
    term_frequency,
    top_terms,
    tokenize,
)
from simtrend.runtime import broadcast_if_small, job_dir, materialize, run_dir
from simtrend.sources.tables import distinct_rows, read_table

REQUEST_COLS = ["request_id", "book_a", "book_b"]


def _books(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "books"), read_table(spark, folder, "book_lines")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "compare_requests")


# Term counts

def legacy_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per catalogued book with the legacy tokenizer (empty tokens and case kept)."""
    books, lines = _books(spark, folder)
    return book_term_counts(books, lines, "legacy")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per catalogued book with the standard tokenizer."""
    books, lines = _books(spark, folder)
    return book_term_counts(books, lines, "standard")


def regex_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per catalogued book; a term is a lower-cased run of letters and digits."""
    books, lines = _books(spark, folder)
    return book_term_counts(books, lines, "regex")


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-book V, N, Q, norm, H, R and R2 over standard term counts; zeros for empty books."""
    books, lines = _books(spark, folder)
    return catalog_vocabulary_stats(books, book_term_counts(books, lines))


def top_terms_per_book(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent standard terms of each catalogued book."""
    books, lines = _books(spark, folder)
    return top_terms(book_term_counts(books, lines), k)


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct standard terms per book estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so only one small sketch per book crosses the
    shuffle however large the book is. ``rsd`` 0.01 keeps errors far below 5%.
    """
    books, lines = _books(spark, folder)
    tokens = tokenize(stored_lines(books, lines), "book_id", "value", standard_tokens)
    return tokens.groupBy("book_id").agg(
        F.greatest(F.approx_count_distinct("term", rsd), F.lit(1)).cast("long").alias("v_estimate")
    )


def corpus_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each standard token over every text file, and how many files use it."""
    lines = distinct_lines(read_table(spark, folder, "book_lines"))
    per_file = term_frequency(lines, "file_name", "value", "standard")
    return per_file.groupBy("term").agg(
        F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )


def legacy_tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every legacy token of every distinct line with its 0-based position."""
    lines = distinct_lines(read_table(spark, folder, "book_lines"))
    return lines.select(
        "file_name", "line_no", F.posexplode(legacy_tokens(F.col("value"))).alias("pos", "token")
    ).select("file_name", "line_no", F.col("pos").cast("int"), "token")


# Catalog and file checks

def book_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per text file: lines, blank lines, characters, longest line, tokens, BOM, in catalog."""
    books, raw = _books(spark, folder)
    lines = distinct_lines(raw)
    profile = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").rlike(r"^[ \t]*\z")).alias("blank_lines"),
        F.sum(F.length("value")).cast("long").alias("chars"),
        F.max(F.length("value")).cast("int").alias("max_line_chars"),
        F.sum(F.size(standard_tokens(F.col("value")))).cast("long").alias("tokens"),
        F.min_by("value", "line_no").startswith("﻿").alias("has_bom"),
    )
    names = books.select("file_name").distinct().withColumn("in_catalog", F.lit(True))
    return profile.join(broadcast_if_small(names), "file_name", "left").select(
        "file_name", "lines", "blank_lines", "chars", "max_line_chars", "tokens", "has_bom",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def orphan_book_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued books with no text lines, and text files with no catalog row."""
    books, raw = _books(spark, folder)
    # Rows with the same file and line number are copies, so the text is not read.
    lines = distinct_rows(raw, "file_name", "line_no")
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    no_file = books.join(per_file.select("file_name"), "file_name", "left_anti").select(
        F.lit("no_file").alias("kind"), "file_name", "book_id", F.lit(0).cast("long").alias("lines")
    )
    no_catalog = per_file.join(books.select("file_name"), "file_name", "left_anti").select(
        F.lit("no_catalog").alias("kind"), "file_name", F.lit(None).cast("long").alias("book_id"), "lines"
    )
    return no_file.unionByName(no_catalog)


def duplicate_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no)`` positions stored in more than one row, with their copy count."""
    raw = read_table(spark, folder, "book_lines")
    return (
        raw.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def ingest_book_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Key raw lines by catalog book id and write them, setting aside the rest.

    Writes three tables under ``out_dir``: ``lines`` (book_id, line_no, value),
    ``quarantine`` (lines of files the catalog lacks) and ``books_without_lines``.
    A rerun replaces all three. Returns the written ``lines`` table.
    """
    out_dir = out_dir or job_dir(spark, "ingest_book_lines")
    books, raw = _books(spark, folder)
    catalog = books.select("book_id", "file_name")
    # One pass over the raw lines: every distinct line with its book id, NULL when uncatalogued.
    staged = materialize(
        distinct_lines(raw).join(broadcast_if_small(catalog), "file_name", "left"), "ingest_book_lines_staged"
    )
    staged.where(F.col("book_id").isNotNull()).select("book_id", "line_no", "value").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/lines")
    staged.where(F.col("book_id").isNull()).select("file_name", "line_no", "value").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    files = staged.select("file_name").distinct()
    books.join(files, "file_name", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/books_without_lines")
    return spark.read.parquet(f"{out_dir}/lines")


# Pair operators per request

def _stored_tf(spark: SparkSession, folder: str, *tokenizers: str) -> dict[str, DataFrame]:
    """Term counts for the pair jobs, tokenized in one scan and stored once."""
    books, lines = _books(spark, folder)
    return stored_book_term_counts(books, lines, tokenizers)


def _pair_stats(spark: SparkSession, folder: str, *tokenizers: str) -> dict[str, DataFrame]:
    requests = _requests(spark, folder)
    return {n: P.pair_statistics(requests, tf) for n, tf in _stored_tf(spark, folder, *tokenizers).items()}


def _legacy_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _pair_stats(spark, folder, "legacy")["legacy"]


def _standard_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _pair_stats(spark, folder, "standard")["standard"]


PAIR_STAT_COLS = [
    "c", "e", "dot", "hab", "p", "rdot", "rp",
    "v_a", "v_b", "q_a", "q_b", "h_a", "h_b", "r_a", "r_b", "r2_a", "r2_b",
]


def pair_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-pair and per-book sum of the measures, one row per request."""
    return _standard_stats(spark, folder).select(*REQUEST_COLS, *PAIR_STAT_COLS)


def book_similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy comparison report: four labelled legacy percentages per requested pair."""
    return legacy_report(_legacy_stats(spark, folder))


def legacy_report(stats: DataFrame) -> DataFrame:
    """Four labelled legacy percentages per request from its pair statistics."""
    wide = stats.select(*REQUEST_COLS, *[fn().alias(name) for name, fn in M.LEGACY_METHODS.items()])
    return wide.unpivot(REQUEST_COLS, list(M.LEGACY_METHODS), "method", "percent")


def book_similarity_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard, cosine, reciprocal cosine and harmonic Jaccard ratios per requested pair."""
    stats = _standard_stats(spark, folder)
    return stats.select(*REQUEST_COLS, *[fn().alias(name) for name, fn in M.STANDARD_METHODS.items()])


def harmonic_factor(spark: SparkSession, folder: str) -> DataFrame:
    """The harmonic-mean factor of method 4 in legacy and standard form, per request."""
    both = _pair_stats(spark, folder, "legacy", "standard")
    legacy = both["legacy"]
    lp = M.legacy_harmonic_parts()
    legacy = legacy.select(
        "request_id",
        lp["shared"].alias("legacy_shared"), lp["all"].alias("legacy_all"), lp["factor"].alias("legacy_factor"),
    )
    standard = both["standard"]
    sp = M.standard_harmonic_parts()
    standard = standard.select(
        "request_id",
        sp["shared"].alias("standard_shared"), sp["all"].alias("standard_all"),
        sp["factor"].alias("standard_factor"),
    )
    return legacy.join(standard, "request_id")


def jaccard_penalized(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Jaccard with a penalty for unequal token totals, per request."""
    stats = _standard_stats(spark, folder)
    return stats.select(*REQUEST_COLS, M.jaccard_penalized(alpha).alias("score"))


def shared_passages(spark: SparkSession, folder: str, min_lines: int = 3) -> DataFrame:
    """Per request, every passage of at least ``min_lines`` successive lines with the same wording in both books."""
    return passages.shared_passages(_requests(spark, folder), catalog_lines(*_books(spark, folder)), min_lines)


def score_pairs(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Every legacy and standard score for each request, in one wide row."""
    both = _pair_stats(spark, folder, "legacy", "standard")
    legacy = both["legacy"].select(
        "request_id", *[fn().alias(f"legacy_{name}") for name, fn in M.LEGACY_METHODS.items()]
    )
    standard = both["standard"].select(
        *REQUEST_COLS,
        *[fn().alias(name) for name, fn in M.STANDARD_METHODS.items()],
        M.jaccard_penalized(alpha).alias("penalized"),
    )
    out = standard.join(legacy, "request_id")
    return out.select(
        *REQUEST_COLS,
        "legacy_jaccard", "legacy_cosine_distance", "legacy_reciprocal_cosine", "legacy_harmonic_jaccard",
        "jaccard", "cosine", "reciprocal_cosine", "harmonic_jaccard", "penalized",
    )


def shared_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the standard terms both books use, with both counts."""
    tf = _stored_tf(spark, folder, "standard")["standard"]
    return P.shared_terms(_requests(spark, folder), tf)


def aligned_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, both count vectors over the joint vocabulary, zero where absent."""
    tf = _stored_tf(spark, folder, "standard")["standard"]
    return P.aligned_vectors(_requests(spark, folder), tf)


def tuple_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, legacy (term, count) tuples equal in both books."""
    tf = _stored_tf(spark, folder, "legacy")["legacy"]
    return P.tuple_intersection(_requests(spark, folder), tf)


def tf_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, both books' legacy (term, count) tuples, duplicates kept."""
    tf = _stored_tf(spark, folder, "legacy")["legacy"]
    return P.tf_union_all(_requests(spark, folder), tf)


def vocabulary_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the distinct standard terms both books use."""
    tf = _stored_tf(spark, folder, "standard")["standard"]
    return P.vocabulary_intersection(_requests(spark, folder), tf)


def vocabulary_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the distinct standard terms either book uses."""
    tf = _stored_tf(spark, folder, "standard")["standard"]
    return P.vocabulary_union(_requests(spark, folder), tf)


def book_text_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export each catalogued book as plain text files, read them back and compare term counts.

    Lines are range-partitioned by (book, line) before writing, so a very
    large book is written by several tasks, each file in line order. The text
    is read back with the plain-text source and its standard term counts are
    compared with those of the table: one row per book with lines, with the
    number of terms whose count differs or is missing on either side.

    The plain-text reader drops a UTF-8 byte-order mark at the start of each
    file, so a book whose text opens with U+FEFF does not survive unchanged;
    such books are the ones this job reports.
    """
    books, raw = _books(spark, folder)
    keyed = catalog_lines(books, raw)
    out_dir = out_dir or run_dir(spark, "book_text_export")
    (
        keyed.repartitionByRange("book_id", "line_no")
        .sortWithinPartitions("book_id", "line_no")
        .select("book_id", "value")
        .write.mode("overwrite")
        .partitionBy("book_id")
        .text(out_dir)
    )
    exported = spark.read.option("basePath", out_dir).text(out_dir).select(
        F.col("book_id").cast("long").alias("book_id"), "value"
    )
    before = term_frequency(keyed, "book_id", "value", "standard").withColumnRenamed("tf", "tf_table")
    after = term_frequency(exported, "book_id", "value", "standard").withColumnRenamed("tf", "tf_text")
    joined = before.join(after, ["book_id", "term"], "full")
    per_book = joined.groupBy("book_id").agg(
        F.count("tf_table").alias("terms"),
        F.coalesce(F.sum("tf_table"), F.lit(0)).alias("tokens"),
        F.count_if(~F.col("tf_table").eqNullSafe(F.col("tf_text"))).alias("mismatched_terms"),
    )
    with_lines = keyed.select("book_id").distinct()
    out = with_lines.join(per_book, "book_id", "left").fillna({"terms": 0, "tokens": 0, "mismatched_terms": 0})
    return out.withColumn("round_trip_ok", F.col("mismatched_terms") == 0)


def compare_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: self-pair, unknown book ids, and the first request of the same unordered pair.

    ``first_request_id`` equals ``request_id`` for the first request of a pair;
    repeated and reversed requests point back to it.
    """
    requests = _requests(spark, folder)
    ids = read_table(spark, folder, "books").select("book_id").distinct().withColumn("known", F.lit(True))
    ids = broadcast_if_small(ids)
    keyed = requests.withColumn("lo", F.least("book_a", "book_b")).withColumn("hi", F.greatest("book_a", "book_b"))
    first = keyed.groupBy("lo", "hi").agg(F.min("request_id").alias("first_request_id"), F.count(F.lit(1)).alias("asks"))
    out = (
        keyed.join(first, ["lo", "hi"])
        .join(ids.withColumnRenamed("book_id", "book_a").withColumnRenamed("known", "known_a"), "book_a", "left")
        .join(ids.withColumnRenamed("book_id", "book_b").withColumnRenamed("known", "known_b"), "book_b", "left")
    )
    return out.select(
        "request_id", "book_a", "book_b",
        (F.col("book_a") == F.col("book_b")).alias("self_pair"),
        F.col("known_a").isNull().alias("unknown_a"),
        F.col("known_b").isNull().alias("unknown_b"),
        "first_request_id", F.col("asks").alias("pair_requests"),
    )
