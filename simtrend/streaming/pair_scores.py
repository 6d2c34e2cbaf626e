"""Score comparison requests as they arrive, against the static catalog and texts.

The static side (term counts and vocabulary statistics of every catalogued
book) is computed once per run and written to the run folder, so each
micro-batch joins a stored table instead of recomputing the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simtrend.functions import measures as M
from simtrend.operators.pairs import pair_statistics
from simtrend.operators.terms import book_term_counts, vocabulary_stats
from simtrend.runtime import run_dir
from simtrend.sources.tables import read_table
from simtrend.streaming.common import EPOCH, run_available, table_stream, write_epoch

OUTPUT_COLS = ["request_id", "book_a", "book_b", "requested_at", *M.STANDARD_METHODS]


def stage_corpus(books: DataFrame, book_lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write term counts and vocabulary statistics once; return the stored tables."""
    spark = books.sparkSession
    book_term_counts(books, book_lines).write.mode("overwrite").parquet(f"{path}/tf")
    tf = spark.read.parquet(f"{path}/tf")
    vocabulary_stats(tf).write.mode("overwrite").parquet(f"{path}/stats")
    return tf, spark.read.parquet(f"{path}/stats")


def score_requests(requests: DataFrame, tf: DataFrame, stats: DataFrame) -> DataFrame:
    """Standard scores for a batch of requests, with the request time kept."""
    s = pair_statistics(requests, tf, stats)
    return s.select(
        "request_id", "book_a", "book_b", "requested_at",
        *[fn().alias(name) for name, fn in M.STANDARD_METHODS.items()],
    )


def run_pair_scores(spark: SparkSession, source: DataFrame, tf: DataFrame, stats: DataFrame,
                    out: str, checkpoint: str) -> None:
    """Consume a stream of requests, appending their scores under ``out``."""
    run_available(source, lambda df, epoch: write_epoch(score_requests(df, tf, stats), out, epoch), checkpoint)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """All scored requests written so far."""
    return spark.read.parquet(out).drop(EPOCH).select(*OUTPUT_COLS)


def streaming_pair_scores(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream ``compare_requests`` and return every request's scores once caught up."""
    work = work or run_dir(spark, "streaming_pair_scores")
    tf, stats = stage_corpus(read_table(spark, folder, "books"), read_table(spark, folder, "book_lines"), f"{work}/corpus")
    run_pair_scores(spark, table_stream(spark, folder, "compare_requests"), tf, stats, f"{work}/scores", f"{work}/checkpoint")
    return read_scores(spark, f"{work}/scores")
