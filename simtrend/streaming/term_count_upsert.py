"""Keep a term-count table current as books join the catalog.

Books arrive in batches by the UTC day of ``added_at``. Each run writes one new
version of the books it processes, in two tables: first ``counts`` (their term
counts), then ``members`` (which books the version carries). The finished
``members`` folder is the commit mark: a version without one does not count, and
the next run writes it anew. A book's current rows are those of the latest version
that carries it, so a version replaces every row of its books, including books
whose text became empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.operators.hourly import utc_date
from simtrend.operators.terms import book_term_counts
from simtrend.runtime import run_dir
from simtrend.sources.tables import read_table
from simtrend.streaming.common import finished_folders

BATCH = "batch_day"
VERSION = "version"
MEMBERS = f"book_id long, {BATCH} date"
COUNTS = "book_id long, term string, tf long"


def with_batch_day(books: DataFrame) -> DataFrame:
    """Catalog rows tagged with the UTC day they joined the catalog."""
    return books.withColumn(BATCH, utc_date(F.col("added_at")))


def _read(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """One of the two tables, finished versions only, with the ``version`` of each row."""
    versions = finished_folders(spark, f"{target}/members", VERSION)
    if not versions:
        return spark.createDataFrame([], f"{schema}, {VERSION} long")
    paths = [f"{target}/{name}/{VERSION}={v}" for v in versions]
    stored = spark.read.schema(schema).option("basePath", f"{target}/{name}").parquet(*paths)
    return stored.withColumn(VERSION, F.col(VERSION).cast("long"))


def apply_batches(books: DataFrame, book_lines: DataFrame, target: str) -> None:
    """Write the next version with the term counts of ``books`` (tagged with ``batch_day``)."""
    spark = books.sparkSession
    version = max(finished_folders(spark, f"{target}/members", VERSION), default=0) + 1
    members = books.select("book_id", BATCH).distinct()
    for name, df in (("counts", book_term_counts(books, book_lines)), ("members", members)):
        df.write.mode("overwrite").parquet(f"{target}/{name}/{VERSION}={version}")


def read_term_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current ``(book_id, term, tf)`` rows: each book's rows from its latest version."""
    latest = _read(spark, target, "members", MEMBERS).groupBy("book_id").agg(F.max(VERSION).alias(VERSION))
    return _read(spark, target, "counts", COUNTS).join(latest, ["book_id", VERSION]).select("book_id", "term", "tf")


def upsert_pending(spark: SparkSession, books: DataFrame, book_lines: DataFrame, target: str,
                   reprocess: bool = False) -> None:
    """Process every book whose batch the target lacks (all books when ``reprocess``)."""
    tagged = with_batch_day(books)
    if not reprocess:
        done = _read(spark, target, "members", MEMBERS).select("book_id", F.col(BATCH).alias("done_day"))
        new = tagged.join(done.withColumnRenamed("book_id", "done_id"),
                          (F.col("book_id") == F.col("done_id")) & F.col(BATCH).eqNullSafe(F.col("done_day")), "left_anti")
        # All catalog rows of a new book count, also those of earlier days.
        tagged = tagged.join(new.select("book_id").distinct(), "book_id", "left_semi")
        if tagged.isEmpty():
            return
    apply_batches(tagged, book_lines, target)


def upsert_book_term_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the term-count table at ``target`` up to date with the catalog and return it.

    Without a ``target`` the run starts from an empty table in a fresh folder.
    """
    target = target or run_dir(spark, "upsert_book_term_counts")
    upsert_pending(spark, read_table(spark, folder, "books"), read_table(spark, folder, "book_lines"), target)
    return read_term_counts(spark, target)
