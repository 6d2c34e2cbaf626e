"""Streaming upsert of the 3-hourly feed into a table keyed by station and ``obs_time``.

Messages are de-duplicated by ``obs_id`` with exact streaming state, whatever
order they arrive in, so no late message is ever discarded. Each micro-batch
sets aside messages without a station and writes per-key partials: the latest
version seen in the batch and the number of new versions. The keyed table is
the merge of all partials (``max`` of the version, ``sum`` of counts), which
is associative, so batches can be written independently and replayed safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, DoubleType

from simtrend.operators.hourly import VERSION_ORDER
from simtrend.runtime import run_dir
from simtrend.streaming.common import compact, read_store, run_available, table_stream, write_epoch

KEYS = ["station", "obs_time"]

PARTIAL_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("obs_time", TimestampType()),
    StructField("latest", StructType([
        StructField("received_at", TimestampType()),
        StructField("obs_id", LongType()),
        StructField("temp_c", DoubleType()),
        StructField("quality", StringType()),
    ])),
    StructField("versions", LongType()),
])


def deduplicated_messages(stream: DataFrame) -> DataFrame:
    """Drop repeated ``obs_id`` messages across all micro-batches.

    The state holds every ``obs_id`` seen; on a large feed use the RocksDB
    state store provider so it lives on local disk rather than the heap.
    """
    return stream.dropDuplicates(["obs_id"])


def batch_partials(batch: DataFrame) -> DataFrame:
    """Per key in one micro-batch: latest version and number of (new, distinct) messages."""
    return batch.where(F.col("station").isNotNull()).groupBy(*KEYS).agg(
        F.max(F.struct(*VERSION_ORDER, "temp_c", "quality")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Partials merged to one per key, still in partial form (for snapshots)."""
    return partials.groupBy(*KEYS).agg(F.max("latest").alias("latest"), F.sum("versions").alias("versions"))


def keyed_table(partials: DataFrame) -> DataFrame:
    """Merge partials into one row per key: latest version overall and total versions."""
    return partials.groupBy(*KEYS).agg(
        F.max("latest").alias("latest"), F.sum("versions").alias("versions")
    ).select(
        *KEYS, "latest.obs_id", "latest.received_at", "latest.temp_c", "latest.quality", "versions"
    )


def run_ingest(spark: SparkSession, source: DataFrame, store: str, checkpoint: str) -> None:
    """Consume ``source`` (a stream of feed messages) into the store under ``store``."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(batch_partials(batch), f"{store}/partials", epoch_id)
            write_epoch(batch.where(F.col("station").isNull()), f"{store}/quarantine", epoch_id)
        finally:
            batch.unpersist()

    run_available(deduplicated_messages(source), upsert, checkpoint)


def read_keyed(spark: SparkSession, store: str) -> DataFrame:
    """The current keyed table of a store (newest snapshot plus later batches)."""
    return keyed_table(read_store(spark, f"{store}/partials", PARTIAL_SCHEMA))


def compact_store(spark: SparkSession, store: str) -> int | None:
    """Fold the batches written so far into a snapshot, so reads stay proportional to the table."""
    return compact(spark, f"{store}/partials", PARTIAL_SCHEMA, merge_partials)


def ingest_hourly_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream ``hourly_obs`` into the keyed table and return the table once caught up."""
    work = work or run_dir(spark, "ingest_hourly_feed")
    run_ingest(spark, table_stream(spark, folder, "hourly_obs"), f"{work}/store", f"{work}/checkpoint")
    return read_keyed(spark, f"{work}/store")
