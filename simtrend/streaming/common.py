"""Stream sources, run helpers and the epoch-partitioned merge-on-read store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EPOCH = "epoch"
BATCH_BYTES = 64 << 30


def table_schema(spark: SparkSession, folder: str, glob: str) -> StructType:
    """Schema of the Parquet files matching ``glob`` in ``folder``."""
    return spark.read.option("pathGlobFilter", glob).parquet(folder).schema


def stream_source(spark: SparkSession, folder: str, glob: str, max_files: int | None = None) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``glob`` as a stream.

    New files matching the pattern are picked up as they appear. A micro-batch
    takes at most ``max_files`` files, or ``BATCH_BYTES`` of them when not given;
    the rest follows in the next ones.
    """
    reader = spark.readStream.schema(table_schema(spark, folder, glob)).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the named table ``<folder>/<name>.parquet``, one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm_path, fs = _fs(spark, path)
    if fs.getFileStatus(jvm_path).isDirectory():
        return stream_source(spark, path, "*", max_files)
    return stream_source(spark, folder, f"{name}.parquet", max_files)


def run_available(df: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn`` and stop.

    The checkpoint keeps source offsets and operator state, so a later run
    with the same checkpoint resumes where this one stopped.
    """
    writer = df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_epoch(df: DataFrame, path: str, epoch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to ``<path>/epoch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{EPOCH}={epoch_id}")


SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = _fs(spark, path)
    return fs.exists(jvm_path)


def read_epochs(spark: SparkSession, path: str, schema: StructType | str, after: int | None = None) -> DataFrame:
    """Committed epoch folders of a store (``epoch`` column added); empty when none yet.

    With ``after``, only epochs later than it are read (partition pruning).
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(EPOCH, F.lit(None).cast("long"))
    df = spark.read.schema(schema).parquet(path).withColumn(EPOCH, F.col(EPOCH).cast("long"))
    return df if after is None else df.where(F.col(EPOCH) > after)


def finished_folders(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers of all folders ``<path>/<key>=<number>`` whose write came to its end."""
    if not _exists(spark, path):
        return []
    jvm_path, fs = _fs(spark, path)
    folders = [status.getPath() for status in fs.listStatus(jvm_path)]
    return sorted(
        int(f.getName().split("=", 1)[1])
        for f in folders
        if f.getName().startswith(f"{key}=") and fs.exists(f.suffix("/_SUCCESS"))
    )


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last epoch folded into the newest complete snapshot of a store, if any."""
    return max(finished_folders(spark, f"{path}/{SNAPSHOTS}", "upto"), default=None)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a store to merge: the newest snapshot plus the epochs written after it."""
    upto = latest_snapshot(spark, path)
    recent = read_epochs(spark, path, schema, after=upto).drop(EPOCH)
    if upto is None:
        return recent
    snapshot = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOTS}/upto={upto}")
    return snapshot.unionByName(recent)


def compact(spark: SparkSession, path: str, schema: StructType, merge) -> int | None:
    """Fold every epoch written so far into a new snapshot; returns its last epoch.

    ``merge`` turns store rows into one row per key in the same schema (an
    associative merge). Epoch folders stay in place; readers skip those the
    snapshot covers, so compaction never races a writer.
    """
    if not _exists(spark, path):
        return None
    epochs = read_epochs(spark, path, schema)
    top = epochs.agg(F.max(EPOCH)).first()[0]
    if top is None or top == latest_snapshot(spark, path):
        return top
    upto = latest_snapshot(spark, path)
    rows = read_epochs(spark, path, schema, after=upto).where(F.col(EPOCH) <= top).drop(EPOCH)
    if upto is not None:
        rows = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOTS}/upto={upto}").unionByName(rows)
    merge(rows).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/upto={top}")
    return top
