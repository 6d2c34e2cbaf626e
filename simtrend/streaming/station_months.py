"""Monthly station means kept current while daily station lines keep arriving.

Exact copies of a table row (same file and line number) are dropped with
streaming state; each micro-batch then parses its lines and writes partial
counts and exact sums per station month. The result is the sum of partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from simtrend.operators.stations import classify_lines, records_from_classified
from simtrend.runtime import run_dir
from simtrend.streaming.common import compact, read_store, run_available, table_stream, write_epoch

PARTIAL_SCHEMA = StructType([
    StructField("station", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("n", LongType()),
    StructField("total", DecimalType(19, 2)),
])


def batch_partials(lines: DataFrame, measure: str = "tmean") -> DataFrame:
    """Count and exact sum of valid readings per station month in one batch of lines."""
    records = records_from_classified(classify_lines(lines)).where(F.col(measure).isNotNull())
    return records.groupBy("station", "year", "month").agg(
        F.count(measure).alias("n"), F.sum(measure).cast("decimal(19,2)").alias("total")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Partials summed to one per station month, still in partial form (for snapshots)."""
    return partials.groupBy("station", "year", "month").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(19,2)").alias("total")
    )


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partials into ``(station, year, month, n, mean)``."""
    merged = merge_partials(partials)
    return merged.select("station", "year", "month", "n", (F.col("total").cast("double") / F.col("n")).alias("mean"))


def run_station_months(spark: SparkSession, source: DataFrame, store: str, checkpoint: str) -> None:
    """Consume a stream of station lines into monthly partials under ``store``."""
    lines = source.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    run_available(lines, lambda df, epoch: write_epoch(batch_partials(df), store, epoch), checkpoint)


def streaming_station_month_means(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream ``station_lines`` into monthly mean daily means per station."""
    work = work or run_dir(spark, "streaming_station_month_means")
    run_station_months(spark, table_stream(spark, folder, "station_lines"), f"{work}/partials", f"{work}/checkpoint")
    return monthly_from_partials(read_store(spark, f"{work}/partials", PARTIAL_SCHEMA))


def compact_store(spark: SparkSession, store: str) -> int | None:
    """Fold the batches written so far into a snapshot of monthly partials."""
    return compact(spark, store, PARTIAL_SCHEMA, merge_partials)
