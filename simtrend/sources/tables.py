"""Named Parquet tables, one file per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Drop exact copies of rows over ``cols`` (a reloaded staging batch, say).

    A hash aggregate on all columns removes copies map-side before the shuffle.
    """
    return df.select(*cols).distinct()
