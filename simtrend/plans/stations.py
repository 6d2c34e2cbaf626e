"""Station temperature jobs over ``station_lines`` (raw daily files, one row per line).

``standard`` jobs parse records with ``operators.stations.station_records``:
fields are runs of non-whitespace, a record has 15 fields and a real date, and
999, 999.9 or flag 9 make a reading missing. ``legacy`` jobs reproduce the
legacy text split and text comparisons.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.functions import station_fields as S
from simtrend.operators import stations as ST
from simtrend.operators import trends as TR
from simtrend.runtime import broadcast_if_small, job_dir
from simtrend.sources.tables import distinct_rows, read_table
from simtrend.sources.text_files import write_text_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return ST.station_records(_lines(spark, folder))


# Ingest and line quality

def ingest_station_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the daily files into a typed observation table and quarantine bad lines.

    Writes ``records`` and ``quarantine`` (with a reason) under ``out_dir``;
    a rerun replaces both. Returns the written ``records`` table.
    """
    out_dir = out_dir or job_dir(spark, "ingest_station_records")
    lines = _lines(spark, folder)
    ST.station_records(lines).select(*ST.RECORD_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/records")
    ST.malformed_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")


def malformed_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines that cannot be parsed, with reason blank, field_count or bad_date."""
    return ST.malformed_lines(_lines(spark, folder))


def station_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines by legacy field count, and lines of exactly 15 standard fields."""
    return ST.field_counts(_lines(spark, folder))


def station_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, malformed lines, records, valid readings, sentinel and flagged minima."""
    return ST.quality_summary(_lines(spark, folder))


def duplicate_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station days recorded more than once, and whether the copies disagree."""
    return ST.duplicate_days(_records(spark, folder))


# Legacy jobs and their standard counterparts

def august_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy August job: mean of field 5 per year and station, with the legacy text filters.

    Text comparisons are kept: month '08' is not August and an unflagged
    '999.9' is averaged in. Rows are ordered by year, month, station and
    rendered as ``(((YEAR,8),STATION),MEAN)``.
    """
    recs = ST.legacy_records(_lines(spark, folder))
    f = F.col("fields")
    kept = recs.where(
        (S.field(f, S.MONTH) == "8") & (S.field(f, S.TMIN) != "999") & (S.field(f, S.TMIN_FLAG) != "9")
    ).select(
        S.integer_field(S.field(f, S.YEAR)).alias("year"),
        S.field(f, S.STATION).alias("station"),
        S.number(S.field(f, S.TMIN)).alias("value"),
    ).where(F.col("year").isNotNull() & F.col("value").isNotNull())
    out = kept.groupBy("year", "station").agg(F.count(F.lit(1)).alias("n"), TR.mean_of("value").alias("mean"))
    return out.select(
        "year", F.lit(8).alias("month"), "station", "n", "mean",
        F.format_string("(((%d,8),%s),%.6f)", F.col("year"), F.col("station"), F.col("mean")).alias("line"),
    ).orderBy("year", "month", "station")


def _month_means(spark: SparkSession, folder: str, month: int, measure: str) -> DataFrame:
    recs = _records(spark, folder).where((F.col("month") == month) & F.col(measure).isNotNull())
    return recs.groupBy("year", "station").agg(F.count(F.lit(1)).alias("n"), TR.mean_of(measure).alias("mean"))


def august_station_means_standard(spark: SparkSession, folder: str, month: int = 8, measure: str = "tmin") -> DataFrame:
    """Mean of a daily measure in one calendar month per year and station; August minima by default."""
    return _month_means(spark, folder, month, measure).orderBy("year", "station")


def august_tmin_variance(spark: SparkSession, folder: str, month: int = 8, measure: str = "tmin") -> DataFrame:
    """Count, mean and population variance of a month's readings per year and station; August minima by default.

    The variance is ``(n*sum(x^2) - sum(x)^2) / n^2`` from exact decimal sums.
    """
    recs = _records(spark, folder).where((F.col("month") == month) & F.col(measure).isNotNull())
    x = F.col(measure)
    agg = recs.groupBy("year", "station").agg(
        F.count(x).alias("n"), F.sum(x).alias("s1"), F.sum(x * x).alias("s2")
    )
    n = F.col("n")
    variance = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double") / (n * n).cast("double")
    return agg.select("year", "station", "n", (F.col("s1").cast("double") / n).alias("mean"), variance.alias("variance"))


def default_station(spark: SparkSession, folder: str) -> str | None:
    """The smallest station code in the inventory, for single-station runs."""
    row = read_table(spark, folder, "stations").agg(F.min("station")).first()
    return row[0] if row else None


def _folder_name(value: str) -> str:
    """A folder name for a data value: itself when plainly safe, else a digest of it."""
    if re.fullmatch(r"[0-9A-Za-z_-]{1,64}", value or ""):
        return value
    return "station-" + hashlib.sha256(str(value).encode("utf-8")).hexdigest()[:16]


def station_monthly_tmax(spark: SparkSession, folder: str, station: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Legacy single-station job: monthly mean daily maximum, with the legacy text filters.

    Reads only the rows of file ``f<station>.dat`` (the predicate reaches the
    Parquet scan), writes ``((STATION,(YEAR,MONTH)),MEAN)`` lines to a text
    folder that a rerun replaces, and returns the ordered rows.
    """
    station = station if station is not None else default_station(spark, folder)
    lines = _lines(spark, folder).where(F.col("file_name") == f"f{station}.dat")
    recs = ST.legacy_records(lines)
    f = F.col("fields")
    kept = recs.where((S.field(f, S.TMAX) != "999") & (S.field(f, S.TMAX_FLAG) != "9")).select(
        S.field(f, S.STATION).alias("station"),
        S.integer_field(S.field(f, S.YEAR)).alias("year"),
        S.integer_field(S.field(f, S.MONTH)).alias("month"),
        S.number(S.field(f, S.TMAX)).alias("value"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("value").isNotNull())
    out = (
        kept.groupBy("station", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), TR.mean_of("value").alias("mean"))
        .select(
            "station", "year", "month", "n", "mean",
            F.format_string("((%s,(%d,%d)),%.6f)", "station", "year", "month", "mean").alias("line"),
        )
        .orderBy("station", "year", "month")
    )
    out_dir = out_dir or f"{job_dir(spark, 'station_monthly_tmax')}/{_folder_name(station)}"
    write_text_lines(out, out_dir)
    return out


def monthly_tmax_all_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly n, mean, min and max of the daily maximum for every station."""
    recs = _records(spark, folder).where(F.col("tmax").isNotNull())
    x = F.col("tmax")
    return recs.groupBy("station", "year", "month").agg(
        F.count(x).alias("n"), TR.mean_of(x).alias("mean"),
        F.min(x).cast("double").alias("min"), F.max(x).cast("double").alias("max"),
    )


def group_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All valid daily minima of each station month as a sorted list."""
    return TR.group_readings(_records(spark, folder), "tmin")


# Coverage and gaps

def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date with a valid daily maximum, days with one, and records."""
    return TR.coverage(_records(spark, folder), "tmax")


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months inside each station's span with no valid daily maximum."""
    return TR.missing_months(ST.stored_records(_lines(spark, folder)), "tmax")


# Windows and trends

def station_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, mean, max per day, ISO week, month and year window, station and measure."""
    return TR.window_stats(_records(spark, folder))


def periodic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per station, month of year, ISO week and weekday, for each measure."""
    return TR.periodic_profile(_records(spark, folder))


def rolling_mean(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of the daily mean temperature per station day."""
    return TR.rolling_mean(_records(spark, folder), days, "tmean")


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return TR.monthly_means(_records(spark, folder), "tmean")


def cross_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, level and spread of station monthly means across stations."""
    return _monthly(spark, folder).groupBy("year", "month").agg(*TR.spread_of("mean"))


def august_cross_station_level(spark: SparkSession, folder: str, month: int = 8, measure: str = "tmin") -> DataFrame:
    """Per year, the level and spread of the stations' means in one month; August minima by default."""
    return _month_means(spark, folder, month, measure).groupBy("year").agg(*TR.spread_of("mean"))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each station's monthly mean from the previous calendar month."""
    return TR.month_over_month(_monthly(spark, folder))


def same_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and calendar month: years, slope per year, spread of monthly means."""
    return TR.same_month_trend(_monthly(spark, folder))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each station month's departure from that station's normal for the month."""
    return TR.monthly_anomalies(_monthly(spark, folder))


def station_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Long-term trend per station: slope per decade of its monthly anomalies."""
    return TR.warming_trend(monthly_anomalies(spark, folder))


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily mean per station."""
    return TR.approx_quantiles(_records(spark, folder), "tmean")


# Inventory checks and cross-station climatology

def orphan_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory and files out of step: stations with no lines, files with no inventory row."""
    inventory = read_table(spark, folder, "stations").select("station", "file_name")
    # Rows with the same file and line number are copies, so the text is not read.
    per_file = distinct_rows(_lines(spark, folder), "file_name", "line_no").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    no_file = inventory.join(per_file.select("file_name"), "file_name", "left_anti").select(
        F.lit("no_file").alias("kind"), "file_name", "station", F.lit(0).cast("long").alias("lines")
    )
    no_inventory = per_file.join(inventory.select("file_name"), "file_name", "left_anti").select(
        F.lit("no_inventory").alias("kind"), "file_name", F.lit(None).cast("string").alias("station"), "lines"
    )
    return no_file.unionByName(no_inventory)


def elevation_lapse_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, how station normals fall with elevation (degrees per km).

    A station's normal for a month is the mean of its monthly mean daily means
    over all years. Stations of unknown elevation take no part; the slope is
    NULL when all elevations are equal.
    """
    normals = _monthly(spark, folder).groupBy("station", "month").agg(F.avg("mean").alias("normal"))
    inventory = read_table(spark, folder, "stations").where(F.col("elevation_m").isNotNull()).select(
        "station", (F.col("elevation_m").cast("double") / 1000.0).alias("km")
    )
    joined = normals.join(inventory, "station")
    flat = F.var_pop("km") == 0
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("stations"),
        F.when(~flat, F.regr_slope("normal", "km")).alias("slope_per_km"),
        F.when(~flat, F.regr_intercept("normal", "km")).alias("sea_level_normal"),
    )


def station_record_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days with no well-formed record inside each station's span."""
    return TR.record_gaps(ST.stored_records(_lines(spark, folder)))


def station_yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest and coldest day of each station and year, by daily maximum and daily minimum.

    Ties go to the earliest date. ``max_by`` / ``min_by`` over a (value, date)
    ordering keep one row per station and year in a single aggregate.
    """
    recs = ST.stored_records(_lines(spark, folder)).where(F.col("tmax").isNotNull() | F.col("tmin").isNotNull())
    heat = F.when(F.col("tmax").isNotNull(), F.struct(-F.col("tmax"), F.col("obs_date")))
    cold = F.when(F.col("tmin").isNotNull(), F.struct(F.col("tmin"), F.col("obs_date")))
    return recs.groupBy("station", "year").agg(
        F.max("tmax").cast("double").alias("tmax"), F.min_by("obs_date", heat).alias("hottest_date"),
        F.min("tmin").cast("double").alias("tmin"), F.min_by("obs_date", cold).alias("coldest_date"),
    )


def station_file_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed records filed under another station: the record's station differs from its file's.

    The file's station comes from the inventory row of the file and, failing
    that, from the name ``f<station>.dat``. One row per file and record
    station, with how many records disagree.
    """
    recs = _records(spark, folder)
    inventory = read_table(spark, folder, "stations").select(
        "file_name", F.col("station").alias("inventory_station")
    )
    named = F.regexp_extract(F.col("file_name"), r"^f(.+)\.dat$", 1)
    filed = recs.join(broadcast_if_small(inventory), "file_name", "left").withColumn(
        "file_station", F.coalesce("inventory_station", F.when(named != "", named))
    )
    return (
        filed.where(~F.col("station").eqNullSafe(F.col("file_station")))
        .groupBy("file_name", "file_station", "station")
        .agg(F.count(F.lit(1)).alias("records"))
    )
