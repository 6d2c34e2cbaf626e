"""The 3-hourly temperature feed: de-duplication, versions and UTC calendar helpers.

Messages arrive in order of ``received_at``; the same message can arrive twice
(same ``obs_id``) and an observation can be revised by a later message for the
same station and ``obs_time``. Calendar helpers work on epoch microseconds, so
UTC days and hours do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC day containing ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def date_start(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_truncate(ts: Column, unit: str) -> Column:
    """Start of the UTC hour, day or month containing ``ts``."""
    micros = F.unix_micros(ts)
    if unit == "hour":
        return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    if unit == "day":
        return date_start(utc_date(ts))
    if unit == "month":
        return date_start(F.trunc(utc_date(ts), "month"))
    raise ValueError(f"unknown unit {unit!r}")


def day_close(ts: Column, grace_hours: int = 48) -> Column:
    """End of the UTC day of ``ts`` plus ``grace_hours``, as epoch microseconds."""
    return (utc_day_number(ts).cast("long") + F.lit(1)) * F.lit(MICROS_PER_DAY) + F.lit(
        grace_hours * MICROS_PER_HOUR
    )


def distinct_messages(hourly: DataFrame) -> DataFrame:
    """One row per ``obs_id``; copies of a message are identical rows."""
    return hourly.select("obs_id", "station", "obs_time", "received_at", "temp_c", "quality").distinct()


VERSION_ORDER = ("received_at", "obs_id")


def latest_versions(messages: DataFrame) -> DataFrame:
    """Per station and ``obs_time``: the latest message (by received_at, then obs_id) and versions.

    ``max`` over a struct ordered by ``(received_at, obs_id)`` picks the latest
    message, and ``versions`` counts distinct ``obs_id``. Copies of a message
    are identical rows, so raw messages can be passed without de-duplication.
    """
    latest = F.max(F.struct(*VERSION_ORDER, "temp_c", "quality")).alias("latest")
    return (
        messages.where(F.col("station").isNotNull())
        .groupBy("station", "obs_time")
        .agg(latest, F.count_distinct("obs_id").alias("versions"))
        .select(
            "station", "obs_time", "latest.obs_id", "latest.received_at", "latest.temp_c",
            "latest.quality", "versions",
        )
    )


def usable(df: DataFrame) -> DataFrame:
    """Readings that carry a temperature and are not marked missing."""
    return df.where(F.col("temp_c").isNotNull() & (F.col("quality") != "9"))


def current_readings(hourly: DataFrame) -> DataFrame:
    """Latest usable version of every station observation."""
    return usable(latest_versions(hourly))


def feed_stats(value: str = "temp_c") -> list[Column]:
    v = F.col(value)
    return [F.count(v).alias("n"), F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max")]


def hourly_window_stats(current: DataFrame, units=("hour", "day", "month")) -> DataFrame:
    """n, min, mean, max per unit, station and consecutive UTC window, in one aggregate."""
    starts = F.array(*[
        F.struct(F.lit(u).alias("unit"), utc_truncate(F.col("obs_time"), u).alias("window_start"))
        for u in units
    ])
    exploded = current.select("station", "temp_c", F.explode(starts).alias("w")).select(
        "w.unit", "station", "w.window_start", "temp_c"
    )
    return exploded.groupBy("unit", "station", "window_start").agg(*feed_stats()).select(
        "unit", "station", "window_start", "n", "min", "mean", "max"
    )


def diurnal_profile(current: DataFrame) -> DataFrame:
    """n, mean, min, max per station and UTC hour of day over all days."""
    return current.groupBy("station", utc_hour(F.col("obs_time")).alias("hour_of_day")).agg(
        *feed_stats()
    ).select("station", "hour_of_day", "n", "mean", "min", "max")


def late_messages(hourly: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Messages received after the end of their observation's UTC day plus the grace period.

    Copies of a message are identical, so de-duplicating on the four output
    columns is enough and the scan skips temperature and quality.
    """
    msgs = hourly.select("obs_id", "station", "obs_time", "received_at").distinct()
    received = F.unix_micros("received_at")
    return msgs.where(received > day_close(F.col("obs_time"), grace_hours)).select(
        "obs_id", "station", "obs_time", "received_at",
        F.floor((received - F.unix_micros("obs_time")) / F.lit(1_000_000)).cast("long").alias("lateness_s"),
    )


def revision_log(hourly: DataFrame) -> DataFrame:
    """Observations with more than one version: first and final temperature and the change."""
    msgs = hourly.where(F.col("station").isNotNull())
    version = F.struct(*VERSION_ORDER, "temp_c")
    return (
        msgs.groupBy("station", "obs_time")
        .agg(F.count_distinct("obs_id").alias("versions"), F.min(version).alias("first"), F.max(version).alias("final"))
        .where(F.col("versions") > 1)
        .select(
            "station", "obs_time", "versions",
            F.col("first.temp_c").alias("first_temp"), F.col("final.temp_c").alias("final_temp"),
            (F.col("final.temp_c") - F.col("first.temp_c")).alias("change"),
        )
    )


def counted_within_grace(messages: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Messages that arrived no later than the end of their UTC day plus the grace period."""
    return messages.where(
        F.col("station").isNotNull()
        & (F.unix_micros("received_at") <= day_close(F.col("obs_time"), grace_hours))
    )


def daily_means(messages: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Per station and UTC day: n and mean of the latest usable message counted in time."""
    latest = usable(latest_versions(counted_within_grace(messages, grace_hours)))
    return latest.groupBy("station", utc_date(F.col("obs_time")).alias("obs_day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("mean")
    )


def quality_summary(hourly: DataFrame) -> DataFrame:
    """Per station (NULL for garbled messages): rows, messages, quality codes and revisions.

    ``rows`` counts table rows, ``messages`` distinct ``obs_id``; quality and
    temperature counts are over distinct messages; ``revised`` counts
    observations with more than one version.
    """
    # Both steps below group within one observation, so they share this shuffle.
    spread = hourly.repartition("station", "obs_time")
    messages = spread.groupBy("station", "obs_time", "obs_id", "received_at", "temp_c", "quality").agg(
        F.count(F.lit(1)).alias("copies")
    )
    observations = messages.groupBy("station", "obs_time").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("quality") == "0").alias("good"),
        F.count_if(F.col("quality") == "1").alias("suspect"),
        F.count_if(F.col("quality") == "9").alias("missing"),
        F.count_if(F.col("temp_c").isNull()).alias("no_temp"),
    )
    counts = ["rows", "messages", "good", "suspect", "missing", "no_temp"]
    return observations.groupBy("station").agg(
        *(F.sum(c).alias(c) for c in counts),
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("messages") > 1).alias("revised"),
    )
