"""Jobs over the 3-hourly feed ``hourly_obs``, and its check against the daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.operators import hourly as H
from simtrend.operators.stations import stored_records
from simtrend.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_obs")


def hourly_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """n, min, mean, max of current readings per station over hour, day and month windows."""
    return H.hourly_window_stats(H.current_readings(_feed(spark, folder)))


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily temperature cycle: statistics by UTC hour of day per station."""
    return H.diurnal_profile(H.current_readings(_feed(spark, folder)))


def late_hourly_messages(spark: SparkSession, folder: str, grace_hours: int = 48) -> DataFrame:
    """Messages that arrived too late to count toward their day's streaming mean."""
    return H.late_messages(_feed(spark, folder), grace_hours)


def hourly_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Observations revised by later messages: versions, first and final temperature."""
    return H.revision_log(_feed(spark, folder))


def daily_vs_hourly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily minima and maxima from the station files beside those of the feed, per station day."""
    recs = stored_records(read_table(spark, folder, "station_lines"))
    daily = recs.groupBy("station", "obs_date").agg(
        F.min("tmin").cast("double").alias("daily_tmin"), F.max("tmax").cast("double").alias("daily_tmax")
    )
    current = H.current_readings(_feed(spark, folder))
    feed = current.groupBy("station", H.utc_date(F.col("obs_time")).alias("obs_date")).agg(
        F.min("temp_c").alias("feed_min"), F.max("temp_c").alias("feed_max"), F.count(F.lit(1)).alias("feed_n")
    )
    return daily.join(feed, ["station", "obs_date"]).select(
        "station", "obs_date", "daily_tmin", "daily_tmax", "feed_min", "feed_max", "feed_n"
    )


def hourly_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of the feed per station: repeats, quality codes, missing temperatures, revisions."""
    return H.quality_summary(_feed(spark, folder))
