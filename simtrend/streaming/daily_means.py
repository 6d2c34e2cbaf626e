"""Streaming daily mean temperature per station over event time, with bounded lateness.

A message counts only when it arrives by the end of its observation's UTC day
plus a grace period (48 hours by default). The rule looks at the message's own
times, so the result does not depend on the order in which messages are read.

Each micro-batch adds the latest counted version of its observations to a store,
split by month. Then it writes the days that are due: those whose grace period the
feed has passed since the batch before, and those written earlier for which it
brought a counted message. A day's last row is the one that holds; readers skip
days that a correction left without usable readings. Only the months of due days
are read. Days still open follow from the stored versions whenever they are asked
for. A batch that runs again after a stop replaces its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from simtrend.operators import hourly as H
from simtrend.runtime import broadcast_if_small, run_dir
from simtrend.streaming.common import EPOCH, read_epochs, run_available, table_stream, write_epoch

DAY_SCHEMA = "station string, obs_day date, n bigint, mean double"
VERSION_SCHEMA = (
    "station string, obs_time timestamp, obs_id bigint, received_at timestamp, temp_c double, quality string, "
    "obs_day date, obs_month string"
)
CLOSED_SCHEMA = "last_day date"


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _day_means(versions: DataFrame) -> DataFrame:
    """n and mean per station and day; n is 0 for a day without usable readings."""
    value = F.when(F.col("temp_c").isNotNull() & (F.col("quality") != "9"), F.col("temp_c"))
    days = H.latest_versions(versions).groupBy("station", H.utc_date(F.col("obs_time")).alias("obs_day"))
    return days.agg(F.count(value).alias("n"), F.avg(value).alias("mean"))


def _last_closed(spark: SparkSession, store: str, before: int | None = None) -> dt.date | None:
    """The last day whose grace period the feed had passed, at the end or before an epoch."""
    marks = read_epochs(spark, f"{store}/closed", CLOSED_SCHEMA)
    return (marks if before is None else marks.where(F.col(EPOCH) < before)).agg(F.max("last_day")).first()[0]


def run_daily_means(spark: SparkSession, source: DataFrame, store: str, checkpoint: str, grace_hours: int = 48) -> None:
    """Consume a stream of feed messages, writing and correcting closed days in ``store``."""

    def write_batch(messages: DataFrame, epoch: int) -> None:
        session = messages.sparkSession
        seen = Observation()
        counted = H.counted_within_grace(messages.observe(seen, F.max(F.unix_micros("received_at")).alias("now")), grace_hours)
        day = H.utc_date(F.col("obs_time"))
        latest = H.latest_versions(counted).drop("versions").withColumns({"obs_day": day, "obs_month": _month(day)})
        write_epoch(latest.repartition("obs_month", "station"), f"{store}/versions", epoch, "obs_month")

        before = _last_closed(session, store, epoch)
        closed = before
        if seen.get.get("now") is not None:
            passed = (seen.get["now"] - grace_hours * H.MICROS_PER_HOUR) // H.MICROS_PER_DAY - 1
            closed = max(filter(None, [before, dt.date(1970, 1, 1) + dt.timedelta(days=passed)]))
        write_epoch(session.createDataFrame([(closed,)], CLOSED_SCHEMA), f"{store}/closed", epoch)

        versions = read_epochs(session, f"{store}/versions", VERSION_SCHEMA).where(F.col(EPOCH) <= epoch)
        due = versions.where(F.col("obs_day") <= F.lit(closed))
        if before is not None:
            touched = versions.where(F.col(EPOCH) == epoch).select("station", "obs_day", "obs_month").distinct()
            months = [row.obs_month for row in touched.select("obs_month").distinct().collect()]
            due = (
                due.where(F.col("obs_month").isin(months) | (F.col("obs_month") >= before.strftime("%Y-%m")))
                .join(broadcast_if_small(touched.select("station", "obs_day", F.lit(True).alias("touched"))), ["station", "obs_day"], "left")
                .where((F.col("obs_day") > F.lit(before)) | F.col("touched"))
            )
        write_epoch(_day_means(due), f"{store}/days", epoch)

    run_available(source, write_batch, checkpoint)


def written_days(spark: SparkSession, store: str) -> DataFrame:
    """The closed days of ``store``, each with its last correction."""
    days = read_epochs(spark, f"{store}/days", DAY_SCHEMA)
    last = days.groupBy("station", "obs_day").agg(F.max(F.struct(EPOCH, "n", "mean")).alias("last"))
    return last.select("station", "obs_day", "last.n", "last.mean").where("n > 0")


def open_days(spark: SparkSession, store: str) -> DataFrame:
    """Means so far of the days whose grace period the feed has not passed yet."""
    versions = read_epochs(spark, f"{store}/versions", VERSION_SCHEMA)
    closed = _last_closed(spark, store)
    if closed is not None:
        versions = versions.where((F.col("obs_month") >= closed.strftime("%Y-%m")) & (F.col("obs_day") > F.lit(closed)))
    return _day_means(versions).where("n > 0")


def streaming_daily_means(spark: SparkSession, folder: str, work: str | None = None,
                          grace_hours: int = 48) -> DataFrame:
    """Stream ``hourly_obs`` through the daily means and return every day once the feed ends."""
    work = work or run_dir(spark, "streaming_daily_means")
    run_daily_means(spark, table_stream(spark, folder, "hourly_obs"), work, f"{work}/checkpoint", grace_hours)
    return written_days(spark, work).unionByName(open_days(spark, work))
