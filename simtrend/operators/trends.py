"""Temperature statistics over consecutive and periodic time windows.

Inputs are typed station records (``operators.stations``) with DECIMAL
readings. Means are exact decimal sums divided by counts, so results do not
depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURE_NAMES = ("tmin", "tmean", "tmax")


def mean_of(value: Column | str) -> Column:
    """Average as DOUBLE from an exact decimal sum and the count of non-NULL values."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).cast("double") / F.count(v)


def long_readings(records: DataFrame, measures=MEASURE_NAMES, keys=("station", "obs_date")) -> DataFrame:
    """One row per valid reading: ``(*keys, measure, value)``."""
    long = records.unpivot(list(keys), list(measures), "measure", "value")
    return long.where(F.col("value").isNotNull())


def summary_aggs(value: str = "value") -> list[Column]:
    """n, min, mean and max of a DECIMAL column, as BIGINT and DOUBLEs."""
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.min(v).cast("double").alias("min"),
        mean_of(v).alias("mean"),
        F.max(v).cast("double").alias("max"),
    ]


WINDOW_STARTS = {
    "day": lambda d: d,
    "week": lambda d: F.trunc(d, "week"),
    "month": lambda d: F.trunc(d, "month"),
    "year": lambda d: F.trunc(d, "year"),
}


def window_stats(records: DataFrame, units=("day", "week", "month", "year"), measures=MEASURE_NAMES) -> DataFrame:
    """Count, min, mean, max per unit, station, measure and consecutive calendar window.

    Each reading is exploded to one row per unit and all units aggregate in a
    single shuffle; the partial aggregate runs before it.
    """
    long = long_readings(records, measures)
    starts = F.array(*[
        F.struct(F.lit(u).alias("unit"), WINDOW_STARTS[u](F.col("obs_date")).alias("window_start"))
        for u in units
    ])
    exploded = long.select("station", "measure", "value", F.explode(starts).alias("w")).select(
        "w.unit", "station", "measure", "w.window_start", "value"
    )
    return exploded.groupBy("unit", "station", "measure", "window_start").agg(*summary_aggs())


SLOTS = {
    "month": lambda d: F.month(d),
    "week": lambda d: F.weekofyear(d),
    "weekday": lambda d: F.weekday(d) + 1,
}


def periodic_profile(records: DataFrame, measures=MEASURE_NAMES) -> DataFrame:
    """Statistics per station, recurring slot (month, ISO week, ISO weekday) and measure."""
    long = long_readings(records, measures)
    slots = F.array(*[
        F.struct(F.lit(k).alias("slot_type"), fn(F.col("obs_date")).cast("int").alias("slot"))
        for k, fn in SLOTS.items()
    ])
    exploded = long.select("station", "measure", "value", F.explode(slots).alias("s")).select(
        "station", "s.slot_type", "s.slot", "measure", "value"
    )
    return exploded.groupBy("station", "slot_type", "slot", "measure").agg(*summary_aggs())


def monthly_means(records: DataFrame, measure: str = "tmean") -> DataFrame:
    """Per station and calendar month: n, exact sum and mean of the valid readings."""
    v = F.col(measure)
    return (
        records.where(v.isNotNull())
        .groupBy("station", "year", "month")
        .agg(F.count(v).alias("n"), F.sum(v).alias("total"), mean_of(v).alias("mean"))
    )


def rolling_mean(records: DataFrame, days: int = 7, measure: str = "tmean") -> DataFrame:
    """Trailing ``days``-day count and mean for each station day with a valid reading.

    Readings are first summed per station day, so the window sees at most one
    row per calendar day however many records a day has.
    """
    v = F.col(measure)
    daily = (
        records.where(v.isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.count(v).alias("n_day"), F.sum(v).alias("sum_day"))
    )
    w = Window.partitionBy("station").orderBy(F.unix_date("obs_date")).rangeBetween(1 - days, 0)
    return daily.select(
        "station", "obs_date",
        F.sum("n_day").over(w).alias("n"),
        (F.sum("sum_day").over(w).cast("double") / F.sum("n_day").over(w)).alias("mean"),
    )


def spread_of(value: str = "mean") -> list[Column]:
    """How many rows, and the mean, min, max and population deviation of a DOUBLE column."""
    v = F.col(value)
    return [
        F.count(v).alias("stations"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_pop(v).alias("stddev"),
    ]


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change from the immediately preceding calendar month, NULL across a gap.

    The station's row before counts only if it is the month before, so a gap
    gives NULL rather than the change from an older month.
    """
    w = Window.partitionBy("station").orderBy("month_start")
    months = monthly.select("station", month_start(F.col("year"), F.col("month")).alias("month_start"), "mean")
    before = months.select("*", F.lag("month_start").over(w).alias("last_start"), F.lag("mean").over(w).alias("last_mean"))
    adjoins = F.add_months("last_start", 1) == F.col("month_start")
    return before.select("station", "month_start", "mean", F.when(adjoins, F.col("mean") - F.col("last_mean")).alias("delta"))


def same_month_trend(monthly: DataFrame) -> DataFrame:
    """Per station and calendar month: years, least-squares slope per year, spread of means."""
    return monthly.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col("mean"), F.col("year").cast("double")).alias("slope"),
        F.stddev_pop("mean").alias("stddev"),
    )


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Each station month's departure from the station's mean for that calendar month."""
    w = Window.partitionBy("station", "month")
    return monthly.select(
        "station", "year", "month", "mean", F.avg("mean").over(w).alias("normal")
    ).withColumn("anomaly", F.col("mean") - F.col("normal"))


def warming_trend(anomalies: DataFrame) -> DataFrame:
    """Per station: months, year span and slope of anomaly per decade over t = year + (month-1)/12."""
    t = F.col("year").cast("double") + (F.col("month").cast("double") - 1.0) / 12.0
    return anomalies.groupBy("station").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope(F.col("anomaly"), t) * 10.0).alias("slope_per_decade"),
    )


def coverage(records: DataFrame, measure: str = "tmax") -> DataFrame:
    """First and last date with a valid reading, distinct such dates and records."""
    valid = records.where(F.col(measure).isNotNull())
    return valid.groupBy("station").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("obs_date").alias("days"),
        F.count(F.lit(1)).alias("records"),
    )


def missing_months(records: DataFrame, measure: str = "tmax") -> DataFrame:
    """Calendar months inside each station's span with no valid reading."""
    valid = records.where(F.col(measure).isNotNull()).select(
        "station", F.trunc("obs_date", "month").alias("month_start")
    )
    w = Window.partitionBy("station").orderBy("month_start")
    after = valid.distinct().withColumn("next_start", F.lead("month_start").over(w))
    first, last = F.add_months("month_start", 1), F.add_months("next_start", -1)
    return after.where(first <= last).select(
        "station", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def group_readings(records: DataFrame, measure: str = "tmin") -> DataFrame:
    """All valid readings of each station month as a sorted list; a day recorded more than once adds one reading each time."""
    v = F.col(measure)
    return (
        records.where(v.isNotNull())
        .groupBy("station", "year", "month")
        .agg(F.sort_array(F.collect_list(v)).alias("readings"))
    )


def approx_quantiles(records: DataFrame, measure: str = "tmean", accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station (rank error at most n/accuracy)."""
    v = F.col(measure)
    q = F.percentile_approx(v.cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        records.where(v.isNotNull())
        .groupBy("station")
        .agg(F.count(v).alias("n"), q.alias("q"))
        .select("station", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def record_gaps(records: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days without any record inside each station's span.

    Days are first reduced to distinct station dates, so the window sees at
    most one row per station and calendar day.
    """
    days = records.select("station", "obs_date").distinct()
    w = Window.partitionBy("station").orderBy("obs_date")
    nxt = days.withColumn("next_date", F.lead("obs_date").over(w))
    gaps = nxt.where(F.datediff("next_date", "obs_date") > 1)
    return gaps.select(
        "station",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "obs_date") - 1).alias("days"),
    )
