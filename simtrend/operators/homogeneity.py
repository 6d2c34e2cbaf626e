"""Breaks in station records that the other stations don't share, such as a moved instrument.

The standard normal homogeneity test (Alexandersson, 1986) on yearly differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def differences_from_others(anomalies: DataFrame) -> DataFrame:
    """Each station's yearly anomaly minus the average of all other stations' (station, year, d); years without others are left out."""
    yearly = anomalies.groupBy("station", "year").agg(F.avg("anomaly").alias("y"))
    # One row per calendar year, however many stations there are.
    every = yearly.groupBy("year").agg(F.sum("y").alias("total"), F.count(F.lit(1)).alias("stations"))
    others = (F.col("total") - F.col("y")) / (F.col("stations") - 1)
    return yearly.join(every, "year").where("stations > 1").select("station", "year", (F.col("y") - others).alias("d"))


def break_test(anomalies: DataFrame) -> DataFrame:
    """The likeliest break of each station of ``anomalies`` (station, year, anomaly).

    Returns station, years (compared with others), t_max (the test's largest value),
    break_after (the last year before the break, the earliest if several are equally
    likely) and shift (mean difference after it minus before). The last three are NULL
    with fewer than two years or without any difference between years.
    """
    whole = Window.partitionBy("station")
    upto = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = differences_from_others(anomalies).select(
        "station", "year", "d", F.count(F.lit(1)).over(whole).alias("n"), F.count(F.lit(1)).over(upto).alias("k"),
        F.avg("d").over(whole).alias("mean"), F.stddev_pop("d").over(whole).alias("deviation"),
        (F.max("d").over(whole) - F.min("d").over(whole)).alias("range"),
        F.avg("d").over(upto).alias("before"), F.sum("d").over(whole).alias("total"), F.sum("d").over(upto).alias("sum"),
    )
    after = (F.col("total") - F.col("sum")) / (F.col("n") - F.col("k"))
    split = series.where((F.col("k") < F.col("n")) & (F.col("range") > TOLERANCE)).withColumn("after", after)
    z = {x: (F.col(x) - F.col("mean")) / F.col("deviation") for x in ("before", "after")}
    t = F.col("k") * z["before"] * z["before"] + (F.col("n") - F.col("k")) * z["after"] * z["after"]
    tested = split.withColumn("t", t).withColumn("t_max", F.max("t").over(whole))
    likeliest = F.when(F.col("t") >= F.col("t_max") * (1 - TOLERANCE), F.struct("year", (F.col("after") - F.col("before")).alias("shift")))
    found = tested.groupBy("station").agg(F.max("t").alias("t_max"), F.min(likeliest).alias("at"))
    years = series.groupBy("station").agg(F.count(F.lit(1)).alias("years"))
    return anomalies.select("station").distinct().join(years, "station", "left").join(found, "station", "left").select(
        "station", F.coalesce("years", F.lit(0)).alias("years"), "t_max", F.col("at.year").alias("break_after"), F.col("at.shift").alias("shift")
    )
