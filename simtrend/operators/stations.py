"""Parsing raw daily station lines into typed records, and line-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtrend.functions import station_fields as S
from simtrend.sources.tables import distinct_rows

RECORD_COLUMNS = [
    "file_name", "line_no", "station", "year", "month", "day", "extra_4",
    "tmin", "tmin_flag", "tmean", "tmean_flag", "tmax", "tmax_flag",
    "extra_11", "extra_12", "extra_13", "extra_14",
]


def distinct_station_lines(station_lines: DataFrame) -> DataFrame:
    """Distinct ``(file_name, line_no, line)`` rows; reloaded copies collapse."""
    return distinct_rows(station_lines, "file_name", "line_no", "line")


def _classify(f: Column) -> Column:
    """Date parts, date and malformation reason of one record's fields."""
    year = S.integer_field(S.field(f, S.YEAR))
    month = S.integer_field(S.field(f, S.MONTH))
    day = S.integer_field(S.field(f, S.DAY))
    obs_date = S.calendar_date(year, month, day)
    n = F.size(f)
    reason = (
        F.when(n == 0, "blank")
        .when(n != S.RECORD_FIELDS, "field_count")
        .when(obs_date.isNull(), "bad_date")
    )
    return F.struct(
        year.alias("year"), month.alias("month"), day.alias("day"),
        obs_date.alias("obs_date"), reason.alias("reason"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into standard fields and give the reason it is malformed, if any.

    Adds ``fields``, ``year``, ``month``, ``day``, ``obs_date`` and ``reason``:
    'blank' (no field), 'field_count' (not 15 fields) or 'bad_date' (fields 1
    to 3 are not integers forming a real date); NULL for a well-formed line.

    The classification is evaluated as a lambda over the split, so the split
    appears once in it; when the optimizer pushes a filter on ``reason`` down
    to the scan, the regex still runs once per line rather than once per use.
    """
    with_fields = lines.withColumn("fields", S.standard_fields(F.col("line")))
    parsed = with_fields.withColumn("p", F.transform(F.array("fields"), _classify)[0])
    return parsed.select(
        *lines.columns, "fields", "p.year", "p.month", "p.day", "p.obs_date", "p.reason"
    )


def records_from_classified(classified: DataFrame) -> DataFrame:
    """Typed records of the well-formed lines; invalid readings become NULL."""
    f = F.col("fields")

    def text(i: int):
        return S.field(f, i)

    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no",
        text(S.STATION).alias("station"),
        "year", "month", "day",
        text(S.EXTRA_4).alias("extra_4"),
        S.reading(text(S.TMIN), text(S.TMIN_FLAG)).alias("tmin"),
        text(S.TMIN_FLAG).alias("tmin_flag"),
        S.reading(text(S.TMEAN), text(S.TMEAN_FLAG)).alias("tmean"),
        text(S.TMEAN_FLAG).alias("tmean_flag"),
        S.reading(text(S.TMAX), text(S.TMAX_FLAG)).alias("tmax"),
        text(S.TMAX_FLAG).alias("tmax_flag"),
        text(11).alias("extra_11"), text(12).alias("extra_12"),
        text(13).alias("extra_13"), text(14).alias("extra_14"),
        "obs_date",
        # Raw tmin text, for sentinel counting in quality reports.
        text(S.TMIN).alias("tmin_text"),
    )


def station_records(station_lines: DataFrame) -> DataFrame:
    """Typed records of the distinct well-formed lines (with ``obs_date``)."""
    return records_from_classified(classify_lines(distinct_station_lines(station_lines))).drop("tmin_text")


def stored_records(station_lines: DataFrame) -> DataFrame:
    """Typed records of all well-formed lines, reloaded copies included, for results that copies cannot change."""
    return records_from_classified(classify_lines(station_lines.select("file_name", "line_no", "line"))).drop("tmin_text")


def malformed_lines(station_lines: DataFrame) -> DataFrame:
    """Distinct lines that cannot be parsed, each with its reason."""
    classified = classify_lines(distinct_station_lines(station_lines))
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def field_counts(station_lines: DataFrame) -> DataFrame:
    """Per file: lines by legacy field count (14, 15, 16, other) and lines of 15 standard fields."""
    lines = distinct_station_lines(station_lines)
    legacy_n = F.size(S.legacy_fields(F.col("line")))
    standard_n = F.size(S.standard_fields(F.col("line")))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(legacy_n == 14).alias("legacy_14"),
        F.count_if(legacy_n == 15).alias("legacy_15"),
        F.count_if(legacy_n == 16).alias("legacy_16"),
        F.count_if(~legacy_n.isin(14, 15, 16)).alias("legacy_other"),
        F.count_if(standard_n == 15).alias("standard_15"),
    )


def quality_summary(station_lines: DataFrame) -> DataFrame:
    """Per file: lines, malformed lines, records, valid readings, sentinels and flags."""
    classified = classify_lines(distinct_station_lines(station_lines))
    ok = F.col("reason").isNull()
    f = F.col("fields")
    tmin_text, tmin_flag = S.field(f, S.TMIN), S.field(f, S.TMIN_FLAG)

    def valid(measure: str):
        value_i, flag_i = S.MEASURES[measure]
        return S.reading(S.field(f, value_i), S.field(f, flag_i)).isNotNull()

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("malformed"),
        F.count_if(ok).alias("records"),
        F.count_if(ok & valid("tmin")).alias("valid_tmin"),
        F.count_if(ok & valid("tmean")).alias("valid_tmean"),
        F.count_if(ok & valid("tmax")).alias("valid_tmax"),
        F.count_if(ok & F.coalesce(S.is_sentinel(tmin_text), F.lit(False))).alias("sentinel_tmin"),
        F.count_if(ok & (tmin_flag == S.MISSING_FLAG)).alias("flagged_tmin"),
    )


def legacy_records(station_lines: DataFrame) -> DataFrame:
    """Distinct lines split the legacy way: ``(file_name, line_no, fields)``.

    Only records of exactly 15 legacy fields are kept.
    """
    lines = distinct_station_lines(station_lines)
    return (
        lines.select("file_name", "line_no", S.legacy_fields(F.col("line")).alias("fields"))
        .where(F.size("fields") == S.RECORD_FIELDS)
    )


def duplicate_days(records: DataFrame) -> DataFrame:
    """Station days with more than one record, and whether the copies disagree.

    Fields 4 to 14 are compared as parsed values, NULL equal to NULL.
    """
    payload = F.struct(
        "extra_4", "tmin", "tmin_flag", "tmean", "tmean_flag", "tmax", "tmax_flag",
        "extra_11", "extra_12", "extra_13", "extra_14",
    )
    return (
        records.groupBy("station", "obs_date")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(payload).alias("versions"))
        .where(F.col("records") > 1)
        .select("station", "obs_date", "records", (F.col("versions") > 1).alias("conflicting"))
    )
