"""Splitting and typing of daily station records, as column expressions.

A record has 15 fields: station, year, month, day, a flag, then minimum, mean
and maximum temperature each followed by its flag, precipitation and three
flags. Two splitting modes exist:

* ``legacy``: the legacy split. It trims, turns triple then double
  spaces into one and splits on single spaces, so runs of 5 or 7+ spaces
  leave empty fields.
* ``standard``: fields are the runs of non-whitespace characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim strips.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Field positions (0-based) of the record layout.
STATION, YEAR, MONTH, DAY, EXTRA_4 = 0, 1, 2, 3, 4
TMIN, TMIN_FLAG, TMEAN, TMEAN_FLAG, TMAX, TMAX_FLAG = 5, 6, 7, 8, 9, 10
RECORD_FIELDS = 15

# Readings that stand for a missing value, and the flag that marks one.
MISSING_SENTINELS = ("999", "999.9")
MISSING_FLAG = "9"

READING_TYPE = "decimal(9,2)"

MEASURES = {"tmin": (TMIN, TMIN_FLAG), "tmean": (TMEAN, TMEAN_FLAG), "tmax": (TMAX, TMAX_FLAG)}


def legacy_fields(line: Column) -> Column:
    """Fields under the legacy split (empty inner fields kept)."""
    trimmed = F.btrim(line, F.lit(JAVA_TRIM_CHARS))
    collapsed = F.replace(F.replace(trimmed, F.lit("   "), F.lit(" ")), F.lit("  "), F.lit(" "))
    return F.split(collapsed, " ", -1)


def standard_fields(line: Column) -> Column:
    """Fields as the runs of non-whitespace characters."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the record is shorter."""
    return F.get(fields, i)


def integer_field(text: Column) -> Column:
    """An all-digit field as INT (leading zeros allowed), else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def number(text: Column) -> Column:
    """A numeric field as a wide DECIMAL, NULL when it is not a number."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("decimal(38,10)"))


def is_sentinel(text: Column) -> Column:
    """True when the field is numerically one of the missing-value sentinels."""
    return number(text).isin(*[F.lit(s).cast("decimal(38,10)") for s in MISSING_SENTINELS])


def reading(value: Column, flag: Column) -> Column:
    """A temperature as DECIMAL(9,2); NULL when not numeric, a sentinel or flagged missing."""
    parsed = number(value)
    valid = parsed.isNotNull() & ~is_sentinel(value) & (F.coalesce(flag, F.lit("")) != MISSING_FLAG)
    return F.when(valid, parsed.try_cast(READING_TYPE))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year, month and day, NULL when they form no real date."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
