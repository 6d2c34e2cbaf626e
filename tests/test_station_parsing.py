"""Station record parsing and the legacy filters on hand-worked lines."""

import math

import pytest

from conftest import write_tables
from simtrend.plans import stations as ST

# Invented readings in the record layout; spacing matters.
LINES = [
    "29263 1999 8 1 0 10.0 0 15.0 0 20.0 0 0.0 0 0 0",
    "29263 1999 8 2 0 12.0 0 17.0 0 23.0 0 0.0 0 0 0",
    "  29263 1999  8   3 0 14.0 0 19.0 0 26.0 0 0.0 0 0 0",
    "29263 1999 8 4 0 999 0 18.0 0 27.0 0 0.0 0 0 0",
    "29263 1999 8 5 0 11.0 9 18.0 0 999.9 9 0.0 0 0 0",
    "29263 1999 8 6 0 11.0 0 18.0 0 25.0 0 0.0 0 0",
    "29263 1999 8 7 0     16.0 0 20.0 0 29.0 0 0.0 0 0 0",
    "29263 1999 10 1 0 -6.0 0 -3.0 0 -1.0 0 0.0 0 0 0",
    "20674 1999 8 1 0 2.0 0 4.0 0 6.0 0 0.0 0 0 0",
    "20674 1999 08 2 0 4.0 0 6.0 0 8.0 0 0.0 0 0 0",
    "20674 2000 8 1 0 999.9 0 5.0 0 9.0 0 0.0 0 0 0",
    "29263 1887 5 1 0 1.0 0 6.0 0 12.5 0 0.0 0 0 0",
    "",
    "29263 2001 2 30 0 1.0 0 2.0 0 3.0 0 0.0 0 0 0",
    "29263 1999 8 9 0 abc 0 2.0 0 3.0 0 0.0 0 0 0",
]


@pytest.fixture(scope="module")
def station_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stations"))
    rows = []
    for i, line in enumerate(LINES):
        station = line.split()[0] if line.strip() else "29263"
        rows.append((f"f{station}.dat", i + 1, line))
    rows.append(rows[0])  # a reloaded copy of the first row
    return write_tables(
        spark, folder,
        station_lines=(rows, "file_name string, line_no long, line string"),
        stations=([("20674", "A", 1.0, 2.0, None, "f20674.dat"), ("29263", "B", 1.0, 2.0, 5, "f29263.dat")],
                  "station string, name string, lat double, lon double, elevation_m int, file_name string"),
    )


def test_legacy_august_means(spark, station_folder):
    rows = {(r.year, r.station): r for r in ST.august_station_means(spark, station_folder).collect()}
    assert (rows[(1999, "20674")].n, rows[(1999, "20674")].mean) == (1, 2.0)
    assert (rows[(1999, "29263")].n, rows[(1999, "29263")].mean) == (3, 12.0)
    assert (rows[(2000, "20674")].n, rows[(2000, "20674")].mean) == (1, 999.9)
    assert rows[(1999, "29263")].line == "(((1999,8),29263),12.000000)"


def test_standard_august_variance(spark, station_folder):
    rows = {(r.year, r.station): r for r in ST.august_tmin_variance(spark, station_folder).collect()}
    assert (rows[(1999, "20674")].n, rows[(1999, "20674")].mean, rows[(1999, "20674")].variance) == (2, 3.0, 1.0)
    r = rows[(1999, "29263")]
    assert (r.n, r.mean, r.variance) == (4, 13.0, 5.0)
    assert (2000, "20674") not in rows


def test_monthly_tmax_legacy_and_standard(spark, station_folder):
    legacy = {(r.station, r.year, r.month): (r.n, r.mean) for r in ST.station_monthly_tmax(
        spark, station_folder, "29263", out_dir=station_folder + "/out").collect()}
    # Lines 1-4 and the line with a non-numeric minimum (maximum 3.0) pass the legacy filters.
    assert legacy[("29263", 1999, 8)] == (5, 19.8)
    assert legacy[("29263", 1887, 5)] == (1, 12.5)
    standard = {(r.station, r.year, r.month): (r.n, r.mean) for r in ST.monthly_tmax_all_stations(spark, station_folder).collect()}
    n, mean = standard[("29263", 1999, 8)]
    assert n == 6 and math.isclose(mean, 128 / 6)
    assert standard[("20674", 1999, 8)] == (2, 7.0)
    written = spark.read.text(station_folder + "/out").collect()
    assert "((29263,(1999,8)),19.800000)" in {r.value for r in written}


def test_quarantine_reasons(spark, station_folder):
    reasons = {r.line_no: r.reason for r in ST.malformed_station_lines(spark, station_folder).collect()}
    assert reasons == {6: "field_count", 13: "blank", 14: "bad_date"}


def test_non_numeric_reading_is_null(spark, station_folder):
    recs = ST.ingest_station_records(spark, station_folder, out_dir=station_folder + "/ingest")
    row = recs.where("line_no = 15").collect()[0]
    assert row.tmin is None and float(row.tmean) == 2.0
    assert recs.count() == len(LINES) - 3


def test_field_counts(spark, station_folder):
    rows = {r.file_name: r for r in ST.station_field_counts(spark, station_folder).collect()}
    r = rows["f29263.dat"]
    assert r.lines == 12 and r.legacy_other == 1 and r.standard_15 == 10
    assert (r.legacy_14, r.legacy_16) == (1, 1)
