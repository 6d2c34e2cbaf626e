"""Row order of reports, and the tables that the ingest jobs write."""

import os

from simtrend.plans import books, stations


def test_station_reports_keep_their_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    monthly = [(r.station, r.year, r.month) for r in stations.station_monthly_tmax(spark, folder).collect()]
    august = [(r.year, r.station) for r in stations.august_station_means_standard(spark, folder).collect()]
    assert monthly and monthly == sorted(monthly)
    assert august and august == sorted(august)


def test_station_ingest_sets_bad_lines_aside_and_replaces_its_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    for _ in range(2):
        records = stations.ingest_station_records(spark, folder, scratch)
        bad = spark.read.parquet(f"{scratch}/quarantine")
        assert bad.count() == stations.malformed_station_lines(spark, folder).count() > 0
        lines = spark.read.parquet(f"{folder}/station_lines.parquet").select("file_name", "line_no", "line").distinct()
        assert records.count() + bad.count() == lines.count()


def test_book_ingest_sets_unknown_files_aside_and_replaces_its_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    orphans = books.orphan_book_files(spark, folder)
    for _ in range(2):
        books.ingest_book_lines(spark, folder, scratch)
        aside = {r.file_name for r in spark.read.parquet(f"{scratch}/quarantine").select("file_name").distinct().collect()}
        assert aside == {r.file_name for r in orphans.where("kind = 'no_catalog'").collect()}
        empty = {r.book_id for r in spark.read.parquet(f"{scratch}/books_without_lines").collect()}
        assert empty == {r.book_id for r in orphans.where("kind = 'no_file'").collect()}
