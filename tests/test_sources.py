"""Raw text sources and the text-line sink: exact round trips through plain files."""

import os

from conftest import write_tables
from pyspark.sql import functions as F
from simtrend.plans import books
from simtrend.sources.tables import read_table


def _write_files(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_legacy_station_job_output_is_ordered(spark, data_root):
    from simtrend.plans import stations

    rows = stations.august_station_means(spark, os.path.join(data_root, "odd")).collect()
    keys = [(r.year, r.month, r.station) for r in rows]
    assert keys == sorted(keys)


def test_book_text_round_trip_fails_only_for_byte_order_marks(spark, data_root, scratch):
    from simtrend.plans import books

    folder = os.path.join(data_root, "odd")
    result = {r.book_id: r for r in books.book_text_round_trip(spark, folder, out_dir=f"{scratch}/export").collect()}
    lines = read_table(spark, folder, "book_lines")
    catalog = read_table(spark, folder, "books")
    bom_books = {
        r.book_id
        for r in catalog.join(lines, "file_name").where(F.col("value").startswith("﻿")).select("book_id").collect()
    }
    failed = {b for b, r in result.items() if not r.round_trip_ok}
    assert failed <= bom_books
    assert all(r.round_trip_ok for b, r in result.items() if b not in bom_books)


def test_book_text_round_trip_made_up_books(spark, scratch):
    import datetime as dt

    from conftest import write_tables
    from simtrend.plans import books

    # Made-up catalog: book 2 opens with a byte-order mark.
    t0 = dt.datetime(2020, 1, 1)
    folder = write_tables(
        spark, f"{scratch}/tables",
        books=([(1, "a.txt", "A", None, "en", t0), (2, "b.txt", "B", None, "en", t0)],
               "book_id long, file_name string, title string, author string, language string, added_at timestamp"),
        book_lines=([("a.txt", 1, "one two, two"), ("a.txt", 2, ""), ("b.txt", 1, "﻿The end"),
                     ("b.txt", 2, "The")], "file_name string, line_no long, value string"),
    )
    got = {r.book_id: (r.terms, r.tokens, r.mismatched_terms) for r in
           books.book_text_round_trip(spark, folder, out_dir=f"{scratch}/export").collect()}
    assert got == {1: (2, 3, 0), 2: (3, 3, 2)}


def test_command_line_runs_a_job(spark, data_root, scratch):
    from simtrend.__main__ import main

    folder = os.path.join(data_root, "sf0.001")
    main(["search.most_similar_books", folder, f"{scratch}/out", "k=2"])
    df = spark.read.parquet(f"{scratch}/out")
    assert df.columns == ["book_id", "rank", "match_id", "cosine"]
    assert df.agg(F.max("rank")).first()[0] <= 2


def test_only_spaces_and_tabs_make_a_blank_line(spark, scratch):
    lines = ["", " \t", "\r", "\x85", "a"]
    write_tables(
        spark,
        scratch,
        books=([(1, "a.txt", "A", None, None, None)], "book_id long, file_name string, title string, author string, language string, added_at timestamp"),
        book_lines=([("a.txt", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, value string"),
    )
    assert [r.blank_lines for r in books.book_line_profile(spark, scratch).collect()] == [2]
