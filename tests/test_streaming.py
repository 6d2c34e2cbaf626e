"""Streaming jobs: resume after a stop, replayed batches, and equality with the batch rule."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import compare
from simtrend.plans import hourly_sql
from simtrend.sources.tables import read_table
from simtrend.streaming import daily_means, hourly_feed, pair_scores, station_months, term_count_upsert
from simtrend.streaming.common import read_epochs, read_store, stream_source, write_epoch


def _split(src: str, dest: str, stem: str, parts: int, sort_by: list[str] | None = None) -> list[str]:
    """Cut a table into ``parts`` files, in table order or sorted by ``sort_by``."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(c, "ascending") for c in sort_by])
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{stem}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], live: str, upto: int) -> None:
    """Make the first ``upto`` files visible to the stream (as if they had just arrived)."""
    os.makedirs(live, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(live, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_ingest_hourly_feed_resumes_without_loss_or_double_count(spark, odd, scratch):
    paths = _split(os.path.join(odd, "hourly_obs.parquet"), f"{scratch}/all", "hourly_obs", 5)
    live, store, ckpt = f"{scratch}/live", f"{scratch}/store", f"{scratch}/ckpt"
    _stage(paths, live, 2)
    hourly_feed.run_ingest(spark, stream_source(spark, live, "hourly_obs-*.parquet", 1), store, ckpt)
    # Compact after the first stop; later batches land on top of the snapshot.
    assert hourly_feed.compact_store(spark, store) is not None
    _stage(paths, live, 5)
    hourly_feed.run_ingest(spark, stream_source(spark, live, "hourly_obs-*.parquet", 1), store, ckpt)
    # A run with nothing new changes nothing.
    hourly_feed.run_ingest(spark, stream_source(spark, live, "hourly_obs-*.parquet", 1), store, ckpt)
    problems = compare(hourly_feed.read_keyed(spark, store), odd, hourly_sql.INGEST_HOURLY_FEED)
    assert not problems, problems
    quarantined = spark.read.parquet(f"{store}/quarantine").select("obs_id").distinct().count()
    expected = read_table(spark, odd, "hourly_obs").where("station IS NULL").select("obs_id").distinct().count()
    assert quarantined == expected


def test_replayed_epoch_replaces_its_output(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_epoch(df, f"{scratch}/t", 7)
    write_epoch(df, f"{scratch}/t", 7)
    assert read_epochs(spark, f"{scratch}/t", df.schema).count() == 1


@pytest.mark.parametrize("sort_by", [["received_at", "obs_id"], ["quality", "temp_c"]])
def test_streaming_daily_means_resume_in_any_order(spark, odd, scratch, sort_by):
    paths = _split(os.path.join(odd, "hourly_obs.parquet"), f"{scratch}/all", "hourly_obs", 4, sort_by)
    live, store, ckpt = f"{scratch}/live", f"{scratch}/store", f"{scratch}/ckpt"
    for upto in (1, 3, 4, 4):
        _stage(paths, live, upto)
        daily_means.run_daily_means(spark, stream_source(spark, live, "hourly_obs-*.parquet", 1), store, ckpt)
    written, still_open = daily_means.written_days(spark, store), daily_means.open_days(spark, store)
    assert written.count() > 0
    problems = compare(written.unionByName(still_open), odd, hourly_sql.STREAMING_DAILY_MEANS)
    assert not problems, problems


def test_counted_messages_correct_written_days(spark, scratch):
    # Made-up messages: (obs_id, station, day of the observation, day of arrival, temperature, quality).
    batches = [
        [(1, "a", 1, 1, 10.0, "0"), (2, "b", 1, 1, 5.0, "0"), (3, "a", 9, 9, 1.0, "0")],
        # In time but read late: one more reading, a revision that removes the only one, and one too late to count.
        [(4, "a", 1, 3, 20.0, "0"), (5, "b", 1, 2, None, "9"), (6, "a", 1, 5, 99.0, "0")],
    ]
    schema = "obs_id long, station string, obs_time timestamp, received_at timestamp, temp_c double, quality string"
    for i, batch in enumerate(batches):
        rows = [
            (n, s, dt.datetime(2020, 1, seen, 6 * (n == 4), tzinfo=dt.UTC), dt.datetime(2020, 1, got, 12, tzinfo=dt.UTC), t, q)
            for n, s, seen, got, t, q in batch
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/live")
        source = stream_source(spark, f"{scratch}/live", "*.parquet", 1)
        daily_means.run_daily_means(spark, source, f"{scratch}/store", f"{scratch}/ckpt")
        got = {(r.station, r.obs_day.day): (r.n, r.mean) for r in daily_means.written_days(spark, f"{scratch}/store").collect()}
        assert got == ({("a", 1): (1, 10.0), ("b", 1): (1, 5.0)}, {("a", 1): (2, 15.0)})[i]
    assert [(r.station, r.n) for r in daily_means.open_days(spark, f"{scratch}/store").collect()] == [("a", 1)]


def test_station_month_means_resume(spark, odd, scratch):
    paths = _split(os.path.join(odd, "station_lines.parquet"), f"{scratch}/all", "station_lines", 3)
    live, store, ckpt = f"{scratch}/live", f"{scratch}/partials", f"{scratch}/ckpt"
    for upto in (2, 3, 3):
        _stage(paths, live, upto)
        station_months.run_station_months(spark, stream_source(spark, live, "station_lines-*.parquet", 1), store, ckpt)
        station_months.compact_store(spark, store)
    result = station_months.monthly_from_partials(read_store(spark, store, station_months.PARTIAL_SCHEMA))
    problems = compare(result, odd, hourly_sql.STREAMING_STATION_MONTH_MEANS)
    assert not problems, problems


def test_pair_scores_stream_scores_each_request_once(spark, odd, scratch):
    paths = _split(os.path.join(odd, "compare_requests.parquet"), f"{scratch}/all", "compare_requests", 3)
    live, out, ckpt = f"{scratch}/live", f"{scratch}/scores", f"{scratch}/ckpt"
    tf, stats = pair_scores.stage_corpus(read_table(spark, odd, "books"), read_table(spark, odd, "book_lines"), f"{scratch}/corpus")
    for upto in (1, 3):
        _stage(paths, live, upto)
        pair_scores.run_pair_scores(spark, stream_source(spark, live, "compare_requests-*.parquet", 1), tf, stats, out, ckpt)
    result = pair_scores.read_scores(spark, out)
    assert result.count() == result.select("request_id").distinct().count()
    problems = compare(result, odd, hourly_sql.STREAMING_PAIR_SCORES)
    assert not problems, problems


def test_term_count_upsert_is_idempotent_and_resumes(spark, odd, scratch):
    books = read_table(spark, odd, "books")
    lines = read_table(spark, odd, "book_lines")
    target = f"{scratch}/target"
    tagged = term_count_upsert.with_batch_day(books)
    first_days = tagged.select("batch_day").distinct().orderBy("batch_day").limit(3)
    # Stop after the first three days, then resume with the rest.
    term_count_upsert.apply_batches(tagged.join(first_days, "batch_day"), lines, target)
    term_count_upsert.upsert_pending(spark, books, lines, target)
    once = term_count_upsert.read_term_counts(spark, target)
    problems = compare(once, odd, hourly_sql.UPSERT_BOOK_TERM_COUNTS)
    assert not problems, problems
    # Processing every batch again changes nothing.
    term_count_upsert.upsert_pending(spark, books, lines, target, reprocess=True)
    problems = compare(term_count_upsert.read_term_counts(spark, target), odd, hourly_sql.UPSERT_BOOK_TERM_COUNTS)
    assert not problems, problems


def test_upsert_replaces_rows_of_a_reprocessed_book(spark, scratch):
    target = f"{scratch}/target"
    schema = "book_id long, file_name string, title string, author string, language string, added_at timestamp"
    day1, day2 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 2, 10)
    old_lines = spark.createDataFrame([("f1", 1, "old words")], "file_name string, line_no long, value string")
    new_lines = spark.createDataFrame([("f1", 1, "new")], "file_name string, line_no long, value string")
    books1 = term_count_upsert.with_batch_day(spark.createDataFrame([(1, "f1", "T", None, "en", day1)], schema))
    books2 = term_count_upsert.with_batch_day(spark.createDataFrame([(1, "f1", "T", None, "en", day2)], schema))
    term_count_upsert.apply_batches(books1, old_lines, target)
    term_count_upsert.apply_batches(books2, new_lines, target)
    rows = {(r.book_id, r.term, r.tf) for r in term_count_upsert.read_term_counts(spark, target).collect()}
    assert rows == {(1, "new", 1)}


def test_tables_stored_as_folders_stream_like_single_files(spark, odd, scratch):
    for name in ("hourly_obs", "station_lines", "compare_requests"):
        order = ["received_at", "obs_id"] if name == "hourly_obs" else None
        parts = _split(os.path.join(odd, f"{name}.parquet"), f"{scratch}/all/{name}", "part", 3, order)
        _stage(parts, f"{scratch}/tables/{name}.parquet", 2)
    for name in ("books", "book_lines"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), f"{scratch}/tables/{name}.parquet")
    jobs = [
        (hourly_feed.ingest_hourly_feed, hourly_sql.INGEST_HOURLY_FEED),
        (daily_means.streaming_daily_means, hourly_sql.STREAMING_DAILY_MEANS),
        (station_months.streaming_station_month_means, hourly_sql.STREAMING_STATION_MONTH_MEANS),
        (pair_scores.streaming_pair_scores, hourly_sql.STREAMING_PAIR_SCORES),
    ]
    for job, _ in jobs:
        job(spark, f"{scratch}/tables", f"{scratch}/{job.__name__}")
    for name in ("hourly_obs", "station_lines", "compare_requests"):
        parts = [f"{scratch}/all/{name}/part-{i:03d}.parquet" for i in range(3)]
        _stage(parts, f"{scratch}/tables/{name}.parquet", 3)
    for job, sql in jobs:
        problems = compare(job(spark, f"{scratch}/tables", f"{scratch}/{job.__name__}"), odd, sql)
        assert not problems, (job.__name__, problems)


BOOKS = "book_id long, file_name string, added_at timestamp"
LINES = "file_name string, line_no long, value string"


def _counts(spark, target):
    return {(r.book_id, r.term, r.tf) for r in term_count_upsert.read_term_counts(spark, target).collect()}


def test_upsert_survives_a_stop_between_its_two_writes(spark, scratch):
    books = spark.createDataFrame([(1, "f1", dt.datetime(2020, 1, 1))], BOOKS)
    lines = spark.createDataFrame([("f1", 1, "some words")], LINES)
    term_count_upsert.upsert_pending(spark, books, lines, scratch)
    # What a stop leaves behind: the counts of the next version without its members.
    lost = spark.createDataFrame([(2, "lost", 9)], term_count_upsert.COUNTS)
    lost.write.parquet(f"{scratch}/counts/version=2")
    assert _counts(spark, scratch) == {(1, "some", 1), (1, "words", 1)}
    more = books.union(spark.createDataFrame([(2, "f2", dt.datetime(2020, 1, 2))], BOOKS))
    more_lines = lines.union(spark.createDataFrame([("f2", 1, "new")], LINES))
    term_count_upsert.upsert_pending(spark, more, more_lines, scratch)
    assert _counts(spark, scratch) == {(1, "some", 1), (1, "words", 1), (2, "new", 1)}


def test_upsert_takes_a_second_book_of_the_same_day_and_empties_a_book(spark, scratch):
    day = dt.datetime(2020, 1, 1, 8)
    books = spark.createDataFrame([(1, "f1", day)], BOOKS)
    lines = spark.createDataFrame([("f1", 1, "old"), ("f2", 1, "late")], LINES)
    term_count_upsert.upsert_pending(spark, books, lines, scratch)
    both = spark.createDataFrame([(1, "f1", day), (2, "f2", day)], BOOKS)
    term_count_upsert.upsert_pending(spark, both, lines, scratch)
    assert _counts(spark, scratch) == {(1, "old", 1), (2, "late", 1)}
    term_count_upsert.upsert_pending(spark, both, lines.where("file_name = 'f2'"), scratch, reprocess=True)
    assert _counts(spark, scratch) == {(2, "late", 1)}
