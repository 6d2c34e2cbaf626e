"""The plans a large cluster takes: no broadcasts, shuffle joins and AQE skew splits.

At test sizes every lookup side fits a broadcast. Here broadcasting is
switched off (Spark's threshold and the library's own size check), skew
thresholds are tiny so AQE splits partitions, and very large documents take
the bucketed prefix selection. Results must still equal the reference SQL.
"""

import os

import pytest

from compare import compare
from simtrend import runtime
from simtrend.plans import books, books_sql, hourly, hourly_sql, search, search_sql, stations, stations_sql

CASES = [
    (books, books_sql, "term_counts"),
    (books, books_sql, "pair_statistics"),
    (books, books_sql, "book_similarity_report"),
    (books, books_sql, "aligned_vectors"),
    (books, books_sql, "book_line_profile"),
    (books, books_sql, "compare_request_audit"),
    (books, books_sql, "ingest_book_lines"),
    (search, search_sql, "book_similarity_matrix"),
    (search, search_sql, "most_similar_books"),
    (search, search_sql, "similarity_join"),
    (search, search_sql, "author_similarity_matrix"),
    (search, search_sql, "near_duplicate_groups"),
    (stations, stations_sql, "station_window_stats"),
    (stations, stations_sql, "station_file_mismatch"),
    (hourly, hourly_sql, "daily_vs_hourly_check"),
]

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def cluster_plans(spark, monkeypatch):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    monkeypatch.setattr(runtime, "DEFAULT_BROADCAST_ROWS", 0)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("module, sql_module, name", CASES, ids=[c[2] for c in CASES])
def test_shuffle_plans_give_the_same_results(cluster_plans, data_root, module, sql_module, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(module, name)(cluster_plans, folder)
    plan = df._jdf.queryExecution().toString()
    # The only broadcasts left are the dense index's per-partition offsets (one row per partition).
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("_part" in line for line in broadcasts), broadcasts
    problems = compare(df, folder, sql_module.QUERIES[name])
    assert not problems, problems


ZONE_CASES = [
    (hourly, hourly_sql.QUERIES, "hourly_window_stats"),
    (hourly, hourly_sql.QUERIES, "diurnal_profile"),
    (hourly, hourly_sql.QUERIES, "late_hourly_messages"),
    (hourly, hourly_sql.QUERIES, "daily_vs_hourly_check"),
    (stations, stations_sql.QUERIES, "station_window_stats"),
]


@pytest.fixture
def new_york_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("module, queries, name", ZONE_CASES, ids=[c[2] for c in ZONE_CASES])
def test_utc_days_do_not_depend_on_the_session_zone(new_york_session, data_root, module, queries, name):
    folder = os.path.join(data_root, "odd")
    problems = compare(getattr(module, name)(new_york_session, folder), folder, queries[name])
    assert not problems, problems
