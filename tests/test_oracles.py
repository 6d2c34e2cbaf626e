"""Every job with reference SQL, compared with DuckDB on the dirty and the smallest tables."""

import os

import pytest

from compare import compare
from simtrend.plans import  hourly_sql, search
from simtrend.streaming import daily_means, hourly_feed, pair_scores, station_months, term_count_upsert

STREAMING_JOBS = {
    "ingest_hourly_feed": hourly_feed.ingest_hourly_feed,
    "streaming_daily_means": daily_means.streaming_daily_means,
    "streaming_station_month_means": station_months.streaming_station_month_means,
    "streaming_pair_scores": pair_scores.streaming_pair_scores,
    "upsert_book_term_counts": term_count_upsert.upsert_book_term_counts,
}


@pytest.mark.parametrize("name", list(STREAMING_JOBS))
def test_streaming_job_final_result_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    problems = compare(STREAMING_JOBS[name](spark, folder), folder, hourly_sql.STREAMING_QUERIES[name])
    assert not problems, problems
