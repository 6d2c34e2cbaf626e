"""Approximate jobs stay inside their error bounds; plans stay on the JVM and prune."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from simtrend.operators.stations import station_records
from simtrend.plans import books, hourly, search, stations
from simtrend.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_vocabulary_size_within_five_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = books.term_counts(spark, folder).groupBy("book_id").agg(F.count(F.lit(1)).alias("v"))
    approx = books.approx_vocabulary_size(spark, folder)
    joined = exact.join(approx, "book_id", "full").collect()
    assert joined
    for r in joined:
        assert r.v is not None and r.v_estimate is not None
        assert r.v_estimate >= 1 and abs(r.v_estimate - r.v) <= 0.05 * r.v


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_quantiles_rank_bound(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    recs = station_records(read_table(spark, folder, "station_lines"))
    values = {}
    for r in recs.where("tmean IS NOT NULL").select("station", "tmean").collect():
        values.setdefault(r.station, []).append(float(r.tmean))
    result = stations.approx_reading_quantiles(spark, folder).collect()
    assert {r.station for r in result} == set(values)
    for r in result:
        xs = sorted(values[r.station])
        n = len(xs)
        assert r.n == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (r.station, p, got)
            slack = 0.01 * n + 1
            assert any(abs(k - p * n) <= slack for k in ranks), (r.station, p, got)


JOBS = [
    books.book_similarity_report, books.score_pairs, books.corpus_word_count, stations.station_window_stats,
    stations.rolling_mean, hourly.hourly_window_stats, hourly.daily_vs_hourly_check,
    search.similarity_join, search.book_simhash, search.most_similar_books,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plans(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_single_station_read_is_pushed_to_the_scan(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    df = stations.station_monthly_tmax(spark, folder, "40000", out_dir=f"{scratch}/out")
    plan = _plan(df)
    assert "PushedFilters" in plan and "f40000.dat" in plan


def test_station_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(stations.station_coverage(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
