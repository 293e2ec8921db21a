"""Approximate summaries stay within their stated error of the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_listener_estimates(spark, folder):
    d = data_dir(folder)
    fact = jobs.fact_songplay(spark, d).where(F.col("song_id").isNotNull())
    exact = {r.song_id: (r.plays, r.listeners) for r in fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")).collect()}
    est = {r.song_id: (r.plays, r.listeners_est) for r in jobs.approx_song_listeners(spark, d).collect()}
    assert est.keys() == exact.keys()
    close = 0
    for song, (plays, listeners) in exact.items():
        got_plays, got = est[song]
        assert got_plays == plays
        assert abs(got - listeners) <= max(0.15 * listeners, 2)
        close += abs(got - listeners) <= 0.05 * listeners
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_session_quantiles_rank(spark, folder):
    d = data_dir(folder)
    values = sorted(r[0] for r in jobs.session_summary(spark, d).select("listen_seconds").collect())
    n = len(values)
    for r in jobs.approx_session_quantiles(spark, d).collect():
        assert r.value in values
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        # some rank of the returned value lies within q*n +- 0.01*n
        assert lo <= r.q * n + 0.01 * n and hi >= r.q * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = data_dir(folder)
    fact = jobs.fact_songplay(spark, d).where(F.col("song_id").isNotNull())
    counts = {r.song_id: r[1] for r in fact.groupBy("song_id").count().collect()}
    n = sum(counts.values())
    got = {r.song_id: r.plays_est for r in jobs.approx_heavy_hitter_songs(spark, d).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= got.keys()
    for s, est in got.items():
        assert counts[s] >= 0.009 * n
        assert abs(est - counts[s]) <= 0.001 * n
