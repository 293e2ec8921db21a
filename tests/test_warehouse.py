"""Bucketed tables: round trip, append, interrupted loads, co-located joins."""

import os
import shutil
import uuid

import pytest

from starmart.operators import joins, keys, star
from starmart.operators.staging import stage_events, stage_songs
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import raw_log, raw_songs
from tests.conftest import data_dir


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, "t_" + uuid.uuid4().hex[:8], scratch, buckets=4)


@pytest.fixture(scope="module")
def staged(spark):
    d = data_dir("sf0.001")
    return stage_events(raw_log(spark, d)), stage_songs(raw_songs(spark, d))


def test_append_scan_and_reset(wh, staged):
    _, songs = staged
    dim = star.dim_artists(songs)
    n = dim.count()
    wh.append("dim_artists", dim)
    wh.append("dim_artists", dim)
    assert wh.scan("dim_artists").count() == 2 * n
    assert wh.scan("dim_artists").columns == ["artist_id", "name", "location", "lattitude", "longitude"]
    assert wh.preview("dim_artists", 3, ["artist_id"]).count() == 3
    wh.append("dim_songs", star.dim_songs(songs))
    wh.reset(["dim_artists"])
    assert wh.row_count("dim_artists") == 0 and wh.row_count("dim_songs") > 0
    wh.append("dim_artists", dim)
    assert wh.row_count("dim_artists") == n


def test_artist_join_of_stored_tables_moves_no_data(spark, wh, staged):
    events, songs = staged
    wh.append("fact_songplay", star.fact_songplay(events, songs))
    wh.append("dim_artists", keys.unique_by_key(star.dim_artists(songs), "artist_id"))
    joined = joins.fact_with_artists(wh.scan("fact_songplay"), wh.scan("dim_artists"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # these tables are small enough to broadcast
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" not in plan
    assert joined.count() == star.fact_songplay(events, songs).join(
        keys.unique_by_key(star.dim_artists(songs), "artist_id").select("artist_id"), "artist_id"
    ).count()


def test_ledger_remembers_commits(wh, staged):
    load = wh.append("dim_artists", star.dim_artists(staged[1]), "r1")
    assert wh.committed("r1") == {"dim_artists": load}
    assert wh.committed("r2") == {}


def test_interrupted_loads_are_never_read_and_ids_come_from_the_ledger(wh, staged):
    events, songs = staged
    facts = star.fact_songplay(events, songs)
    load = wh.append("fact_songplay", facts, "r1", "songplay_id")
    wh.write_load("fact_songplay", facts)  # a load whose writer stopped before it was recorded
    # files that a writer moved into place before it could register their partition
    folder = wh.table_path("fact_songplay").removeprefix("file:")
    shutil.copytree(os.path.join(folder, f"load_id={load}"), os.path.join(folder, "load_id=left-behind"))
    for bucketed in (True, False):
        assert wh.scan("fact_songplay", bucketed=bucketed).count() == facts.count()
    assert wh.loads("fact_songplay") == [load]
    assert wh.stored_max_id("fact_songplay", "songplay_id") == wh.max_value("fact_songplay", "songplay_id")


def test_unbucketed_scan_reads_the_same_rows(wh, staged):
    events, songs = staged
    wh.append("fact_songplay", star.fact_songplay(events, songs))
    wh.append("dim_artists", keys.unique_by_key(star.dim_artists(songs), "artist_id"))
    a = wh.scan("fact_songplay").collect()
    b = wh.scan("fact_songplay", bucketed=False).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    joined = joins.fact_with_artists(wh.scan("fact_songplay", bucketed=False), wh.scan("dim_artists", bucketed=False))
    assert joined.count() == joins.fact_with_artists(wh.scan("fact_songplay"), wh.scan("dim_artists")).count()
