"""Loads that add to stored tables: late songs, streamed files, compaction, ids, raw drops.

Log records and songs come from the small sample tables; the raw lines are made up for the test.
"""

import datetime as dt
import json
import os
import subprocess
import sys
import threading
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import starmart
from starmart.operators.staging import stage_events, stage_songs
from starmart.operators.star import FACT_KEY
from starmart.plans import jobs, pipeline
from starmart.plans.warehouse import Warehouse
from starmart.schemas import STAGING_EVENTS
from starmart.sources.json_feed import auto_paths
from starmart.sources.tables import raw_log, raw_songs
from tests.conftest import data_dir

bag = lambda df: Counter(map(tuple, df.collect()))


@pytest.fixture
def wh(spark, scratch):
    wh = Warehouse(spark, "i_" + uuid.uuid4().hex[:8], scratch, buckets=4)
    pipeline.reset_schema(wh)
    return wh


@pytest.fixture(scope="module")
def feeds(spark):
    d = data_dir("sf0.001")
    day = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1)
    full = bag(jobs.fact_rows(spark, d).select(*FACT_KEY))
    return raw_log(spark, d).withColumn("day", day), raw_songs(spark, d), full


def stored_facts(wh):
    rows = wh.scan("fact_songplay")
    assert rows.select("songplay_id").distinct().count() == rows.count()
    return bag(rows.select(*FACT_KEY))


def test_late_songs_complete_the_facts(wh, feeds):
    log, songs, full = feeds
    late = F.col("song_file") >= "song_data/N"
    run = pipeline.Run(wh)
    run.step("staging_events", lambda: stage_events(log))
    run.step("staging_songs", lambda: stage_songs(songs.where(~late)))
    pipeline.build_star(run)
    before, highest = stored_facts(wh), wh.stored_max_id("fact_songplay")
    # The first of the known songs arrives once more with the new ones: its facts are not added again.
    again = songs.where(~late).orderBy("song_file").limit(30)
    added = pipeline.append_songs(wh, stage_songs(songs.where(late).unionByName(again)))
    assert before + bag(added.select(*FACT_KEY)) == stored_facts(wh) == full and added.count() > 0
    assert added.agg(F.min("songplay_id")).first()[0] > highest
    assert bag(wh.scan("dim_artists")) == bag(jobs.dim_artists(wh.spark, data_dir("sf0.001")))
    assert bag(wh.scan("dim_songs")) == bag(jobs.dim_songs(wh.spark, data_dir("sf0.001")))


def write_files(log, folder):
    """One file of JSON lines for each day."""
    rows = log.select("day", F.to_json(F.struct(*STAGING_EVENTS.names), {"ignoreNullFields": "false"}).alias("line")).collect()
    lines = {}
    for r in rows:
        lines.setdefault(r.day, []).append(r.line)
    os.makedirs(folder, exist_ok=True)
    for day, own in lines.items():
        Path(folder, f"{day}.json").write_text("\n".join(own) + "\n", encoding="utf-8")


def test_a_repeated_run_adds_nothing(wh, feeds):
    log, songs, _ = feeds
    pipeline.Run(wh).step("staging_songs", lambda: stage_songs(songs))
    some = stage_events(log.where("day < '2024-11-25'"))
    for _ in range(2):
        pipeline.append_events(wh, some, "one")
    n = wh.row_count("fact_songplay")
    wh.compact("staging_events")
    pipeline.append_events(wh, some, "one")
    assert wh.row_count("staging_events") == some.count() and wh.row_count("fact_songplay") == n > 0


def test_reserved_ids_never_overlap(wh):
    found = []
    take = lambda: found.extend(wh.reserve_ids("fact_songplay", 1000) for _ in range(4))
    threads = [threading.Thread(target=take) for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(found) == 16 and all(b - a >= 1000 for a, b in zip(sorted(found), sorted(found)[1:]))


def test_loads_at_the_same_time_are_all_kept(wh, feeds):
    songs = stage_songs(feeds[1]).coalesce(2)
    threads = [threading.Thread(target=wh.append, args=("staging_songs", songs)) for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert wh.row_count("staging_songs") == 4 * songs.count()


def test_compaction_changes_no_rows_and_skips_what_is_not_asked_for(wh, feeds):
    log, songs, full = feeds
    pipeline.Run(wh).step("staging_songs", lambda: stage_songs(songs))
    days = ["", "2024-12-01", "2024-12-15", "2025-01-01", "9"]
    for since, until in zip(days, days[1:]):
        pipeline.append_events(wh, stage_events(log.where((F.col("day") >= since) & (F.col("day") < until))))
    before = wh.scan("fact_songplay")
    rows = bag(before)
    assert wh.compact("fact_songplay", slices=6, id_column="songplay_id") == 4
    assert bag(wh.scan("fact_songplay")) == rows == bag(before) and stored_facts(wh) == full
    assert wh.stored_max_id("fact_songplay") == wh.max_value("fact_songplay", "songplay_id")
    # A few days lie in few loads, and an artist in one bucket of each.
    since, until = dt.datetime(2024, 12, 20), dt.datetime(2024, 12, 23)
    some = wh.scan("fact_songplay", since=since, until=until)
    assert bag(some) == bag(before.where(F.col("start_time").between(since, until))) and some.count() > 0
    files = lambda df: {r[0] for r in df.select("_metadata.file_path").distinct().collect()}
    table = wh.spark.table(wh.name("fact_songplay"))
    every = files(table.where(F.col("load_id").isin(wh.loads("fact_songplay"))))
    assert len(files(table.where(F.col("load_id").isin(wh.loads("fact_songplay", since, until))))) <= len(every) / 3
    assert len(every) <= 7 * wh.buckets + 6  # a task can end within a bucket, which then has one more
    # A second compaction changes no rows; replaced files go only when asked for.
    wh.compact("fact_songplay", slices=6, id_column="songplay_id")
    assert wh.remove_replaced("fact_songplay") == [] and bag(wh.scan("fact_songplay")) == rows


def test_a_raw_drop_with_broken_records(spark, wh):
    song = {"artist_name": "Ann", "title": "Alpha", "song_id": "SO1", "artist_id": "AR1", "duration": 200.0, "year": 2000, "num_songs": 1}
    event = {"artist": "Ann", "song": "Alpha", "userId": "7", "ts": 1541289600100, "level": "free", "page": "NextSong", "sessionId": 1, "status": 200}
    lines = [
        ("in/log_data/a.json", 1, json.dumps(event)), ("in/log_data/a.json", 2, '{"artist": "An'), ("in/log_data/a.json", 3, json.dumps({**event, "song": "Beta"})),
        ("in/song_data/x.json", 1, json.dumps(song)), ("in/song_data/y.json", 1, json.dumps(song)[:30]),
    ]
    known = spark.createDataFrame([{**song, "title": "Beta", "song_id": "SO2"}], "artist_name string, title string, song_id string, artist_id string, duration double, year int, num_songs int")
    known = stage_songs(known.withColumns({c: F.lit(None).cast("double") for c in ("artist_latitude", "artist_longitude")}).withColumn("artist_location", F.lit("")))
    counts = {r.table_name: r.row_count for r in pipeline.run_raw_drop(wh, spark.createDataFrame(lines, "path string, line_no int, line string"), auto_paths(STAGING_EVENTS), known).collect()}
    assert (counts["staging_events"], counts["staging_songs"], counts["fact_songplay"], counts["dim_users"]) == (2, 2, 2, 1)
    assert wh.row_count("load_quarantine_log") == wh.row_count("load_quarantine_song") == 1


def test_commands_start_as_programs_of_their_own(scratch):
    """``reset`` and ``run`` from another folder, in sessions that share only the location."""
    for path, value in (
        ("log_data/a.json", {"artist": "Ann", "song": "Alpha", "userId": "7", "ts": 1541289600100, "level": "free", "page": "NextSong", "sessionId": 1}),
        ("song_data/x.json", {"artist_name": "Ann", "title": "Alpha", "song_id": "SO1", "artist_id": "AR1", "duration": 200.0, "year": 2000, "num_songs": 1}),
        ("paths.json", {"jsonpaths": list(auto_paths(STAGING_EVENTS))}),
    ):
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        Path(scratch, path).write_text(json.dumps(value))
    program = Path(starmart.__file__).parents[1] / "music_etl.py"
    store = ["--database", "music", "--location", f"{scratch}/warehouse", "--buckets", "2"]
    feeds = ["--log", f"{scratch}/log_data", "--log-paths", f"{scratch}/paths.json", "--songs", f"{scratch}/song_data"]
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"}
    env.pop("PYTHONPATH", None)
    for args, rows in ((["run", *store, *feeds], 1), (["reset", *store], 0), (["run", *store, *feeds], 1), (["run", *store, *feeds], 2)):
        done = subprocess.run([sys.executable, program, *args], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        assert f"fact_songplay: {rows} rows" in done.stdout and f"staging_events: {rows} rows" in done.stdout
