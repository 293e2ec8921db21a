"""A small hand-made feed run through the five builds, with every expected row known.

The songs and events are made up for this test. X49 stands for 49 letters 'x', so a
title 'X49é…' is cut inside the 'é' at 50 bytes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import keys, star
from starmart.operators.staging import stage_events, stage_songs
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS

X49 = "x" * 49
SONGS = [
    # num_songs, artist_id, lat, lon, location, artist_name, song_id, title, duration, year
    (1, "AR1", None, None, "Oslo", "Ann", "SO1", "Alpha", 200.0, 2000),
    (1, "AR1", None, None, "Oslo", "Ann", "SO1", "Alpha", 200.0, 2000),
    (1, "AR1", None, None, "", "Ann", "SO2", "Alpha", 210.0, 2001),
    (1, "AR2", None, None, None, "Bo", "SO3", X49 + "éA", 180.0, 0),
    (1, None, None, None, None, "Cy", None, "Gamma", 100.0, 1999),
]


def ev(ts, user, level, page, song, artist, session):
    values = dict.fromkeys(STAGING_EVENTS.names)
    values.update(ts=ts, userId=user, level=level, page=page, song=song, artist=artist, sessionId=session,
                  auth="Logged In", itemInSession=0, method="PUT", status=200)
    return tuple(values[c] for c in STAGING_EVENTS.names)


EVENTS = [
    ev(1541289600100, "7", "free", "NextSong", "Alpha", "Ann", 1),
    ev(1541289600900, "7", "free", "NextSong", "Alpha", "Ann", 1),
    ev(1546214400000, "7", "paid", "NextSong", X49 + "éB", "Bo", 2),
    ev(1609459200000, "", "free", "Home", None, None, 9),
    ev(1541289601000, "8", "free", "Submit Upgrade", "Gamma", "Cy", 3),
    ev(1541289602000, "8", "free", "NextSong", "alpha", "Ann", 3),
    ev(None, "8", "free", "NextSong", "Alpha", "Ann", 3),
]


@pytest.fixture(scope="module")
def staged(spark):
    raw_schema = ", ".join(f"{c.name} {'string' if c.name == 'userId' else c.dtype.simpleString()}" for c in STAGING_EVENTS.columns)
    events = stage_events(spark.createDataFrame(EVENTS, raw_schema))
    songs = stage_songs(spark.createDataFrame(SONGS, STAGING_SONGS.struct))
    return events, songs


def test_fact_rows(staged):
    events, songs = staged
    assert star.fact_songplay(events, songs).count() == 6
    assert star.fact_songplay(events, songs, plays_only=True).count() == 5
    ids = star.fact_songplay(events, songs, first_id=100).select("songplay_id").collect()
    assert len({r[0] for r in ids}) == 6 and min(r[0] for r in ids) >= 100


def test_dimensions_and_audits(staged):
    events, songs = staged
    users = star.dim_users(events)
    assert sorted((r.user_id, r.level) for r in users.collect()) == [(7, "free"), (7, "paid"), (8, "free")]
    assert [r.key_value for r in keys.audit_keys(users, "dim_users", "user_id").collect()] == ["7"]
    assert star.dim_songs(songs).count() == 3
    artists = star.dim_artists(songs)
    assert artists.count() == 3
    assert [r.key_value for r in keys.audit_keys(artists, "dim_artists", "artist_id").collect()] == ["AR1"]
    latest = {r.user_id: r.level for r in keys.users_latest(events).collect()}
    assert latest == {7: "paid", 8: "free"}


def test_time_dimension(staged):
    events, _ = staged
    got = sorted(tuple(r) for r in star.dim_time(events).collect())
    assert got == [
        (dt.datetime(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 4, 0, 0, 1), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 4, 0, 0, 2), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 5),
    ]


def test_salted_join_equals_plain_join(spark):
    from starmart.operators.skew import hot_keys, salted_join

    # made-up rows: key 'h' holds most of the big side and has two partners
    big = spark.createDataFrame([("h", i) for i in range(200)] + [("a", 1), ("b", 2), (None, 3)], "k string, v int")
    small = spark.createDataFrame([("h", "x"), ("h", "y"), ("a", "z"), (None, "n")], "key string, w string")
    assert hot_keys(big, ["k"], 0.2) == [r[0] for r in big.where("k = 'h'").select(F.xxhash64("k")).distinct().collect()]
    for how in ("inner", "left"):
        got = sorted(map(tuple, salted_join(big, small, ["k"], ["key"], how, share=0.2, buckets=8).collect()), key=repr)
        want = sorted(map(tuple, big.join(small, big["k"] == small["key"], how).collect()), key=repr)
        assert got == want


def test_salted_star_joins_equal_plain_ones(spark):
    from starmart.operators import joins
    from starmart.plans import jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    fact = jobs.fact_songplay(spark, d).withColumn("songplay_id", F.lit(0).cast("long"))
    users, songs, artists = jobs.dim_users_latest(spark, d), jobs.dim_songs_unique(spark, d), jobs.dim_artists_unique(spark, d)
    for build in (
        lambda h: joins.fact_with_artists(fact, artists, hot_share=h),
        lambda h: joins.fact_with_songs(fact, songs, hot_share=h),
        lambda h: joins.fact_with_users(fact, users, hot_share=h),
        lambda h: joins.star_join_wide(fact, users, songs, artists, hot_share=h),
    ):
        plain = sorted(map(tuple, build(None).collect()), key=repr)
        salted = sorted(map(tuple, build(0.05).collect()), key=repr)
        assert salted == plain
