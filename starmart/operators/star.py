"""The five star-table builds: one fact table and four dimensions, from staged rows.

Each build reads only staging rows, so the five are independent. Every build ends in a
DISTINCT over its whole output row (nulls equal nulls), which Spark runs as a partial
aggregate before the shuffle and a final one after it, so repeated rows collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import calendar_parts, start_time
from starmart.schemas import DIM_ARTISTS, DIM_SONGS, DIM_TIME, DIM_USERS, FACT_SONGPLAY

FACT_KEY = [n for n in FACT_SONGPLAY.names if n != "songplay_id"]


def song_match_keys(songs: DataFrame) -> DataFrame:
    """The catalog side of the event-to-song match: (title, artist_name) -> (song_id, artist_id).

    Repeated catalog rows would only repeat join output that the fact build collapses
    anyway, so they are removed before the join to keep its output small.
    """
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name", "song_id", "artist_id")
        .distinct()
    )


# Share of all plays above which a song's plays are split over several join tasks, and
# into how many.
HOT_SONG_SHARE = 0.01
HOT_SONG_BUCKETS = 32


def match_events_to_songs(events: DataFrame, songs: DataFrame, event_cols: list) -> DataFrame:
    """Inner equi-join of events to songs on song = title and artist = artist_name.

    Comparison is exact (binary: case and blanks count) on the values as staged, that is,
    after the cut to width. Null keys never match. The join is many-to-many: an event pairs
    with every catalog row of its title and artist. A song holding more than
    ``HOT_SONG_SHARE`` of all plays is salted over ``HOT_SONG_BUCKETS`` tasks
    (``operators.skew``), so no task joins a hot song's plays alone; a small catalog is
    still broadcast by adaptive execution once its real size is known.
    """
    from starmart.operators.skew import salted_join

    ev = events.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        *event_cols, "song", "artist"
    )
    sg = song_match_keys(songs)
    return salted_join(ev, sg, ["song", "artist"], ["title", "artist_name"], "inner", HOT_SONG_SHARE, HOT_SONG_BUCKETS)


def fact_rows(events: DataFrame, songs: DataFrame, plays_only: bool = False) -> DataFrame:
    """Distinct song-play facts without their generated id (eight columns).

    No page filter is applied by default, so any event whose song and artist match a
    catalog row becomes a fact; ``plays_only`` keeps only events whose page is 'NextSong'.
    Repeated records and identical plays within one second collapse into one fact.
    """
    if plays_only:
        events = events.where(F.col("page") == F.lit("NextSong"))
    ev = events.select(
        start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
    )
    joined = match_events_to_songs(ev, songs, ["start_time", "user_id", "level", "session_id", "location", "user_agent"])
    return joined.select(*FACT_KEY).distinct()


# Ids that one load can use, and the partitions and rows in each that they allow for.
ID_WIDTH = 1 << 43
ID_PARTITIONS = 1 << 17


def with_songplay_id(facts: DataFrame, first_id: int = 0, width: int = ID_WIDTH) -> DataFrame:
    """Give every fact a distinct bigint id, from ``first_id`` to less than ``first_id + width``.

    Each partition numbers its own rows, in steps of ``ID_PARTITIONS`` from its own number, so
    no single task has to number all. It is sorted first, so that a task that is run again
    gives every fact the id it had before, in whatever order its rows arrive. Ids are not dense.
    More rows than fit into ``width`` are an error, never a repeated id.
    """
    numbered = facts.sortWithinPartitions(*FACT_KEY).withColumn("_n", F.monotonically_increasing_id())
    partition, row = F.shiftright("_n", 33), F.col("_n").bitwiseAND(F.lit((1 << 33) - 1))
    fits = (partition < ID_PARTITIONS) & (row < width // ID_PARTITIONS)
    own_id = F.when(fits, row * ID_PARTITIONS + partition + int(first_id)).otherwise(F.raise_error(F.lit("more facts than reserved ids")).cast("long"))
    return numbered.select(own_id.alias("songplay_id"), *FACT_KEY)


def fact_songplay(events: DataFrame, songs: DataFrame, plays_only: bool = False, first_id: int = 0) -> DataFrame:
    """The song-play fact table: distinct matched plays with a generated ``songplay_id``."""
    return with_songplay_id(fact_rows(events, songs, plays_only), first_id)


def dim_users(events: DataFrame) -> DataFrame:
    """Every distinct user version (id, names, gender, level) seen in the log, any page."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
        .select(*DIM_USERS.names)
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Every distinct song version in the catalog with a song id, played or not."""
    return songs.where(F.col("song_id").isNotNull()).select(*DIM_SONGS.names).distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Every distinct artist version in the catalog with an artist id."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("lattitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
        .select(*DIM_ARTISTS.names)
    )


def time_rows(start_times: DataFrame) -> DataFrame:
    """Calendar parts of each distinct non-null ``start_time``.

    The parts are computed after the distinct, once per second rather than once per event.
    """
    distinct = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time")
    return distinct.select("start_time", *[parts[n].alias(n) for n in DIM_TIME.names[1:]])


def dim_time(events: DataFrame) -> DataFrame:
    """Each distinct event second of the log, any page, with its calendar parts."""
    return time_rows(events.select(start_time("ts").alias("start_time")))


def dim_time_plays_only(facts: DataFrame) -> DataFrame:
    """The time dimension restricted to the seconds of song-play facts."""
    return time_rows(facts)
