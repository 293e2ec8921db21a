"""Listening reports over the star schema and the staged log.

Aggregations are written so that the work partitions on their group keys and combines
map-side: counts and sums are partial aggregates, and distinct counts are planned by Spark
as an aggregate on (group, value) first, so a group holding a large share of all rows is
spread over many tasks before its final, already-reduced merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import hour_window, start_time

NEXT_SONG = "NextSong"


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with rank 1..n. Only ``n`` rows reach the window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def plays_and_listeners(fact: DataFrame, by: list[str]) -> DataFrame:
    """plays (fact rows) and listeners (distinct non-null user_id) per group."""
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )


def top_songs(fact: DataFrame, songs_unique: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played songs (ties by song_id), with plays, listeners and title."""
    per_song = plays_and_listeners(fact.where(F.col("song_id").isNotNull()), ["song_id"])
    top = _ranked(per_song, [F.col("plays").desc(), F.col("song_id").asc()], n)
    titles = songs_unique.select("song_id", "title")
    return top.join(titles, "song_id", "left").select("rank", "song_id", "title", "plays", "listeners")


def top_artists(fact: DataFrame, artists_unique: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played artists (ties by artist_id), with plays, listeners and name."""
    per_artist = plays_and_listeners(fact.where(F.col("artist_id").isNotNull()), ["artist_id"])
    top = _ranked(per_artist, [F.col("plays").desc(), F.col("artist_id").asc()], n)
    names = artists_unique.select("artist_id", F.col("name").alias("artist_name"))
    return top.join(names, "artist_id", "left").select("rank", "artist_id", "artist_name", "plays", "listeners")


def plays_by_weekday_hour(fact_time: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday, hour, level) of facts with calendar parts."""
    return plays_and_listeners(fact_time, ["weekday", "hour", "level"]).select("weekday", "hour", "level", "plays", "listeners")


def plays_by_level_daily(fact: DataFrame) -> DataFrame:
    """Plays and listeners per (date, level) of facts with a start time."""
    dated = fact.where(F.col("start_time").isNotNull()).withColumn("date", F.to_date("start_time"))
    return plays_and_listeners(dated, ["date", "level"]).select("date", "level", "plays", "listeners")


def plays_by_location(fact: DataFrame) -> DataFrame:
    """Plays and listeners per stored user location (null is its own group)."""
    return plays_and_listeners(fact, ["location"]).select("location", "plays", "listeners")


def user_play_summary(fact: DataFrame) -> DataFrame:
    """Per user: plays, distinct songs, distinct sessions, first and last play."""
    return (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("song_id").alias("songs"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )


def user_song_counts(fact: DataFrame) -> DataFrame:
    """How often each user played each song, and when last."""
    return (
        fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.max("start_time").alias("last_play"))
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per calendar date: distinct users, distinct paying users and event rows.

    Two explicit aggregation steps: first per (date, user), which combines a user's events
    map-side, then per date over at most one row per active user.
    """
    per_user = (
        events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
        .select(F.to_date(start_time("ts")).alias("date"), F.col("userId").alias("user_id"), "level")
        .groupBy("date", "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(F.when(F.col("level") == F.lit("paid"), 1).otherwise(0)).alias("paid"),
        )
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("paid").cast("long").alias("paid_users"),
        F.sum("events").cast("long").alias("events"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (user_id, session_id): events, song plays, listening seconds, start and end."""
    st = start_time("ts")
    is_play = F.col("page") == F.lit(NEXT_SONG)
    return (
        events.select(
            F.col("userId").alias("user_id"),
            F.col("sessionId").alias("session_id"),
            is_play.alias("is_play"),
            F.when(is_play, F.col("length")).alias("play_length"),
            st.alias("start_time"),
        )
        .groupBy("user_id", "session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("is_play"), 1)).alias("plays"),
            F.coalesce(F.sum("play_length"), F.lit(0.0)).alias("listen_seconds"),
            F.min("start_time").alias("session_start"),
            F.max("start_time").alias("session_end"),
        )
    )


def page_counts_daily(events: DataFrame) -> DataFrame:
    """Per (date, page as staged): events, distinct users, 404 errors and 307 redirects."""
    return (
        events.where(F.col("ts").isNotNull())
        .withColumn("date", F.to_date(start_time("ts")))
        .groupBy("date", "page")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("userId").alias("users"),
            F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
            F.count(F.when(F.col("status") == 307, 1)).alias("redirects"),
        )
    )


def first_seen_users_daily(events: DataFrame) -> DataFrame:
    """New users per day: users whose least-ts event falls on that day, and the paying ones.

    A user's first event is found by a map-side-combinable minimum over (ts, not paid),
    so among events sharing the least ts a paid one wins.
    """
    first = (
        events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.min(F.struct("ts", (F.col("level") != F.lit("paid")).alias("not_paid"))).alias("f"))
    )
    return (
        first.select(F.to_date(start_time("f.ts")).alias("date"), (~F.col("f.not_paid")).alias("paid"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("new_users"), F.count(F.when(F.col("paid"), 1)).alias("new_paid"))
    )


def level_transitions(events: DataFrame, chunk_ms: int = 86_400_000) -> DataFrame:
    """Per user: first and last level, and counts of free->paid and paid->free steps.

    Events are ordered by (ts, level). The sequence is cut into chunks of ``chunk_ms`` of
    event time per user; steps inside a chunk come from a window over that chunk, and steps
    across chunk borders from a window over the per-chunk summaries. A very active user is
    therefore spread over many tasks instead of sorted whole in one. Repeated records are
    removed first: they add no step.
    """
    ev = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("userId").alias("user_id"), "ts", "level")
        .distinct()
        .withColumn("chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    )
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("ts", "level")
    stepped = ev.withColumn("prev", F.lag("level").over(in_chunk))
    chunks = stepped.groupBy("user_id", "chunk").agg(
        F.count(F.when((F.col("prev") == "free") & (F.col("level") == "paid"), 1)).alias("up"),
        F.count(F.when((F.col("prev") == "paid") & (F.col("level") == "free"), 1)).alias("down"),
        F.min(F.struct("ts", "level")).alias("first"),
        F.max(F.struct("ts", "level")).alias("last"),
    )
    across = Window.partitionBy("user_id").orderBy("chunk")
    linked = chunks.withColumn("prev_last", F.lag("last.level").over(across))
    return linked.groupBy("user_id").agg(
        F.min(F.struct("chunk", F.col("first.level").alias("level"))).getField("level").alias("first_level"),
        F.max(F.struct("chunk", F.col("last.level").alias("level"))).getField("level").alias("last_level"),
        (F.sum("up") + F.count(F.when((F.col("prev_last") == "free") & (F.col("first.level") == "paid"), 1))).cast("long").alias("upgrades"),
        (F.sum("down") + F.count(F.when((F.col("prev_last") == "paid") & (F.col("first.level") == "free"), 1))).cast("long").alias("downgrades"),
    )


def catalog_year_summary(songs_unique: DataFrame) -> DataFrame:
    """Per release year (0 and null are their own groups): songs and duration statistics."""
    return songs_unique.groupBy("year").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def artist_catalog_summary(songs: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Per artist id: catalog tracks, distinct songs and distinct artist versions."""
    tracks = (
        songs.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_distinct("song_id").alias("songs"))
    )
    versions = artists_dim.groupBy("artist_id").agg(F.count(F.lit(1)).alias("versions"))
    return tracks.join(versions, "artist_id", "left").select(
        "artist_id", "tracks", "songs", F.coalesce("versions", F.lit(0)).cast("long").alias("versions")
    )


def catalog_play_coverage(songs: DataFrame, fact: DataFrame) -> DataFrame:
    """For songs and artists: catalog ids, how many occur in the facts, and the share."""

    def coverage(entity: str, key: str) -> DataFrame:
        catalog = songs.where(F.col(key).isNotNull()).select(key).distinct()
        played = fact.where(F.col(key).isNotNull()).select(key).distinct().withColumn("played", F.lit(1))
        return (
            catalog.join(played, key, "left")
            .agg(F.count(F.lit(1)).alias("total"), F.count("played").alias("played"))
            .select(
                F.lit(entity).alias("entity"),
                "total",
                "played",
                (F.col("played") / F.col("total")).alias("share"),
            )
        )

    return coverage("song", "song_id").unionByName(coverage("artist", "artist_id"))


def hourly_plays(events: DataFrame) -> DataFrame:
    """Per hour of event time: song plays and distinct listeners."""
    plays = events.where((F.col("page") == F.lit(NEXT_SONG)) & F.col("ts").isNotNull())
    return (
        plays.select(hour_window("ts").alias("window_start"), F.col("userId").alias("user_id"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


# Client agent strings read 'App/version (platform; device) ...', sometimes quoted.
AGENT_APP_PATTERN = r'^"?([^/" ]+)/'
AGENT_PLATFORM_PATTERN = r"\(([^;)]+)"


def plays_by_user_agent(fact: DataFrame) -> DataFrame:
    """Plays and listeners per client app and platform, parsed from the stored agent.

    app is the agent's first token before '/', platform the first field inside its
    parentheses; either is null when the agent is null or does not have that shape.
    """
    app = F.nullif(F.regexp_extract("user_agent", AGENT_APP_PATTERN, 1), F.lit(""))
    platform = F.nullif(F.regexp_extract("user_agent", AGENT_PLATFORM_PATTERN, 1), F.lit(""))
    return plays_and_listeners(fact.select(app.alias("app"), platform.alias("platform"), "user_id"), ["app", "platform"]).select(
        "app", "platform", "plays", "listeners"
    )
