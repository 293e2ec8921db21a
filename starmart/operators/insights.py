"""How users come back, how long they stay, and what the catalog and its matches are worth."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import last_ms_of_second, start_time
from starmart.operators.keys import asc_nulls_last, first_per_key
from starmart.operators.sequences import as_of, with_next_time, with_previous
from starmart.operators.star import FACT_KEY

VERSION = ["first_name", "last_name", "gender", "level"]


def session_lengths(sessions: DataFrame, events: DataFrame, minutes: int = 10, plays: int = 5) -> DataFrame:
    """Sessions per level, length in steps of ``minutes`` and number of songs in steps of ``plays``.

    A session has the level of its first event. Sessions without any time have no length.
    """
    level = F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(asc_nulls_last(F.col("ts")))], "level"))["level"]
    levels = events.groupBy(F.col("userId").alias("_user"), F.col("sessionId").alias("_session")).agg(level.alias("level"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("session_id").eqNullSafe(F.col("_session"))
    seconds = F.expr("timestampdiff(SECOND, session_start, session_end)")
    return (
        sessions.join(levels, same)
        .select("level", (F.floor(seconds / (60 * minutes)) * minutes).cast("long").alias("minutes_from"),
                (F.floor(F.col("plays") / plays) * plays).cast("long").alias("plays_from"))
        .groupBy("level", "minutes_from", "plays_from").agg(F.count(F.lit(1)).alias("sessions"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """For the users first seen in each week, how many are active in that and each later week."""
    week = F.to_date(F.date_trunc("week", F.to_date(start_time("ts"))))
    active = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(F.col("userId").alias("user_id"), week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = active.join(first, "user_id").groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return later.join(size, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def users_history(events: DataFrame) -> DataFrame:
    """Each user's name, gender and level over time, one row per period without a change."""
    names = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name"}
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).withColumnsRenamed(names)
    order = [f for c in VERSION for f in asc_nulls_last(F.col(c))]
    versions = first_per_key(rows, ["user_id", "ts"], order, VERSION).withColumn("version", F.struct(*VERSION))
    changes = with_previous(versions, ["user_id"], "ts", "version", "before").where(~F.col("version").eqNullSafe(F.col("before")))
    periods = with_next_time(changes, ["user_id"], "ts", "valid_to")
    return periods.select("user_id", *VERSION, F.col("ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def with_user_versions(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the attributes that its user had in ``history`` at the end of its second.

    Facts without user or time are left out. The user's level of that time is ``user_level``;
    ``level`` stays that of the fact.
    """
    timed = fact.dropna(subset=["user_id", "start_time"]).withColumn("_at", last_ms_of_second("start_time"))
    found = as_of(timed, history, ["user_id"], "_at", "valid_from", "_user").where("_user is not null")
    user = [F.col(f"_user.{c}") for c in ("first_name", "last_name", "gender")]
    return found.select("songplay_id", *FACT_KEY, *user, F.col("_user.level").alias("user_level"), "_user.valid_from", "_user.valid_to")


def skipped_songs(events: DataFrame, part: float = 0.5, n: int = 10) -> DataFrame:
    """The ``n`` songs most often followed by another play before ``part`` of their length has passed.

    The next play is the user's next one in the same session, at a later time. Repeated records
    count once. A song without a length, or the last one of a session, is not skipped.
    """
    session = ["userId", "sessionId"]
    plays = events.where("page = 'NextSong'").select(*session, "ts", "song", "artist", "length").dropna(subset=["userId", "ts"]).distinct()
    timed = with_next_time(plays, session, "ts", "next_ts")
    early = ~F.isnan("length") & (F.col("next_ts") - F.col("ts") < F.col("length") * 1000 * part)
    counts = timed.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), F.count_if(early).alias("skips")).where("skips > 0")
    order = [F.desc("skips"), F.asc_nulls_first("song"), F.asc_nulls_first("artist")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "song", "artist", "plays", "skips", (F.col("skips") / F.col("plays")).alias("skip_rate")
    )


def unusual_listeners(fact: DataFrame, times: float = 5) -> DataFrame:
    """Users who play far more songs in a day than others of their level.

    Far more is over the median of that day and level by more than ``times`` the spread, the
    median distance from it, or ``times`` songs where the spread is 0. Medians are taken over
    counts of equal values, which Spark combines before the shuffle, so a day's group may hold
    any number of users.
    """
    group = [F.to_date("start_time").alias("date"), "level"]
    plays = fact.dropna(subset=["user_id", "start_time"]).groupBy(*group, "user_id").agg(F.count(F.lit(1)).alias("plays"))
    middle = lambda rows, c, name: rows.groupBy(F.col("date").alias("_date"), F.col("level").alias("_level")).agg(
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("long").alias(name)
    )
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("level").eqNullSafe(F.col("_level"))
    typical = plays.join(middle(plays, "plays", "median_plays"), same).drop("_date", "_level")
    typical = typical.join(middle(typical, "abs(plays - median_plays)", "spread"), same)
    high = F.col("plays") > F.col("median_plays") + times * F.greatest("spread", F.lit(1))
    return typical.where(high).select("date", "level", "user_id", "plays", "median_plays", "spread")


def played_together(fact: DataFrame, n: int = 10, pairs_per_task: int = 1_000_000) -> DataFrame:
    """For each song the ``n`` songs that share most sessions with it.

    Pairs of songs are many more than the facts they come from. So they are counted first, and
    spread over as many tasks as keep about ``pairs_per_task`` of them in each.
    """
    session = ["user_id", "session_id"]
    songs = fact.select(*session, "song_id").dropna().distinct()
    size = F.count(F.lit(1))
    found = songs.groupBy(*session).agg((size * (size - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    tasks = max(1, math.ceil(found / pairs_per_task))
    pairs = songs.join(songs.withColumnRenamed("song_id", "other_song_id"), session).where("song_id < other_song_id")
    counts = pairs.select("song_id", "other_song_id").repartition(tasks, "song_id", "other_song_id")
    counts = counts.groupBy("song_id", "other_song_id").agg(size.alias("sessions"))
    one = F.struct("song_id", "other_song_id", "sessions")
    other = F.struct(F.col("other_song_id").alias("song_id"), F.col("song_id").alias("other_song_id"), "sessions")
    both = counts.select(F.inline(F.array(one, other))).repartition(tasks, "song_id")
    rank = F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("sessions"), "other_song_id")).cast("int")
    return both.withColumn("rank", rank).where(F.col("rank") <= n).select("song_id", "rank", "other_song_id", "sessions")


def ambiguous_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Titles and artist names that several catalog songs share, and the facts that this adds."""
    keys = ["song", "artist"]
    named = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id").dropna(subset=keys).distinct()
    groups = named.groupBy(*keys).agg(F.count(F.lit(1)).alias("candidates")).where("candidates > 1")
    play = [start_time("ts").alias("start_time"), "userId", "level", "sessionId", "location", "userAgent"]
    plays = events.join(groups.select(*keys), keys, "left_semi").select(*keys, *play).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    return groups.join(plays, keys).select(*keys, "candidates", "plays", (F.col("plays") * (F.col("candidates") - 1)).alias("extra_facts"))


def location_coverage(artists: DataFrame) -> DataFrame:
    """How many artists have a known location or position, and how many have versions that differ in it."""
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    place = F.when(F.trim("location") != "", F.col("location"))
    position = F.when(number("lattitude") & number("longitude"), F.struct("lattitude", "longitude"))
    each = artists.where("artist_id is not null").groupBy("artist_id").agg(
        F.count_distinct(place).alias("locations"), F.count_distinct(position).alias("positions")
    )
    rows = each.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("attribute"), F.greatest(*counts).alias("values"))
        for name, counts in (("location", ["locations", F.lit(0)]), ("position", ["positions", F.lit(0)]), ("either", ["locations", "positions"]))
    ))))
    names = artists.sparkSession.createDataFrame([("location",), ("position",), ("either",)], "attribute string")
    found = names.join(rows, "attribute", "left").groupBy("attribute").agg(
        F.count("values").alias("artists"), F.count_if(F.col("values") > 0).alias("known"), F.count_if(F.col("values") > 1).alias("conflicting")
    )
    return found.select("attribute", "artists", "known", F.try_divide("known", "artists").alias("share"), "conflicting")
