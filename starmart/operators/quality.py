"""Data-quality checks of the feeds and of the event-to-song match.

Checks over the song match pre-aggregate the events by their match key before joining
them to the catalog: a hot song becomes one row per group instead of millions of events,
so the join's input no longer grows with play counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import event_date, start_time
from starmart.functions.text import over_width
from starmart.operators.keys import key_text
from starmart.schemas import RAW_LOG_COLUMNS, TableSpec

NEXT_SONG = "NextSong"


def catalog_keys(songs: DataFrame) -> DataFrame:
    """Distinct exact match keys of the catalog: (title, artist_name), both non-null."""
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name")
        .distinct()
    )


def _match_cond(left: DataFrame, right: DataFrame):
    return (left["song"] == right["title"]) & (left["artist"] == right["artist_name"])


def song_match_rate_daily(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per date: NextSong events, those matching a catalog song exactly, and the share."""
    per_key = (
        events.where((F.col("page") == F.lit(NEXT_SONG)) & F.col("ts").isNotNull())
        .groupBy(F.to_date(start_time("ts")).alias("date"), "song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    keys = catalog_keys(songs).withColumn("hit", F.lit(True))
    joined = per_key.join(keys, _match_cond(per_key, keys), "left")
    return (
        joined.groupBy("date")
        .agg(
            F.sum("plays").cast("long").alias("plays"),
            F.coalesce(F.sum(F.when(F.col("hit"), F.col("plays"))), F.lit(0)).cast("long").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(song, artist, plays) of NextSong events that match no catalog song exactly."""
    per_key = (
        events.where(F.col("page") == F.lit(NEXT_SONG))
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    keys = catalog_keys(songs)
    return per_key.join(keys, _match_cond(per_key, keys), "left_anti")


def unmatched_songs_top(events: DataFrame, songs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played unmatched (song, artist) pairs, ranked 1..n."""
    from pyspark.sql import Window

    order = [F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    top = unmatched_plays(events, songs).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "song", "artist", "plays")


def near_miss_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Unmatched plays that would match if case and trailing spaces were ignored.

    Per near-miss (song, artist): its plays and the distinct non-null song ids among the
    looser matches.
    """
    unmatched = unmatched_plays(events, songs).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    loose = (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(
            F.lower(F.rtrim("title")).alias("l_title"),
            F.lower(F.rtrim("artist_name")).alias("l_artist"),
            "song_id",
        )
        .distinct()
    )
    u = unmatched.withColumn("l_song", F.lower(F.rtrim("song"))).withColumn("l_art", F.lower(F.rtrim("artist")))
    joined = u.join(loose, (u["l_song"] == loose["l_title"]) & (u["l_art"] == loose["l_artist"]), "inner")
    return joined.groupBy("song", "artist").agg(
        F.max("plays").cast("long").alias("plays"),
        F.count_distinct("song_id").alias("candidates"),
    )


def fact_orphan_keys(
    fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """(dimension, key_value, n_facts) for non-null fact keys missing from their dimension.

    The facts are read once: each gives its keys as one row per dimension, which are counted
    before the anti join, so that join has at most one fact row per key value.
    """
    dimensions = [
        ("dim_users", "user_id", users, "plain"), ("dim_songs", "song_id", songs, "plain"),
        ("dim_artists", "artist_id", artists, "plain"), ("dim_time", "start_time", time_dim, "timestamp"),
    ]
    keys = fact.select(F.posexplode(F.array(*[key_text(F.col(key), kind) for _, key, _, kind in dimensions])).alias("place", "key_value"))
    per_key = keys.where(F.col("key_value").isNotNull()).groupBy("place", "key_value").agg(F.count(F.lit(1)).alias("n_facts"))
    known = [dim.select(F.lit(i).alias("place"), key_text(F.col(key), kind).alias("key_value")) for i, (_, key, dim, kind) in enumerate(dimensions)]
    missing = per_key.join(reduce(DataFrame.unionByName, known), ["place", "key_value"], "left_anti")
    names = F.array(*[F.lit(name) for name, *_ in dimensions])
    return missing.select(F.get(names, F.col("place")).alias("dimension"), "key_value", "n_facts")


def duplicate_log_records(raw_log: DataFrame) -> DataFrame:
    """Distinct raw log rows (all fields, file included) that occur more than once."""
    return (
        raw_log.groupBy(*RAW_LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def log_file_date(log_file: str = "log_file"):
    """The YYYY-MM-DD date in a log file's name."""
    return F.to_date(F.regexp_extract(F.col(log_file), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def late_log_records(raw_log: DataFrame) -> DataFrame:
    """Records filed under a later day than their own UTC event day, per (file, event) date."""
    dated = raw_log.where(F.col("ts").isNotNull()).select(
        log_file_date().alias("file_date"), event_date("ts").alias("event_date")
    )
    return (
        dated.where(F.col("event_date") < F.col("file_date"))
        .groupBy("file_date", "event_date")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(
            "file_date",
            "event_date",
            F.datediff("file_date", "event_date").cast("int").alias("days_late"),
            "n_records",
        )
    )


def strict_rejects(raw: DataFrame, source_table: str, spec: TableSpec) -> DataFrame:
    """(source_table, column_name, value, byte_length, n_rows) for values wider than declared.

    One pass over the table: each row contributes the (column, value) pairs that are too
    wide, then equal values are counted together.
    """
    widths = spec.widths
    wide = [
        F.when(over_width(c, w), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, w in widths.items()
        if c in raw.columns
    ]
    exploded = raw.select(F.explode(F.filter(F.array(*wide), lambda x: x.isNotNull())).alias("r"))
    return (
        exploded.groupBy("r.column_name", "r.value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(source_table).alias("source_table"),
            "column_name",
            "value",
            F.octet_length("value").cast("int").alias("byte_length"),
            "n_rows",
        )
    )
