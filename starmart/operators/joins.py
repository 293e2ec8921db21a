"""Star joins: facts extended with the attributes of their dimensions.

The dimension side is always a one-row-per-key form (``keys.unique_by_key`` /
``keys.users_latest``), so a join never repeats a fact. When the fact table and a
dimension are stored bucketed on the same key (artist_id), the join reads matching
buckets and moves no data; otherwise adaptive execution picks a broadcast for a small
dimension or a sort-merge join, splitting hot keys of the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import calendar_parts
from starmart.schemas import DIM_TIME, FACT_SONGPLAY

FACT_COLUMNS = FACT_SONGPLAY.names
TIME_PARTS = DIM_TIME.names[1:]


def _join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str, hot_share: float | None) -> DataFrame:
    """fact joined to a one-row-per-key dimension on ``keys`` (columns named alike).

    With ``hot_share`` set, key values holding more than that share of the facts are
    salted over several tasks (``operators.skew``); otherwise the join is left to Spark,
    which broadcasts a small dimension and splits skewed partitions adaptively.
    """
    if hot_share is None:
        return fact.join(dim, keys, how)
    from starmart.operators.skew import salted_join

    renamed = dim.select(*[F.col(c).alias(f"_d_{c}") if c in keys else F.col(c) for c in dim.columns])
    joined = salted_join(fact, renamed, keys, [f"_d_{k}" for k in keys], how, share=hot_share)
    return joined.drop(*[f"_d_{k}" for k in keys])


def fact_with_artists(fact: DataFrame, artists_unique: DataFrame, hot_share: float | None = None) -> DataFrame:
    a = artists_unique.select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
        "lattitude",
        "longitude",
    )
    return _join(fact, a, ["artist_id"], "inner", hot_share).select(*FACT_COLUMNS, "artist_name", "artist_location", "lattitude", "longitude")


def fact_with_songs(fact: DataFrame, songs_unique: DataFrame, hot_share: float | None = None) -> DataFrame:
    s = songs_unique.select("song_id", "artist_id", "title", "year", "duration")
    return _join(fact, s, ["song_id", "artist_id"], "inner", hot_share).select(*FACT_COLUMNS, "title", "year", "duration")


def fact_with_users(fact: DataFrame, users_latest: DataFrame, hot_share: float | None = None) -> DataFrame:
    u = users_latest.select("user_id", "first_name", "last_name", "gender")
    return _join(fact, u, ["user_id"], "inner", hot_share).select(*FACT_COLUMNS, "first_name", "last_name", "gender")


def fact_with_time(fact: DataFrame, time_dim: DataFrame | None = None) -> DataFrame:
    """Facts with a start time, plus its calendar parts.

    With ``time_dim`` the parts come from a join to the stored time dimension. Without it
    they are computed from ``start_time`` itself: every fact second is also an event second,
    so the join would only look up a pure function of the key, and skipping it saves a
    shuffle of the fact table.
    """
    facts = fact.where(F.col("start_time").isNotNull())
    if time_dim is not None:
        return facts.join(time_dim, "start_time", "inner").select(*FACT_COLUMNS, *TIME_PARTS)
    parts = calendar_parts("start_time")
    return facts.select(*FACT_COLUMNS, *[parts[p].alias(p) for p in TIME_PARTS])


def star_join_wide(
    fact: DataFrame,
    users_latest: DataFrame,
    songs_unique: DataFrame,
    artists_unique: DataFrame,
    time_dim: DataFrame | None = None,
    hot_share: float | None = None,
) -> DataFrame:
    """Every fact exactly once with user, song, artist and calendar attributes.

    Left joins on one-row-per-key dimensions: a missing dimension row or a null key leaves
    that dimension's columns null, and no fact is lost or repeated.
    """
    u = users_latest.select("user_id", "first_name", "last_name", "gender")
    s = songs_unique.select("song_id", "artist_id", "title", F.col("year").alias("song_year"), "duration")
    a = artists_unique.select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
        "lattitude",
        "longitude",
    )
    out = _join(fact, a, ["artist_id"], "left", hot_share)
    out = _join(out, s, ["song_id", "artist_id"], "left", hot_share)
    out = _join(out, u, ["user_id"], "left", hot_share)
    if time_dim is not None:
        out = out.join(time_dim, "start_time", "left")
        time_cols = [F.col(p) for p in TIME_PARTS]
    else:
        parts = calendar_parts("start_time")
        time_cols = [parts[p].alias(p) for p in TIME_PARTS]
    return out.select(
        *FACT_COLUMNS,
        "first_name",
        "last_name",
        "gender",
        "title",
        "song_year",
        "duration",
        "artist_name",
        "artist_location",
        "lattitude",
        "longitude",
        *time_cols,
    )
