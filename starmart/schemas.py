"""Table specifications: columns, types, declared text widths, keys and storage layout.

Every table the pipeline reads or writes is described once here. The loaders cut text to
the declared widths, the warehouse creates tables from the specs, and the builds select
their output columns in spec order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # declared width in UTF-8 bytes, text columns only


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()  # declared key; documented, never enforced
    bucket_by: str | None = None  # rows with equal values are stored together
    sort_by: str | None = None  # storage order within a bucket
    time: str | None = None  # timestamp column whose range is recorded for each load
    notes: str = field(default="", compare=False)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_layout(self, bucket_by: str | None, sort_by: str | None = None) -> "TableSpec":
        return replace(self, bucket_by=bucket_by, sort_by=sort_by or bucket_by)


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()

# Event landing table, in the column order that the log feed's path mapping binds by position.
# Text widths are UTF-8 bytes; location and userAgent are declared without a length (256).
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Column("artist", S, 50),
        Column("auth", S, 20),
        Column("firstName", S, 50),
        Column("gender", S, 1),
        Column("itemInSession", I),
        Column("lastName", S, 50),
        Column("length", D),
        Column("level", S, 4),
        Column("location", S, 256),
        Column("method", S, 3),
        Column("page", S, 8),
        Column("registration", D),
        Column("sessionId", I),
        Column("song", S, 50),
        Column("status", I),
        Column("ts", L),
        Column("userAgent", S, 256),
        Column("userId", I),
    ),
)

# Events of the newer player, whose session ids are wider.
PLAYER_EVENTS = replace(
    STAGING_EVENTS, name="player_events", columns=tuple(replace(c, dtype=L) if c.name == "sessionId" else c for c in STAGING_EVENTS.columns)
)


# Song landing table; keys of a catalog file bind to these names.
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Column("num_songs", I),
        Column("artist_id", S, 18),
        Column("artist_latitude", D),
        Column("artist_longitude", D),
        Column("artist_location", S, 256),
        Column("artist_name", S, 50),
        Column("song_id", S, 18),
        Column("title", S, 50),
        Column("duration", D),
        Column("year", I),
    ),
)

FACT_SONGPLAY = TableSpec(
    "fact_songplay",
    (
        Column("songplay_id", L),
        Column("start_time", TS),
        Column("user_id", I),
        Column("level", S, 4),
        Column("song_id", S, 18),
        Column("artist_id", S, 18),
        Column("session_id", I),
        Column("location", S, 256),
        Column("user_agent", S, 256),
    ),
    key=(),
    bucket_by="artist_id",
    sort_by="artist_id",
    time="start_time",
    notes="songplay_id is generated; facts are stored with their artist so artist joins move no data",
)

DIM_USERS = TableSpec(
    "dim_users",
    (
        Column("user_id", I),
        Column("first_name", S, 50),
        Column("last_name", S, 50),
        Column("gender", S, 1),
        Column("level", S, 4),
    ),
    key=("user_id",),
    bucket_by="user_id",
    sort_by="user_id",
)

DIM_SONGS = TableSpec(
    "dim_songs",
    (
        Column("song_id", S, 18),
        Column("title", S, 50),
        Column("artist_id", S, 18),
        Column("year", I),
        Column("duration", D),
    ),
    key=("song_id",),
    bucket_by="artist_id",
    sort_by="artist_id",
)

# "lattitude" is the stored column name of the artist dimension.
DIM_ARTISTS = TableSpec(
    "dim_artists",
    (
        Column("artist_id", S, 18),
        Column("name", S, 50),
        Column("location", S, 256),
        Column("lattitude", D),
        Column("longitude", D),
    ),
    key=("artist_id",),
    bucket_by="artist_id",
    sort_by="artist_id",
)

DIM_TIME = TableSpec(
    "dim_time",
    (
        Column("start_time", TS),
        Column("hour", I),
        Column("day", I),
        Column("week", I),
        Column("month", I),
        Column("year", I),
        Column("weekday", I),
    ),
    key=("start_time",),
    bucket_by="start_time",
    sort_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (FACT_SONGPLAY, DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {s.name: s for s in ALL_TABLES}

# Raw activity-log columns as delivered (userId is text there), and the catalog's file column.
RAW_LOG_COLUMNS = ["log_file"] + STAGING_EVENTS.names
RAW_SONG_COLUMNS = ["song_file"] + STAGING_SONGS.names
