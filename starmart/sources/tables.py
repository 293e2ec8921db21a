"""Source tables delivered as Parquet datasets, one folder or file per table below a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_LOG_COLUMNS, RAW_SONG_COLUMNS

PLAY_LOG = "play_log"
PLAYER_LOG = "player_log"  # of the newer player
SONG_CATALOG = "song_catalog"
JSON_LINES = "json_lines"
LOG_JSON_PATHS = "log_json_paths"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_log(spark: SparkSession, root: str, name: str = PLAY_LOG) -> DataFrame:
    """The activity log as delivered: one row per record, ``userId`` as text."""
    return read_source(spark, root, name).select(*RAW_LOG_COLUMNS)


def raw_songs(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog as delivered: one row per track file."""
    return read_source(spark, root, SONG_CATALOG).select(*RAW_SONG_COLUMNS)
