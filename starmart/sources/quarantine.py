"""Quarantining loads of raw feed text: good records are staged, bad ones set aside.

Input is raw text as (path, line_no, line) rows, as a landing zone keeps it. Log files
hold one JSON object per line; song files hold one object each, possibly over several
lines. Instead of failing the whole load on one bad record, every bad log line and bad
song file is returned with the reason for its rejection, and the good ones are staged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.json_feed import auto_paths, check_mapping, fit_widths, parse_lines, select_rows

LOG_FOLDER = "log_data"
SONG_FOLDER = "song_data"
# Blanks around a line: spaces and tabs.
LINE_BLANKS = " \t"


def _under(folder: str):
    return F.col("path").contains(f"/{folder}/") | F.col("path").startswith(f"{folder}/")


def parsed_log_lines(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Non-blank log lines parsed through the path mapping, with ``_fault`` per line.

    Lines are parsed in the partitions they come in; repartition them first if these are few.
    """
    paths = check_mapping(paths, STAGING_EVENTS)
    log = lines.where(_under(LOG_FOLDER)).where(F.trim(F.col("line"), F.lit(LINE_BLANKS)) != F.lit(""))
    return parse_lines(log.select("path", "line_no", "line"), STAGING_EVENTS, paths)


def song_files(lines: DataFrame) -> DataFrame:
    """(path, text): each song file's lines in line order, joined by line breaks.

    A song file holds a single catalog record, so one file's lines are a small group.
    """
    songs = lines.where(_under(SONG_FOLDER))
    return songs.groupBy("path").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("text")
    )


def parsed_song_files(lines: DataFrame) -> DataFrame:
    return parse_lines(song_files(lines), STAGING_SONGS, auto_paths(STAGING_SONGS), text="text")


def good_log_lines(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """(path, line_no, staged event columns) of every good log line."""
    parsed = select_rows(parsed_log_lines(lines, paths), F.col("_fault").isNull())
    return fit_widths(parsed.select("path", "line_no", *STAGING_EVENTS.names), STAGING_EVENTS, truncate=True)


def good_song_files(lines: DataFrame) -> DataFrame:
    """(path, staged song columns) of every good song file."""
    parsed = select_rows(parsed_song_files(lines), F.col("_fault").isNull())
    return fit_widths(parsed.select("path", *STAGING_SONGS.names), STAGING_SONGS, truncate=True)


def rejected_log_lines(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """(path, line_no, reason) of every bad non-blank log line."""
    return select_rows(parsed_log_lines(lines, paths), F.col("_fault").isNotNull()).select(
        "path", "line_no", F.col("_fault").alias("reason")
    )


def rejected_song_files(lines: DataFrame) -> DataFrame:
    """(path, null line_no, reason) of every bad song file."""
    return select_rows(parsed_song_files(lines), F.col("_fault").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("line_no"), F.col("_fault").alias("reason")
    )


def rejected_lines(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """(path, line_no, reason): bad log lines, and bad song files with a null line_no."""
    return rejected_log_lines(lines, paths).unionByName(rejected_song_files(lines))
