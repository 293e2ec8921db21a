"""The ETL pipeline: reset the schema, load both feeds into staging, build the star.

Steps run in a fixed order and each table is committed on its own, as one load of the
warehouse (see ``starmart.plans.warehouse``). A run stops at the first error and keeps
what it committed. Because each load is recorded in a ledger under the run's id, calling
``run_etl`` again with the same ``run_id`` resumes: committed tables are skipped, and a
table whose load was interrupted part way is loaded anew; readers never see the interrupted
load. A new ``run_id`` appends every table again, like a second run of the
first without a reset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column as Expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.timeparts import start_time
from starmart.operators import star
from starmart.plans.warehouse import Warehouse
from starmart.schemas import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, Column, TableSpec
from starmart.sources.json_feed import load_json_auto, load_json_mapped

STAGING_NAMES = [STAGING_EVENTS.name, STAGING_SONGS.name]
ID_COLUMN = "songplay_id"
STAR_NAMES = [s.name for s in STAR_TABLES]
ALL_NAMES = [s.name for s in ALL_TABLES]


@dataclass(frozen=True)
class Feeds:
    """Where the raw feeds are: the log files, the song files and the log's path mapping."""

    log_prefix: str
    song_prefix: str
    log_paths: Sequence[str]


def new_run_id() -> str:
    return "run-" + uuid.uuid4().hex[:12]


def table_counts(wh: Warehouse, tables: Sequence[str] = ALL_NAMES) -> DataFrame:
    """Stored rows per table."""
    rows = [(t, wh.row_count(t)) for t in tables]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


class Run:
    """One run of the pipeline against a warehouse; remembers what it committed."""

    def __init__(self, wh: Warehouse, run_id: str | None = None, on_commit: Callable[[str], None] | None = None):
        self.wh = wh
        self.run_id = run_id or new_run_id()
        self.on_commit = on_commit
        self.done = wh.committed(self.run_id)
        self.loaded: dict[str, int] = {}

    def step(self, table: str, build: Callable[[], DataFrame]) -> int:
        """Write one table's load unless this run already committed it; return its rows."""
        if table not in self.done:
            ids = ID_COLUMN if ID_COLUMN in self.wh.spec(table).names else None
            self.done[table] = self.wh.append(table, build(), self.run_id, ids)
            if self.on_commit:
                self.on_commit(table)
        n = self.loaded_rows(table).count()
        self.loaded[table] = n
        return n

    def loaded_rows(self, table: str) -> DataFrame:
        return self.wh.load_rows(table, self.done[table])


def reset_schema(wh: Warehouse, tables: Sequence[str] = ALL_NAMES) -> None:
    """Drop the seven tables and create them empty."""
    wh.reset(list(tables))


def load_staging(run: Run, feeds: Feeds, truncate: bool = True) -> DataFrame:
    """Load events, then songs; each table is committed separately. Returns loaded rows per table."""
    spark = run.wh.spark
    run.step(STAGING_EVENTS.name, lambda: load_json_mapped(spark, feeds.log_prefix, feeds.log_paths, STAGING_EVENTS, truncate))
    run.step(STAGING_SONGS.name, lambda: load_json_auto(spark, feeds.song_prefix, STAGING_SONGS, truncate))
    return run.wh.spark.createDataFrame([(t, run.loaded[t]) for t in STAGING_NAMES], "table_name string, row_count bigint")


def build_star(
    run: Run,
    events: DataFrame | None = None,
    songs: DataFrame | None = None,
    plays_only: bool = False,
) -> DataFrame:
    """Append the fact table and the four dimensions, in that order, from staged rows.

    By default the builds read the whole staging tables. ``songplay_id`` comes from a range of
    ids reserved above all stored ones, so ids stay unique across appends.
    """
    wh = run.wh
    ev = events if events is not None else wh.scan(STAGING_EVENTS.name)
    sg = songs if songs is not None else wh.scan(STAGING_SONGS.name)

    run.step("fact_songplay", lambda: star.fact_songplay(ev, sg, plays_only, wh.reserve_ids("fact_songplay")))
    run.step("dim_users", lambda: star.dim_users(ev))
    run.step("dim_songs", lambda: star.dim_songs(sg))
    run.step("dim_artists", lambda: star.dim_artists(sg))
    run.step("dim_time", lambda: star.dim_time(ev))
    return wh.spark.createDataFrame([(t, run.loaded[t]) for t in STAR_NAMES], "table_name string, row_count bigint")


def run_etl(wh: Warehouse, feeds: Feeds, run_id: str | None = None, on_commit=None, plays_only: bool = False) -> DataFrame:
    """Load staging, then build the star. Returns each table's row count after the run.

    The run does not reset tables; pass the same ``run_id`` to resume a stopped run.
    """
    run = Run(wh, run_id, on_commit)
    load_staging(run, feeds)
    build_star(run, plays_only=plays_only)
    return table_counts(wh)


def inspect_tables(wh: Warehouse, n: int = 10, show: bool = True) -> DataFrame:
    """Preview up to ``n`` rows of each star table; returns rows shown per table."""
    out = []
    for t in STAR_NAMES:
        rows = wh.preview(t, n).collect()
        if show:
            print(f"-- {t}: {len(rows)} rows")
            for r in rows:
                print("  ", tuple(r))
        out.append((t, len(rows)))
    return wh.spark.createDataFrame(out, "table_name string, rows_shown int")


def trial_run(wh: Warehouse, log_file: str, song_file: str, log_paths: Sequence[str]) -> DataFrame:
    """Load one log file and one song file strictly (no cutting), then run the five builds.

    Any text wider than its column fails the load with an error naming the column, before
    any star table is written. The trial keeps its facts grouped by user_id.
    """
    spark = wh.spark
    wh.set_layout("fact_songplay", "user_id")
    reset_schema(wh)
    run = Run(wh)
    events = load_json_mapped(spark, log_file, log_paths, STAGING_EVENTS, truncate=False)
    songs = load_json_auto(spark, song_file, STAGING_SONGS, truncate=False)
    run.step(STAGING_EVENTS.name, lambda: events)
    run.step(STAGING_SONGS.name, lambda: songs)
    return build_star(run)


def append_log_day(wh: Warehouse, day_prefix: str, log_paths: Sequence[str], run_id: str | None = None) -> DataFrame:
    """Incremental run: stage one day's log files and append its star rows.

    The builds run on the day's staged events alone, against all staged songs; fact ids
    continue after the stored ones. Returns the appended fact rows.
    """
    run = Run(wh, run_id)
    run.step(STAGING_EVENTS.name, lambda: load_json_mapped(wh.spark, day_prefix, log_paths, STAGING_EVENTS))
    build_star(run, events=run.loaded_rows(STAGING_EVENTS.name))
    return run.loaded_rows("fact_songplay")


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that ``stored`` lacks, comparing all their columns, nulls equal to nulls."""
    same = reduce(Expression.__and__, [rows[c].eqNullSafe(stored[c]) for c in rows.columns])
    return rows.join(stored, same, "left_anti")


def append_events(wh: Warehouse, events: DataFrame, run_id: str | None = None, id_width: int = star.ID_WIDTH) -> Run:
    """Stage ``events`` and append the facts that they add to those stored.

    Batch runs and the log stream (``starmart.streaming.queries.follow_log``) both load through
    here, so they can take turns on the same tables, or run at the same time. A fact that an
    earlier load has stored, as late and repeated records can yield, is not added again. To
    tell, only the stored facts from the time of these events are read. Two loads of the same
    facts at the same moment would both add them: give each log file to one of them.
    """
    run = Run(wh, run_id)
    run.step(STAGING_EVENTS.name, lambda: events)

    def facts() -> DataFrame:
        staged = run.loaded_rows(STAGING_EVENTS.name)
        time = start_time("ts")
        span = staged.agg(F.min(time).alias("since"), F.max(time).alias("until"), F.count_if(time.isNull()).alias("untimed")).collect()[0]
        stored = wh.scan("fact_songplay", since=span.since, until=span.until) if span.since else wh.scan("fact_songplay").limit(0)
        if span.untimed:
            stored = stored.unionByName(wh.scan_untimed("fact_songplay"))
        new = _not_stored(star.fact_rows(staged, wh.scan(STAGING_SONGS.name)), stored)
        return star.with_songplay_id(new, wh.reserve_ids("fact_songplay", id_width), id_width)

    run.step("fact_songplay", facts)
    return run


def append_songs(wh: Warehouse, songs: DataFrame, run_id: str | None = None) -> DataFrame:
    """Stage catalog songs that arrived late and append what they add; return the new facts.

    Only the new songs are matched, to all staged events: plays from before their song was known
    become facts now. A new record of a known song may match plays that are stored already;
    these are left out, and so are song and artist versions that the dimensions have.
    """
    run = Run(wh, run_id)
    run.step(STAGING_SONGS.name, lambda: songs)
    new = run.loaded_rows(STAGING_SONGS.name)

    def facts() -> DataFrame:
        ids = new.select(F.col("song_id").alias("_song"), F.col("artist_id").alias("_artist")).distinct()
        stored = wh.scan("fact_songplay").join(
            ids, F.col("song_id").eqNullSafe(F.col("_song")) & F.col("artist_id").eqNullSafe(F.col("_artist")), "left_semi"
        )
        rows = _not_stored(star.fact_rows(wh.scan(STAGING_EVENTS.name), new), stored)
        return star.with_songplay_id(rows, wh.reserve_ids("fact_songplay"))

    run.step("fact_songplay", facts)
    run.step("dim_songs", lambda: _not_stored(star.dim_songs(new), wh.scan("dim_songs")))
    run.step("dim_artists", lambda: _not_stored(star.dim_artists(new), wh.scan("dim_artists")))
    return run.loaded_rows("fact_songplay")


QUARANTINE = TableSpec(
    "load_quarantine",
    (Column("path", T.StringType()), Column("line_no", T.IntegerType()), Column("reason", T.StringType()), Column("feed", T.StringType())),
)


def quarantine_log_lines(run: Run, lines: DataFrame, log_paths: Sequence[str]) -> DataFrame:
    """Stage the good raw log lines; write bad ones with their reason to a quarantine table.

    Returns the loaded good rows with their path and line number.
    """
    from starmart.sources import quarantine as q

    good = q.good_log_lines(lines, log_paths)
    bad = q.rejected_log_lines(lines, log_paths)
    _write_quarantine(run, bad, "log")
    run.step(STAGING_EVENTS.name, lambda: good.select(*STAGING_EVENTS.names))
    return good


def quarantine_song_files(run: Run, lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Stage the good raw song files; write bad ones with their reason to a quarantine table.

    ``known`` are staged songs of an earlier drop, to be loaded together with them.
    """
    from starmart.sources import quarantine as q

    good = q.good_song_files(lines)
    bad = q.rejected_song_files(lines)
    _write_quarantine(run, bad, "song")
    songs = good.select(*STAGING_SONGS.names)
    run.step(STAGING_SONGS.name, lambda: songs if known is None else songs.unionByName(known.select(*songs.columns)))
    return good


def run_raw_drop(wh: Warehouse, lines: DataFrame, log_paths: Sequence[str], known_songs: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Load a raw drop of both feeds, some of it broken, and build the star from what is good.

    ``lines`` holds the text of log and song files (path, line_no, line). Bad log lines and song
    files are set aside with their reason and never stop the run. ``known_songs`` are staged
    songs that the drop's plays may be of too. Returns each table's row count after the run.
    """
    run = Run(wh, run_id)
    quarantine_log_lines(run, lines, log_paths)
    quarantine_song_files(run, lines, known_songs)
    build_star(run)
    return table_counts(wh)


def _write_quarantine(run: Run, bad: DataFrame, feed: str) -> None:
    """Keep the rejected rows as a step of the run, so a resumed run does not add them twice."""
    spec = replace(QUARANTINE, name=f"{QUARANTINE.name}_{feed}")
    run.wh.specs.setdefault(spec.name, spec)
    run.step(spec.name, lambda: bad.select("path", "line_no", "reason", F.lit(feed).alias("feed")))
