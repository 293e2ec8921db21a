"""Jobs over the raw source tables: each takes a SparkSession and the folder of the sources.

The staged rows of a job are the delivered rows shaped as the landing tables shape them
(text cut to width, ``userId`` as an int), so every report here agrees with one computed
over the loaded star schema, while reading only the Parquet columns it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import approx, insights, joins, keys, misspelt, quality, reports, star
from starmart.operators.staging import stage_events, stage_songs
from starmart.schemas import PLAYER_EVENTS, STAGING_EVENTS, STAGING_SONGS
from starmart.session import work_root
from starmart.sources.tables import PLAYER_LOG, raw_log, raw_songs


HOT_SHARE = 0.05  # a user, song or artist with more of all facts is joined by several tasks


# ---- staged inputs -------------------------------------------------------------------------


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    return stage_events(raw_log(spark, root))


def staged_player_events(spark: SparkSession, root: str) -> DataFrame:
    return stage_events(raw_log(spark, root, PLAYER_LOG), spec=PLAYER_EVENTS)


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    return stage_songs(raw_songs(spark, root))


def fact_rows(spark: SparkSession, root: str, plays_only: bool = False) -> DataFrame:
    """The facts without ids, which depend on what is stored already."""
    return star.fact_rows(staged_events(spark, root), staged_songs(spark, root), plays_only)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return star.with_songplay_id(fact_rows(spark, root))


def _kept_fact(spark: SparkSession, root: str) -> DataFrame:
    """The facts written to the work folder, for queries that read them more than once.

    They are stored as compressed columns, so that a step reads only those it needs.
    """
    path, fact = f"{work_root(spark)}/facts-{uuid.uuid4().hex}", _fact(spark, root)
    fact.write.parquet(path, compression="zstd")
    return spark.read.schema(fact.schema).parquet(path)


# ---- the five builds -----------------------------------------------------------------------


def fact_songplay(spark: SparkSession, root: str) -> DataFrame:
    """Song-play facts: staged events matched to staged songs, distinct, with ids."""
    return _fact(spark, root)


def fact_plays_only(spark: SparkSession, root: str) -> DataFrame:
    """Song-play facts from events whose page is NextSong only."""
    return star.with_songplay_id(fact_rows(spark, root, plays_only=True))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_users(staged_events(spark, root))


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_songs(staged_songs(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_artists(staged_songs(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_time(staged_events(spark, root))


def dim_time_plays_only(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_time_plays_only(fact_rows(spark, root))


# ---- one row per key -------------------------------------------------------------------------


def dim_users_latest(spark: SparkSession, root: str) -> DataFrame:
    return keys.users_latest(staged_events(spark, root))


def dim_songs_unique(spark: SparkSession, root: str) -> DataFrame:
    return keys.unique_by_key(star.dim_songs(staged_songs(spark, root)), "song_id")


def dim_artists_unique(spark: SparkSession, root: str) -> DataFrame:
    return keys.unique_by_key(star.dim_artists(staged_songs(spark, root)), "artist_id")


def audit_dim_keys(spark: SparkSession, root: str) -> DataFrame:
    ev, sg = staged_events(spark, root), staged_songs(spark, root)
    return (
        keys.audit_keys(star.dim_users(ev), "dim_users", "user_id")
        .unionByName(keys.audit_keys(star.dim_songs(sg), "dim_songs", "song_id"))
        .unionByName(keys.audit_keys(star.dim_artists(sg), "dim_artists", "artist_id"))
        .unionByName(keys.audit_keys(star.dim_time(ev), "dim_time", "start_time", "timestamp"))
    )


# ---- star joins ------------------------------------------------------------------------------


def fact_with_artists(spark: SparkSession, root: str) -> DataFrame:
    return joins.fact_with_artists(_kept_fact(spark, root), dim_artists_unique(spark, root), HOT_SHARE)


def fact_with_songs(spark: SparkSession, root: str) -> DataFrame:
    return joins.fact_with_songs(_kept_fact(spark, root), dim_songs_unique(spark, root), HOT_SHARE)


def fact_with_users(spark: SparkSession, root: str) -> DataFrame:
    return joins.fact_with_users(_kept_fact(spark, root), dim_users_latest(spark, root), HOT_SHARE)


def fact_with_time(spark: SparkSession, root: str) -> DataFrame:
    return joins.fact_with_time(_fact(spark, root))


def star_join_wide(spark: SparkSession, root: str) -> DataFrame:
    return joins.star_join_wide(
        _kept_fact(spark, root),
        dim_users_latest(spark, root),
        dim_songs_unique(spark, root),
        dim_artists_unique(spark, root),
        hot_share=HOT_SHARE,
    )


# ---- reports ---------------------------------------------------------------------------------


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_songs(_fact(spark, root), dim_songs_unique(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists(_fact(spark, root), dim_artists_unique(spark, root))


def plays_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.plays_by_weekday_hour(joins.fact_with_time(_fact(spark, root)))


def plays_by_level_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.plays_by_level_daily(_fact(spark, root))


def plays_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.plays_by_location(_fact(spark, root))


def plays_by_user_agent(spark: SparkSession, root: str) -> DataFrame:
    """Song plays and listeners per client app and platform."""
    return reports.plays_by_user_agent(_fact(spark, root))


def user_play_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_play_summary(_fact(spark, root))


def user_song_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_song_counts(_fact(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_active_users(staged_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_summary(staged_events(spark, root))


def level_transitions(spark: SparkSession, root: str) -> DataFrame:
    return reports.level_transitions(staged_events(spark, root))


def page_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.page_counts_daily(staged_events(spark, root))


def first_seen_users_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_seen_users_daily(staged_events(spark, root))


def catalog_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.catalog_year_summary(dim_songs_unique(spark, root))


def artist_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    sg = staged_songs(spark, root)
    return reports.artist_catalog_summary(sg, star.dim_artists(sg))


def catalog_play_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.catalog_play_coverage(staged_songs(spark, root), _fact(spark, root))


# ---- data quality ----------------------------------------------------------------------------


def song_match_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return quality.song_match_rate_daily(staged_events(spark, root), staged_songs(spark, root))


def unmatched_songs_top(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_songs_top(staged_events(spark, root), staged_songs(spark, root))


def near_miss_matches(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_miss_matches(staged_events(spark, root), staged_songs(spark, root))


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    ev, sg = staged_events(spark, root), staged_songs(spark, root)
    return quality.fact_orphan_keys(
        star.fact_rows(ev, sg), star.dim_users(ev), star.dim_songs(sg), star.dim_artists(sg), star.dim_time(ev)
    )


def duplicate_log_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_log_records(raw_log(spark, root))


def late_log_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_log_records(raw_log(spark, root))


def load_strict_rejects(spark: SparkSession, root: str) -> DataFrame:
    return quality.strict_rejects(raw_log(spark, root), "play_log", STAGING_EVENTS).unionByName(
        quality.strict_rejects(raw_songs(spark, root), "song_catalog", STAGING_SONGS)
    )


# ---- approximations --------------------------------------------------------------------------


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_song_listeners(_fact(spark, root))


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles(session_summary(spark, root), "listen_seconds")


def approx_heavy_hitter_songs(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_songs(_fact(spark, root))


# ---- raw text feeds ----------------------------------------------------------------------------


def _raw_lines_and_paths(spark: SparkSession, root: str):
    from starmart.sources.json_feed import mapping_from_table
    from starmart.sources.tables import JSON_LINES, LOG_JSON_PATHS, read_source

    # Parsing is the work here, and a table of few large files would be parsed by few tasks.
    lines = read_source(spark, root, JSON_LINES).select("path", "line_no", "line")
    lines = lines.repartition(spark.sparkContext.defaultParallelism)
    return lines, mapping_from_table(read_source(spark, root, LOG_JSON_PATHS))


def json_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines and song files that the quarantining loads set aside, with reasons."""
    from starmart.sources import quarantine

    lines, paths = _raw_lines_and_paths(spark, root)
    return quarantine.rejected_lines(lines, paths)


def good_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines that load cleanly, staged, with their path and line number."""
    from starmart.sources import quarantine

    lines, paths = _raw_lines_and_paths(spark, root)
    return quarantine.good_log_lines(lines, paths)


def good_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw song files that load cleanly, staged, with their path."""
    from starmart.sources import quarantine

    lines, _ = _raw_lines_and_paths(spark, root)
    return quarantine.good_song_files(lines)


# ---- recommendations ---------------------------------------------------------------------------


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unheard songs per user from an implicit-feedback factor model of play counts."""
    from starmart.operators.recommend import song_recommendations as recommend

    return recommend(reports.user_song_counts(_fact(spark, root)).select("user_id", "song_id", "plays"))


def hourly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Song plays and distinct listeners per hour of event time (the batch form of the
    hourly counts that the streaming job keeps current)."""
    return reports.hourly_plays(staged_events(spark, root))


# ---- insights --------------------------------------------------------------------------------


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    events = staged_events(spark, root)
    return insights.session_lengths(reports.session_summary(events), events)


def user_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_retention(staged_events(spark, root))


def dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    return insights.users_history(staged_events(spark, root))


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    return insights.played_together(_kept_fact(spark, root))


def ambiguous_song_matches(spark: SparkSession, root: str) -> DataFrame:
    return insights.ambiguous_matches(staged_events(spark, root), staged_songs(spark, root))


def artist_location_coverage(spark: SparkSession, root: str) -> DataFrame:
    return insights.location_coverage(star.dim_artists(staged_songs(spark, root)))


def fact_with_user_versions(spark: SparkSession, root: str) -> DataFrame:
    return insights.with_user_versions(_kept_fact(spark, root), dim_users_history(spark, root))


def skipped_songs_top(spark: SparkSession, root: str) -> DataFrame:
    return insights.skipped_songs(staged_player_events(spark, root))


def misspelt_song_matches(spark: SparkSession, root: str) -> DataFrame:
    return misspelt.misspelt_matches(staged_player_events(spark, root), staged_songs(spark, root))


def unusual_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    return insights.unusual_listeners(_fact(spark, root))
