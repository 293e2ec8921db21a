"""Plan properties of the jobs: no Python in the row path, pruned scans, map-side combining."""

import inspect

import pytest

from starmart.plans import jobs
from tests.conftest import data_dir

# Jobs whose plans are checked: every job over source tables except the model fit, whose
# Spark ML internals are not DataFrame plans.
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "song_recommendations"
)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_reports_read_only_needed_columns(spark):
    plan = jobs.daily_active_users(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(schemas)
    assert "userId" in text and "ts" in text
    for unused in ("userAgent", "registration", "firstName", "location"):
        assert unused not in text


def test_distinct_builds_combine_map_side(spark):
    plan = executed_plan(jobs.dim_users(spark, data_dir("sf0.001")))
    # a partial aggregate below the shuffle and a final one above it
    assert plan.count("HashAggregate") >= 2 and "Exchange" in plan


def test_salted_joins_read_their_large_side_once(spark):
    plan = lambda job: job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for job in (jobs.fact_songplay, jobs.top_songs):
        assert sum("Relation" in line and "userAgent" in line for line in plan(job)) == 1
    # the facts of a star join are kept in the work folder first, and scanned from there
    for job in (jobs.star_join_wide, jobs.fact_with_artists, jobs.fact_with_songs):
        assert sum("Relation" in line and "songplay_id" in line for line in plan(job)) == 1


def test_facts_read_more_than_once_are_kept_first(spark):
    for job in (jobs.fact_with_user_versions, jobs.songs_played_together):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("Relation" in line and "songplay_id" in line for line in plan)
        assert not any("Relation" in line and "title" in line for line in plan)  # no match with the catalog


def test_song_pairs_are_spread_by_their_number(spark):
    from starmart.operators import insights

    rows = [(user, 1, f"S{song}") for user in range(4) for song in range(user + 2)]
    facts = spark.createDataFrame(rows, "user_id int, session_id int, song_id string")
    found = insights.played_together(facts, n=2, pairs_per_task=5)  # 1 + 3 + 6 + 10 pairs
    assert found._jdf.queryExecution().optimizedPlan().toString().count(", 4") >= 2
    assert sorted(map(tuple, found.where("song_id in ('S0', 'S4')").collect())) == [
        ("S0", 1, "S1", 4), ("S0", 2, "S2", 3), ("S4", 1, "S0", 1), ("S4", 2, "S1", 1),
    ]


def test_orphan_keys_come_from_one_pass_over_the_facts(spark, scratch):
    from starmart.operators import quality

    rows = [(1, "S1", "A1", "2024-01-01 00:00:01"), (1, "S2", None, "2024-01-01 00:00:02"), (2, "S2", "A2", None), (None, "S1", "A1", "2024-01-01 00:00:02")]
    path = f"{scratch}/facts"
    spark.createDataFrame(rows, "user_id int, song_id string, artist_id string, time string").selectExpr(
        "user_id", "song_id", "artist_id", "cast(time as timestamp_ntz) as start_time"
    ).write.parquet(path)
    users, songs = spark.createDataFrame([(1,), (1,)], "user_id int"), spark.createDataFrame([("S1",), (None,)], "song_id string")
    artists, times = spark.createDataFrame([("S2",)], "artist_id string"), spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:01' AS start_time")
    found = quality.fact_orphan_keys(spark.read.parquet(path), users, songs, artists, times)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(map(tuple, found.collect())) == [
        ("dim_artists", "A1", 2), ("dim_artists", "A2", 1), ("dim_songs", "S2", 2), ("dim_time", "2024-01-01 00:00:02", 2), ("dim_users", "2", 1),
    ]


def test_fact_ids_do_not_depend_on_the_order_of_arrival(spark):
    from starmart.operators import star

    d = data_dir("sf0.001")
    facts = star.fact_rows(jobs.staged_events(spark, d), jobs.staged_songs(spark, d))
    one = facts.orderBy("start_time").coalesce(1)
    other = facts.orderBy("user_agent", "session_id").coalesce(1)
    by_id = lambda df: sorted(map(tuple, star.with_songplay_id(df).collect()), key=repr)
    assert by_id(one) == by_id(other)
