"""Stored builds, the commands and incremental steps. The feed records are made up for the test."""

import json
import os
import uuid
from starmart.plans import incremental, jobs, stored
from starmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_builds_append_in_the_declared_layout(spark, scratch):
    wh = Warehouse(spark, "s_" + uuid.uuid4().hex[:8], scratch, buckets=4)
    d = data_dir("sf0.001")
    n = jobs.dim_users(spark, d).count()
    assert stored.dim_users(spark, d, wh).count() == n
    assert stored.dim_users(spark, d, wh).count() == 2 * n
    facts = stored.fact_songplay(spark, d, wh)
    first = facts.count()
    assert stored.fact_plays_only(spark, d, wh).count() > first
    latest = stored.dim_users_latest(spark, d, wh)
    assert latest.count() == jobs.dim_users_latest(spark, d).count()
    layout = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {wh.name('dim_users_latest')}").collect()}
    assert layout["Bucket Columns"] == layout["Sort Columns"] == "[`user_id`]" and layout["Num Buckets"] == "4"


def test_a_repeated_step_counts_once(spark, scratch):
    events = spark.createDataFrame([(1, "free", 1731900000000), (1, "paid", 1731990000000)], "userId int, level string, ts long")
    store, table = f"{scratch}/events", f"{scratch}/daily"
    for step in ("a", "a", "b"):
        incremental.refresh_daily_active(spark, events, store, table, step)
    assert sorted(r.events for r in incremental.read_daily_active(spark, table).collect()) == [2, 2]
