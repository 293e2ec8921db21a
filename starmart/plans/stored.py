"""The star tables built from the source tables and stored.

Each job appends its rows to its table, in the table's declared layout, and returns the rows
as stored. The tables are made in a database of their own in the session's work folder; pass
a ``Warehouse`` to add to existing ones. Reports use ``jobs``, which builds the same rows
without storing them.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import star
from starmart.plans import jobs
from starmart.plans.warehouse import Warehouse
from starmart.schemas import SPECS
from starmart.session import work_root

USERS_LATEST = replace(SPECS["dim_users"].with_layout("user_id"), name="dim_users_latest", key=("user_id",))


def _store(spark: SparkSession, table: str, rows: DataFrame, wh: Warehouse | None) -> DataFrame:
    if wh is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        wh = Warehouse(spark, f"star_{uuid.uuid4().hex[:12]}", f"{work_root(spark)}/warehouse", buckets)
    wh.specs.setdefault(USERS_LATEST.name, USERS_LATEST)
    ids = "songplay_id" if "songplay_id" in wh.spec(table).names else None
    if ids:
        rows = star.with_songplay_id(rows, wh.reserve_ids(table))
    wh.append(table, rows, id_column=ids)
    return wh.scan(table)


def fact_songplay(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, "fact_songplay", jobs.fact_rows(spark, root), wh)


def fact_plays_only(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Facts of song plays only, stored as ``fact_songplay``."""
    return _store(spark, "fact_songplay", jobs.fact_rows(spark, root, plays_only=True), wh)


def dim_users(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, "dim_users", jobs.dim_users(spark, root), wh)


def dim_songs(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, "dim_songs", jobs.dim_songs(spark, root), wh)


def dim_artists(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, "dim_artists", jobs.dim_artists(spark, root), wh)


def dim_time(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    return _store(spark, "dim_time", jobs.dim_time(spark, root), wh)


def dim_users_latest(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """One row per user, stored grouped and sorted by user_id."""
    return _store(spark, USERS_LATEST.name, jobs.dim_users_latest(spark, root), wh)
