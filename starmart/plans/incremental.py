"""Incremental maintenance of derived tables as new log days arrive.

- ``merge_users_latest``: upsert a day's user versions into a one-row-per-user table.
- ``refresh_daily_active``: recompute only the dates that a day's records touch.

Each step has a name. Its rows are stored under that name, so repeating a failed step replaces
them and counts nothing twice. Only what a step changes is written, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timeparts import start_time
from starmart.operators.keys import asc_nulls_last, desc_nulls_last, first_per_key
from starmart.operators.reports import daily_active_users
from starmart.streaming.sinks import append_changes, current_rows

USER_ATTRS = ["first_name", "last_name", "gender", "level"]


def _latest_order():
    order = desc_nulls_last(F.col("ts"))
    for a in USER_ATTRS:
        order += asc_nulls_last(F.col(a))
    return order


def user_versions(events: DataFrame) -> DataFrame:
    """(user_id, attributes, ts) of staged events with a user, the merge's input rows."""
    return events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )


def merge_users_latest(events: DataFrame, table_path: str, step: str) -> None:
    """Merge a step's staged events into the users stored at ``table_path``.

    Only the newest version of each user in the step is added. Each stored row keeps the
    ``ts`` it came from, so the newest version of all steps can be told.
    """
    newest = first_per_key(user_versions(events), ["user_id"], _latest_order(), [*USER_ATTRS, "ts"])
    append_changes(newest, table_path, step)


def read_users_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, "user_id", _latest_order(), USER_ATTRS)


def store_dated_events(events: DataFrame, store_path: str, step: str) -> list:
    """Store a step's staged events by event date; return the touched dates.

    The step's rows are kept in memory between the write and the date list, so the step's
    input is read once.
    """
    dated = events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull()).select(
        F.to_date(start_time("ts")).alias("date"), F.lit(step).alias("step"), "userId", "level", "ts"
    ).persist()
    try:
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "step").parquet(store_path)
        return [r[0] for r in dated.select("date").distinct().collect()]
    finally:
        dated.unpersist()


def refresh_daily_active(spark: SparkSession, new_events: DataFrame, store_path: str, table_path: str, step: str) -> None:
    """Add a step's events and rewrite the daily rows of every date they touch.

    Late records reach back to earlier dates; those dates are recomputed in full from the
    store, and all other dates stay as they are.
    """
    touched = store_dated_events(new_events, store_path, step)
    if not touched:
        return
    store = spark.read.parquet(store_path).where(F.col("date").isin(touched))
    fresh = daily_active_users(store.drop("date", "step"))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )


def read_daily_active(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("date", "active_users", "paid_users", "events")
