"""Erasure of users from all stored tables, as privacy law demands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse

# The staged events tell who has cancelled, so they go last: an erasure that was stopped can
# then be started again.
USER_COLUMNS = {"fact_songplay": "user_id", "dim_users": "user_id", "staging_events": "userId"}


def cancelled_users(wh: Warehouse) -> DataFrame:
    """The users with a staged event that says that their account was cancelled."""
    events = wh.scan("staging_events", bucketed=False)
    return events.where((F.col("auth") == "Cancelled") & F.col("userId").isNotNull()).select("userId").distinct()


def erase_users(wh: Warehouse, users: DataFrame | None = None) -> list[str]:
    """Erase ``users`` (one column of ids), by default all who cancelled, from every table.

    All other rows stay, with their ids. Files that held erased rows are deleted if ``wh``
    wrote them itself. The folders of the others are returned: their keeper has to delete
    them before the erasure is complete. Erasing the same users again changes nothing.
    """
    users = cancelled_users(wh) if users is None else users
    for table, column in USER_COLUMNS.items():
        wh.erase(table, column, users, "songplay_id" if table == "fact_songplay" else None)
    return [folder for table in USER_COLUMNS for folder in wh.remove_replaced(table)]
