"""Key handling for dimensions whose declared keys are not enforced.

- ``audit_keys``: key values that are null or repeated, with their row counts.
- ``first_per_key``: one row per key, chosen by an explicit total order.

``first_per_key`` is an aggregation, not a window: it takes the minimum of one struct per
row, whose fields encode the order. The minimum is combined map-side before the shuffle,
so a key that holds a large share of all rows never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(c: Column, kind: str = "plain") -> Column:
    """A key value as text: timestamps as 'YYYY-MM-DD HH:MM:SS', numbers in decimal.

    Timestamps without a zone are cast as they are, so the session's zone changes nothing.
    """
    return c.cast("timestamp_ntz" if kind == "timestamp" else "string").cast("string")


def audit_keys(table: DataFrame, table_name: str, key: str, kind: str = "plain") -> DataFrame:
    """(table_name, key_value, n_rows) for every key value that is null or held by several rows."""
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        key_text(F.col(key), kind).alias("key_value"),
        "n_rows",
    )


def asc_nulls_last(c: Column) -> list[Column]:
    """Struct fields that sort a value ascending with nulls after every value."""
    return [c.isNull(), c]


def desc_nulls_last(c: Column) -> list[Column]:
    """Struct fields that sort a number descending with nulls after every value."""
    return [c.isNull(), -c]


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the values of the row that sorts first by ``order``.

    ``order`` is a flat list of sort fields (see ``asc_nulls_last`` / ``desc_nulls_last``);
    ``values`` are appended to it as a final tie-break, so the result is deterministic.
    Strings compare by UTF-8 bytes.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    picked = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick._v{i}").alias(v) for i, v in enumerate(values)])


def users_latest(events: DataFrame) -> DataFrame:
    """One row per user: attributes and level of the user's latest event.

    Latest means greatest ``ts`` (null ts last); ties go to the smallest
    (first_name, last_name, gender, level), ascending with nulls last.
    """
    ev = events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )
    attrs = ["first_name", "last_name", "gender", "level"]
    order = desc_nulls_last(F.col("ts"))
    for a in attrs:
        order += asc_nulls_last(F.col(a))
    return first_per_key(ev, ["user_id"], order, attrs)


def unique_by_key(dim: DataFrame, key: str) -> DataFrame:
    """One row per key: the version with the smallest remaining columns, in column order,
    ascending with nulls last."""
    rest = [c for c in dim.columns if c != key]
    order: list[Column] = []
    for c in rest:
        order += asc_nulls_last(F.col(c))
    return first_per_key(dim.where(F.col(key).isNotNull()), [key], order, rest).select(*dim.columns)
