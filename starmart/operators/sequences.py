"""Neighbours in time of each row, among the rows with the same key.

A key such as a very active user can hold a large share of all rows. So no window here spans
all rows of a key: time is cut into chunks, neighbours within a chunk come from a window over
the chunk, and those across its borders from a window over one summary row for each chunk.

Keys and times must not be null. Times are numbers, and ``chunk`` is a length in their unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
CHUNK = "_chunk"


def _chunked(rows: DataFrame, time: str, chunk: int) -> DataFrame:
    return rows.withColumn(CHUNK, F.floor(F.col(time) / F.lit(chunk)))


def _across(rows: DataFrame, key: Sequence[str], summary: Column, neighbour: Column) -> DataFrame:
    """Key, chunk and ``_beyond``: ``neighbour`` of each chunk's ``summary``, _end."""
    ends = rows.groupBy(*key, CHUNK).agg(summary.alias("_end"))
    return ends.select(*key, CHUNK, neighbour.over(Window.partitionBy(*key).orderBy(CHUNK)).alias("_beyond"))


def with_next_time(rows: DataFrame, key: Sequence[str], time: str, name: str, chunk: int = DAY_MS) -> DataFrame:
    """``rows`` with the least later ``time`` of the same key as ``name``, null where none is.

    Rows at the same time are not each other's next.
    """
    rows = _chunked(rows, time, chunk)
    later = Window.partitionBy(*key, CHUNK).orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, -1)
    beyond = _across(rows, key, F.min(time), F.lead("_end"))
    near = rows.withColumn("_near", F.min(time).over(later))
    return near.join(beyond, [*key, CHUNK]).withColumn(name, F.coalesce("_near", "_beyond")).select(*rows.drop(CHUNK).columns, name)


def with_previous(rows: DataFrame, key: Sequence[str], time: str, value: str, name: str, chunk: int = DAY_MS) -> DataFrame:
    """``rows`` with the ``value`` of the row before by ``time`` as ``name``, null for the first.

    Each key has one row at most for each time.
    """
    rows = _chunked(rows, time, chunk)
    own = Window.partitionBy(*key, CHUNK).orderBy(time)
    beyond = _across(rows, key, F.max_by(value, time), F.lag("_end"))
    near = rows.withColumns({"_near": F.lag(value).over(own), "_is_first": F.row_number().over(own) == 1})
    before = F.when(F.col("_is_first"), F.col("_beyond")).otherwise(F.col("_near"))
    return near.join(beyond, [*key, CHUNK]).withColumn(name, before).select(*rows.drop(CHUNK).columns, name)


def as_of(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str, right_time: str, name: str, chunk: int = DAY_MS) -> DataFrame:
    """``left`` with the newest row of ``right`` that is not later, as the struct ``name``.

    Both sides have the columns ``key``. The rows of both are put in one order by time, in
    which the last row of ``right`` is carried on. So the work is that of one sort, however many
    rows of ``right`` a key has. Without an earlier row the struct is null.
    """
    own, found = F.struct(*left.columns), F.struct(*right.columns)
    nothing = lambda df: F.lit(None).cast(df.schema)
    both = left.select(*key, F.col(left_time).alias("_time"), own.alias("_row"), nothing(right).alias("_found")).unionByName(
        right.select(*key, F.col(right_time).alias("_time"), nothing(left).alias("_row"), found.alias("_found"))
    )
    both = _chunked(both, "_time", chunk)
    # At the same time the row of ``right`` comes first.
    until = Window.partitionBy(*key, CHUNK).orderBy("_time", F.col("_row").isNotNull())
    newest = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_time")))
    earlier = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*key, CHUNK).agg(newest.alias("_end"))
    beyond = ends.select(*key, CHUNK, F.last("_end", ignorenulls=True).over(earlier).alias("_beyond"))
    near = both.withColumn("_near", F.last("_found", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = near.where(F.col("_row").isNotNull()).join(beyond, [*key, CHUNK])
    return joined.select("_row.*", F.coalesce("_near", "_beyond").alias(name))
