"""Monthly listeners of each artist, from daily summaries that any span of days can combine.

Who listened to an artist on a day is kept as a HyperLogLog sketch. Sketches of several days, or
of several loads of one day, merge into one that counts nobody twice. So new events only add
sketches of their own, late ones to the day when they happened, and no event is read again.
Counts are estimates, with a standard error below 2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.streaming.sinks import append_changes


def add_listeners(facts: DataFrame, path: str, step: str) -> None:
    """Add the listeners of a step's ``facts`` to the summaries at ``path``. A repeated step
    replaces what it added before."""
    known = facts.dropna(subset=["artist_id", "user_id", "start_time"])
    daily = known.groupBy("artist_id", F.to_date("start_time").alias("date")).agg(F.hll_sketch_agg("user_id").alias("listeners"))
    append_changes(daily, path, step)


def listeners_by_date(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """artist_id, date and listeners_est: about how many users played the artist in the ``days``
    up to each date.

    Dates without a play count too while an earlier one is within reach, up to the last date
    of all artists.
    """
    daily = spark.read.parquet(path)
    last = daily.agg(F.max("date").alias("last"))
    reach = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    merged = daily.select("artist_id", reach.alias("date"), "listeners").groupBy("artist_id", "date").agg(F.hll_union_agg("listeners").alias("all"))
    return merged.join(F.broadcast(last), F.col("date") <= F.col("last")).select("artist_id", "date", F.hll_sketch_estimate("all").alias("listeners_est"))
