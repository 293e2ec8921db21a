"""Approximate summaries for dashboards at full scale.

They use Spark's mergeable sketches: HyperLogLog for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both are combined
map-side, so no group or value set is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_song_listeners(fact: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per song: exact plays and an estimate of distinct listeners.

    The relative standard error is about 1.04 / sqrt(2^log_registers), under 1 % by default.
    A sketch holds a list of values while they are few, so songs with few listeners cost no
    more than those listeners.
    """
    return (
        fact.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)), F.lit(0)).cast("long").alias("listeners_est"),
        )
    )


def approx_quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row per quantile q: an observed value whose rank is within n/accuracy of q*n."""
    arr = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    return arr.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"),
    )


def heavy_hitter_songs(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all plays of facts with a song id.

    Counting per song is one map-side-combined aggregation, so the counts are exact at no
    extra cost; the total is a scalar subquery over the same facts.
    """
    plays = fact.where(F.col("song_id").isNotNull())
    per_song = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays_est"))
    total = plays.select(F.count(F.lit(1))).scalar()
    return per_song.where(F.col("plays_est") >= F.lit(share) * total)
