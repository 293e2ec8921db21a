"""Splitting hot keys of an equi-join by salting.

A key is hot when it holds more than ``share`` of the big side's rows, so there are fewer
than 1 / ``share`` hot keys. They are found once, before the join, and kept as a short list
of key hashes. Rows of the big side with a hot key get one of ``buckets`` salts (from a hash
of the row), rows of the small side with a hot key are repeated once per salt, and every
other row gets salt 0. Rows without a key match nothing; they are salted too, so as not to
meet in one task. Joining on (key, salt) pairs each big row with each matching small row
exactly once, while a hot key's rows are spread over ``buckets`` tasks instead of one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SALT = "_salt"


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """The same hash for equal keys of both sides, whatever their integer or text type."""
    return F.xxhash64(*[df[k].cast("string") for k in keys])


def hot_keys(big: DataFrame, keys: Sequence[str], share: float) -> list[int]:
    """Hashes of the keys that hold more than ``share`` of ``big``'s rows with a key.

    Runs one aggregation over ``big``, combined map-side, which also sums up the total.
    Two keys with equal hashes count as one: that can only split a key without need.
    """
    if not 0 < share < 1:
        raise ValueError("share must be between 0 and 1")
    counts = big.dropna(subset=list(keys)).groupBy(_key_hash(big, keys).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    total = Observation()
    top = counts.observe(total, F.sum("n").alias("rows")).orderBy(F.desc("n")).limit(math.ceil(1 / share)).collect()
    return [r.key for r in top if r.n > share * total.get["rows"]]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: Sequence[str],
    small_keys: Sequence[str],
    how: str = "inner",
    share: float = 0.01,
    buckets: int = 32,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on big_keys[i] = small_keys[i], hot keys split by salting.

    ``how`` is 'inner' or 'left' (every big row kept); nulls never match. ``hot`` takes the
    result of ``hot_keys`` where it is known; by default it is found here. The salt column is
    dropped from the result, whose plan names each side once.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep every big row once: use 'inner' or 'left'")
    if hot is None:
        hot = hot_keys(big, big_keys, share)
    no_key = reduce(Column.__or__, [big[k].isNull() for k in big_keys])
    spread = no_key | _key_hash(big, big_keys).isin(list(hot)) if hot else no_key
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salt = F.when(spread, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    big_salted = big.withColumn(SALT, salt)
    salts = F.array(F.lit(0))
    if hot:
        salts = F.when(_key_hash(small, small_keys).isin(list(hot)), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(salts)
    small_salted = small.withColumn(SALT, F.explode(salts))
    same = [big_salted[b] == small_salted[s] for b, s in zip(big_keys, small_keys)]
    joined = big_salted.join(small_salted, reduce(Column.__and__, same) & (big_salted[SALT] == small_salted[SALT]), how)
    return joined.drop(big_salted[SALT]).drop(small_salted[SALT])
