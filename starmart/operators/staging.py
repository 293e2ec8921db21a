"""Staging: shape raw feed rows into the typed landing tables.

Raw rows may come from parsed JSON files (``starmart.sources``) or from tables that already
hold the feed's columns. Either way text is cut to the declared byte width, and the event's
``userId`` (text in the log) becomes an int: blanks trimmed, empty to null, other text an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import cut_to_bytes
from starmart.functions.values import strict_int_text
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec


def _shape(raw: DataFrame, spec: TableSpec, truncate: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(k) for k in keep]
    for c in spec.columns:
        v = F.col(c.name)
        if c.width is not None and truncate:
            v = cut_to_bytes(v, c.width)
        cols.append(v.cast(c.dtype).alias(c.name))
    return raw.select(*cols)


def stage_events(raw: DataFrame, truncate: bool = True, keep: tuple[str, ...] = (), spec: TableSpec = STAGING_EVENTS) -> DataFrame:
    """Raw log rows (``userId`` as text) to staged events, one row per input row."""
    typed = raw.withColumn("userId", strict_int_text(F.col("userId").cast("string"), spec.column("userId").dtype, "userId"))
    return _shape(typed, spec, truncate, keep)


def stage_songs(raw: DataFrame, truncate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw catalog rows to staged songs, one row per input row."""
    return _shape(raw, STAGING_SONGS, truncate, keep)
