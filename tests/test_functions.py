"""Byte-width cuts and epoch-to-calendar conversions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions.text import cut_to_bytes
from starmart.functions.timeparts import calendar_parts, start_time


def test_cut_never_splits_a_character(spark):
    df = spark.createDataFrame([("abcé",), ("a😀",), ("😀a",), ("éé",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(cut_to_bytes("s", 4)).collect()]
    assert got == ["abc", "a", "😀", "éé", None, ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20), st.integers(min_value=0, max_value=12))
def test_cut_is_longest_fitting_prefix(spark, texts, width):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(cut_to_bytes("s", width)).collect()]
    for t, c in zip(texts, got):
        assert t.startswith(c)
        assert len(c.encode()) <= width
        if c != t:
            assert len(t[: len(c) + 1].encode()) > width


def test_start_time_and_parts_ignore_session_zone(spark):
    rows = [(1541289600100,), (1546214400000,), (1609459200000,), (-1,), (None,)]
    want = [
        (dt.datetime(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 5),
        (dt.datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 3),
        (None, None, None, None, None, None, None),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "ts bigint").select(start_time("ts").alias("t"))
            parts = calendar_parts("t")
            got = [tuple(r) for r in df.select("t", *[parts[p] for p in ("hour", "day", "week", "month", "year", "weekday")]).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_window_ignores_session_zone(spark):
    from starmart.functions.timeparts import hour_window

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1731000000123,), (1741500000000,), (-1,)], "ts bigint")
            got = [r[0] for r in df.select(hour_window("ts")).collect()]
            assert got == [dt.datetime(2024, 11, 7, 17, 0), dt.datetime(2025, 3, 9, 6, 0), dt.datetime(1969, 12, 31, 23, 0)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
