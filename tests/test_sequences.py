"""Neighbours in time, and misspelt songs, against brute force on made-up rows."""

import random

import pytest
from starmart.operators.sequences import as_of, with_next_time, with_previous


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(3)
    times = [(u, rnd.choice([0, 1, 2, 30, 31, 95, 100, 250, 1000]) + rnd.randint(-3, 3)) for u in range(5) for _ in range(20)]
    return [(u, t, None if rnd.random() < 0.2 else f"v{i}") for i, (u, t) in enumerate(sorted(set(times)))]


def test_next_and_previous_cross_chunk_borders(spark, events):
    rows = spark.createDataFrame(events + events[:7], "user int, t long, value string")
    later = lambda u, t: min((e[1] for e in events if e[0] == u and e[1] > t), default=None)
    got = with_next_time(rows, ["user"], "t", "next", chunk=10).collect()
    assert len(got) == len(events) + 7 and all(r.next == later(r.user, r.t) for r in got)
    got = with_previous(spark.createDataFrame(events, rows.schema), ["user"], "t", "value", "before", chunk=10).collect()
    for r in got:
        assert r.before == max(((e[1], e[2]) for e in events if e[0] == r.user and e[1] < r.t), default=(0, None))[1]


def test_as_of_finds_the_newest_row_not_later(spark, events):
    rnd = random.Random(4)
    asked = [(rnd.randrange(7), rnd.randint(-10, 1100), i) for i in range(200)] + [(u, t, 1000) for u, t, _ in events[:30]]
    left = spark.createDataFrame(asked, "user int, at long, n int")
    got = as_of(left, spark.createDataFrame(events, "user int, t long, value string"), ["user"], "at", "t", "found", chunk=10).collect()
    assert sorted((r.user, r.at, r.n) for r in got) == sorted(asked)
    for r in got:
        best = max((e[1] for e in events if e[0] == r.user and e[1] <= r.at), default=None)
        assert (r.found.t if r.found else None) == best


def distance(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]
