"""Monthly listeners from daily summaries against exact counts, over made-up plays."""

import datetime as dt
import random

from starmart.plans.listeners import add_listeners, listeners_by_date


def test_windows_of_days_from_steps_with_late_records(spark, scratch):
    rnd = random.Random(2)
    day = lambda n: dt.date(2024, 12, 1) + dt.timedelta(days=n)
    plays = [(rnd.choice("aaab"), rnd.choice([3, 4, 20, 40]), rnd.randrange(3000)) for _ in range(9000)] + [("c", 0, 1), ("c", 0, None), (None, 60, 1)]
    rnd.shuffle(plays)
    table = [(artist, dt.datetime.combine(day(n), dt.time(12)), user) for artist, n, user in plays]
    for step in range(3):
        rows = spark.createDataFrame(table[step::3], "artist_id string, start_time timestamp_ntz, user_id int")
        for _ in range(2 if step == 1 else 1):  # a repeated step counts once
            add_listeners(rows, f"{scratch}/listeners", str(step))
    got = {(r.artist_id, r.date): r.listeners_est for r in listeners_by_date(spark, f"{scratch}/listeners").collect()}
    exact = {}
    for artist, n, user in plays:
        if artist and user is not None:
            for later in range(n, min(n + 28, 41)):
                exact.setdefault((artist, day(later)), set()).add(user)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(exact[k])) <= max(1, 0.05 * len(exact[k])) for k in got)
