"""Users who cancelled leave every table and file; all other rows stay with their ids."""

import uuid

from pyspark.sql import functions as F

from starmart.operators.staging import stage_events, stage_songs
from starmart.plans import pipeline
from starmart.plans.erasure import USER_COLUMNS, erase_users
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import raw_log, raw_songs
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_cancelled_users_leave_all_tables_and_files(spark, scratch):
    wh = Warehouse(spark, "e_" + uuid.uuid4().hex[:8], scratch, buckets=4)
    pipeline.reset_schema(wh)
    d = data_dir("sf0.001")
    # Some users of the sample are made to cancel for the test.
    cancels = F.crc32(F.col("userId").cast("binary")) % 7 == 3
    log = raw_log(spark, d).withColumn("auth", F.when(cancels & (F.col("itemInSession") == 0), "Cancelled").otherwise(F.col("auth")))
    run = pipeline.Run(wh)
    run.step("staging_events", lambda: stage_events(log))
    run.step("staging_songs", lambda: stage_songs(raw_songs(spark, d)))
    pipeline.build_star(run)

    events = wh.scan("staging_events")
    gone = {r[0] for r in events.where("auth = 'Cancelled' and userId is not null").select("userId").collect()}
    expected = {}
    for table, column in USER_COLUMNS.items():
        rows = wh.scan(table).collect()
        expected[table] = sorted(repr(r) for r in rows if r[column] not in gone)
        assert gone and len(expected[table]) < len(rows)
    others = {t: rows_of(wh.scan(t)) for t in ("dim_songs", "dim_artists", "dim_time")}

    for _ in range(2):  # a second erasure changes nothing
        assert erase_users(wh) == []
        for table, column in USER_COLUMNS.items():
            assert rows_of(wh.scan(table)) == expected[table]
            stored = spark.read.parquet(wh.table_path(table))
            assert stored.where(F.col(column).isin(list(gone))).isEmpty()
    assert {t: rows_of(wh.scan(t)) for t in others} == others
    # Ids without rows are no error.
    assert erase_users(wh, spark.createDataFrame([(-5,)], "user_id int")) == []
    assert rows_of(wh.scan("fact_songplay")) == expected["fact_songplay"]
