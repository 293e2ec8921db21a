"""JSON feed loads: value rules, key binding, refusals and failures.

All records here are made up for the tests, including the deliberately broken ones.
"""

import gzip
import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starmart.schemas import STAGING_EVENTS
from starmart.sources.json_feed import LoadError, auto_paths, load_json_auto, load_json_mapped, parse_lines
from starmart.sources.quarantine import good_log_lines, good_song_files, rejected_lines

PATHS = auto_paths(STAGING_EVENTS)
FAILED = (PySparkException, Py4JJavaError)


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_values_cast_by_rule(spark, scratch):
    write(scratch, "log_data/2024/11/a.json",
          '{"userId": " 7 ", "sessionId": "12", "itemInSession": 3, "registration": 1540919166796, "artist": "abc\\u00e9"}\n'
          "\n"
          '{"userId": "", "sessionId": null, "status": "", "Page": "Home", "extra": 1}\n')
    rows = load_json_mapped(spark, os.path.join(scratch, "log_data"), PATHS).collect()
    by_user = {r.userId: r for r in rows}
    assert set(by_user) == {7, None}
    assert by_user[7].sessionId == 12 and by_user[7].itemInSession == 3
    assert by_user[7].registration == 1540919166796.0
    assert by_user[7].artist == "abcé"
    assert by_user[None].page is None and by_user[None].status is None


@pytest.mark.parametrize(
    "line",
    ['{"sessionId": "abc"}', '{"sessionId": 2147483648}', '{bad', '{"a": 1}{"b": 2}', '{"a": 1} {"b": 2}'],
)
def test_bad_record_fails_the_load(spark, scratch, line):
    write(scratch, "log_data/x.json", '{"userId": "1"}\n' + line + "\n")
    with pytest.raises(FAILED):
        load_json_mapped(spark, os.path.join(scratch, "log_data"), PATHS).collect()


def test_mapping_must_cover_every_column(spark, scratch):
    with pytest.raises(LoadError):
        load_json_mapped(spark, scratch, PATHS[:17])


def test_auto_binds_exact_names_and_reads_deep_folders(spark, scratch):
    write(scratch, "song_data/A/B/C/TR1.json", '{"song_id": "SO1", "Title": "x", "year": "1999", "duration": 12.5}')
    write(scratch, "song_data/A/B/D/TR2.json", '{\n  "song_id": "SO2",\n  "title": "Two"\n}\n')
    rows = sorted(load_json_auto(spark, os.path.join(scratch, "song_data")).collect(), key=lambda r: r.song_id)
    assert [(r.song_id, r.title, r.year) for r in rows] == [("SO1", None, 1999), ("SO2", "Two", None)]


def test_strict_load_refuses_wide_text(spark, scratch):
    write(scratch, "log_data/w.json", '{"page": "Submit Upgrade"}\n')
    prefix = os.path.join(scratch, "log_data")
    assert load_json_mapped(spark, prefix, PATHS).collect()[0].page == "Submit U"
    with pytest.raises(FAILED, match="page"):
        load_json_mapped(spark, prefix, PATHS, truncate=False).collect()


def test_quarantine_sets_bad_lines_aside(spark):
    lines = spark.createDataFrame(
        [
            ("inbox/log_data/d.json", 1, '{"userId": "5", "ts": 1}'),
            ("inbox/log_data/d.json", 2, "   "),
            ("inbox/log_data/d.json", 3, '{"UserId": "6", "ts": "2"}'),
            ("inbox/log_data/d.json", 4, '{"ts": "x"}'),
            ("inbox/log_data/d.json", 5, '{"ts": 1}{"ts": 2}'),
            ("inbox/log_data/d.json", 6, '{"ts": 3, "song": "cut off'),
            ("inbox/song_data/A/B/C/T1.json", 1, "{"),
            ("inbox/song_data/A/B/C/T1.json", 2, '"song_id": "SO9", "year": " 1990 "}'),
            ("inbox/song_data/A/B/C/T2.json", 1, '{"song_id": "SO8", "year": "199x"}'),
        ],
        "path string, line_no int, line string",
    )
    good = sorted((r.line_no, r.userId, r.ts) for r in good_log_lines(lines, PATHS).collect())
    assert good == [(1, 5, 1), (3, None, 2)]
    bad = sorted((r.path, r.line_no) for r in rejected_lines(lines, PATHS).collect())
    assert bad == [("inbox/log_data/d.json", 4), ("inbox/log_data/d.json", 5), ("inbox/log_data/d.json", 6),
                   ("inbox/song_data/A/B/C/T2.json", None)]
    songs = [(r.path, r.song_id, r.year) for r in good_song_files(lines).collect()]
    assert songs == [("inbox/song_data/A/B/C/T1.json", "SO9", 1990)]


def test_many_small_files_give_few_partitions_and_packed_ones_are_read(spark, scratch):
    os.makedirs(os.path.join(scratch, "songs"))
    for n in range(300):  # made-up songs
        opened = gzip.open if n % 100 == 0 else open
        with opened(os.path.join(scratch, "songs", f"{n}.json" + ".gz" * (n % 100 == 0)), "wt", encoding="utf-8") as fh:
            fh.write(json.dumps({"title": f"Söng {n}", "year": n}, ensure_ascii=False))
    load_json_auto(spark, os.path.join(scratch, "songs")).write.parquet(os.path.join(scratch, "out"))
    assert {(r.title, r.year) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()} == {(f"Söng {n}", n) for n in range(300)}
    assert len([f for f in os.listdir(os.path.join(scratch, "out")) if f.endswith(".parquet")]) == 1


def test_each_whole_number_is_matched_with_a_pattern_once(spark):
    lines = spark.createDataFrame([("{}",)], "line string")
    plan = parse_lines(lines, STAGING_EVENTS, PATHS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") <= sum(c.dtype.typeName() in ("integer", "long") for c in STAGING_EVENTS.columns)


def test_all_fields_of_a_record_are_looked_up_together(spark):
    lines = spark.createDataFrame([("f", '{"artist":"A","ts":"7","x":{"y":5}}')], "path string, line string")
    plan = parse_lines(lines, STAGING_EVENTS, PATHS)._jdf.queryExecution().analyzed().toString()
    assert plan.count("variant_get(") == 2  # as variants and as text, not once for each field
    deep = ["$.x.y" if p == "$['userId']" else p for p in PATHS]
    for paths, user in ((PATHS, None), (deep, 5)):
        row = parse_lines(lines, STAGING_EVENTS, paths).collect()[0]
        assert (row.artist, row.ts, row.userId, row._fault) == ("A", 7, user, None)
