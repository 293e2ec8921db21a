"""Every job with a reference SQL statement returns the same rows as that statement.

Run on the small sample tables and on the 'odd' tables, which hold nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from starmart.plans import jobs, jobs_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# job name -> columns whose values are generated and therefore not compared
JOBS = {
    name.lower()[: -len("_sql")]: ("songplay_id",)
    for name in dir(jobs_sql)
    if name.endswith("_SQL")
}
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    d, con = folder
    df = getattr(jobs, name)(spark, d)
    assert_same(df, con, getattr(jobs_sql, name.upper() + "_SQL"), exclude=JOBS[name])
