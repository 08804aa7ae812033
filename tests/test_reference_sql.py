"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from gapmap.plans import jobs
from gapmap.plans.reference import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(jobs, name)
    assert_same(job(spark, data_dir).toPandas(), duck(data_dir).execute(SQL[name]).df())
