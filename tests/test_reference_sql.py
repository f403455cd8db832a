"""Every job that has reference SQL matches it on the regular and the odd tables."""

import pytest

from gridiron import jobs
from gridiron.operators.sql import available, reference_sql

from oracle import assert_same, duck


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), reference_sql(name))
