"""Every job restated in SQL gives the same rows as the Spark job."""

import os

import pytest

from equiscan.plans import jobs
from equiscan.plans.equivalent_sql import BY_QUERY
from tests.helpers import duck_over, duck_rows, rows_of

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(duck_over(folder), BY_QUERY[name])
    assert df.columns == cols
    assert rows_of(df.collect()) == expected
