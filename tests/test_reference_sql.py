"""Every query with reference SQL returns the same rows and columns as that SQL.

Runs on the sf0.01 tables and on the odd-rows tables (NULLs, repeated rows and
repeated keys), with each job's default parameters.
"""

from __future__ import annotations

import pytest

from costscope import jobs
from costscope.plans.reference_sql import available, reference_sql
from tests.compare import differences
from tests.conftest import data_dir, duck_over

QUERIES = available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    con = duck_over(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    result = getattr(jobs, name)(spark, folder)
    expected = con.execute(reference_sql(name))
    expected_columns = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert result.columns == expected_columns
    problems = differences(result.collect(), expected_rows, result.columns)
    assert not problems, problems
