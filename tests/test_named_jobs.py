"""Compare each named job that has reference SQL against that query's result in DuckDB."""

import re

import pytest

from clinifeed.catalog import get_expected_sql, get_named_jobs
from tests.support import (
    assert_matches_sql,
    parametrize_data_dirs,
    get_physical_plan,
    written_plans,
)

JOBS = get_named_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@parametrize_data_dirs("typical", "awkward", "empty")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, data_dir):
    with written_plans() as plans:
        result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, get_expected_sql(JOBS[name]), data_dir)
    slow_operator_pattern = "Cartesian|NestedLoop|EvalPython|InArrow|InPandas"
    assert not re.search(
        slow_operator_pattern, "".join([*plans, get_physical_plan(result_df)])
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, name, empty_data):
    assert JOBS[name](spark, empty_data).collect() == []
