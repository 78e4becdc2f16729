"""Compare job results with their reference SQL on generated, edge-case and empty tables."""

import pytest

from pulseward.cli import get_all_jobs
from pulseward.plans.sql import load_job_statements
from tests.comparison import assert_same_rows, run_sql
from tests.support import started_together

JOBS = get_all_jobs()
SQL_STATEMENTS = load_job_statements()


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir, empty_dir):
    input_dirs = {"data_dir": data_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run_job(job: str, folder: str):
        return JOBS[job](spark, input_dirs[folder]).toArrow()

    with started_together(request, run_job, "job", "folder") as get_result:
        yield get_result


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(request, results, job, folder):
    expected = run_sql(SQL_STATEMENTS[job], request.getfixturevalue(folder))
    assert (expected.num_rows == 0) == (folder == "empty_dir")
    assert_same_rows(results(job, folder), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_job_without_reference_sql_is_empty_only_for_empty_input(results, job, folder):
    assert (results(job, folder).num_rows == 0) == (folder == "empty_dir")
