"""Test job results against their reference SQL and check that jobs run on empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from settlebook.jobs import all_jobs
from settlebook.plain_sql import has_plain_sql
from tests.support import assert_agrees_with_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_plain_sql(name)]
INTERMEDIATE_JOBS = [
    name for name, job in JOBS.items() if job.__module__.endswith(".steps")
]
FINAL_JOBS = [name for name in JOBS if name not in INTERMEDIATE_JOBS]
EMPTY_INPUT_ROW_COUNTS = {
    "ledger_inputs_validation": 17,
    "platform_receivable_balance": 4 * 91,
    "tolerance_sweep": 7,
}


def check_against_sql(spark, name: str, data_dir: str) -> None:
    assert_agrees_with_sql(JOBS[name](spark, data_dir), name, data_dir)


def count_rows(spark, name: str, data_dir: str) -> int:
    return len(JOBS[name](spark, data_dir).collect())


def run_selected(request, test_func, action, data_dir: str) -> dict:
    """Run `action` for each selected case of `test_func` and return futures keyed by job name.

    Cases run concurrently because a single job underutilizes the available cores.
    """
    spark = request.getfixturevalue("spark")
    items = (item for item in request.session.items if item.function is test_func)
    job_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(action, spark.newSession(), name, data_dir)
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample(request, sample_dir):
    return run_selected(request, test_agrees_with_sql, check_against_sql, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, awkward_dir):
    return run_selected(
        request, test_agrees_with_sql_on_odd_rows, check_against_sql, awkward_dir
    )


@pytest.fixture(scope="module")
def on_empty(request, empty_dir):
    return run_selected(request, test_runs_on_empty_tables, count_rows, empty_dir)


@pytest.mark.parametrize("name", [name for name in JOBS_WITH_SQL if name in FINAL_JOBS])
def test_agrees_with_sql(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_agrees_with_sql_on_odd_rows(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", FINAL_JOBS)
def test_runs_on_empty_tables(on_empty, name):
    assert on_empty[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
