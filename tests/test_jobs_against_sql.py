"""Compare each job that has a reference SQL query with the result of that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from griya.jobs import get_job_registry
from griya.jobs.sql import load_statements
from tests.expected import assert_same_rows, connect

JOBS = get_job_registry()
STATEMENTS = load_statements()
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]


@pytest.fixture(scope="module")
def comparisons():
    return {}


@pytest.fixture
def compare(request, spark, comparisons):
    """Return a function that compares one job with its reference SQL.

    The first case of a test runs all of its selected cases concurrently and caches the results, which is much faster.
    """

    def run_comparison(name: str, data_dir: str) -> None:
        assert_same_rows(
            JOBS[name](spark, data_dir), connect(data_dir), STATEMENTS[name]
        )

    def assert_matches_sql(name: str, data_dir: str) -> None:
        test_name = request.node.originalname
        if test_name not in comparisons:
            selected_jobs = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(5) as pool:
                comparisons[test_name] = {
                    job_name: pool.submit(run_comparison, job_name, data_dir)
                    for job_name in selected_jobs
                }
        comparisons[test_name][name].result()

    return assert_matches_sql


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(compare, sample_dir, name):
    compare(name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(compare, odd_dir, name):
    compare(name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(compare, empty_dir, name):
    compare(name, empty_dir)
