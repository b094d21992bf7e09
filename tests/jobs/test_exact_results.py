"""Test that every job with an exact result matches its reference SQL definition.

Query planning dominates the runtime on tables this small, so jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmart.plans import all_jobs
from fleetmart.plans.sql import load_definitions
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.spark import LARGE_SCALE_CONF, get_physical_plan, settings

DEFINITIONS = load_definitions()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

MAX_CONCURRENT_JOBS = 6


def check(spark, name: str, folder: str) -> int:
    result = all_jobs()[name](spark, folder)
    expected = connect_duckdb(folder).execute(DEFINITIONS[name])
    assert result.columns == [column[0] for column in expected.description]
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return len(rows)


@pytest.fixture(scope="class")
def checks(request, spark):
    """Submit ``check`` for each selected job on the class's dataset and yield futures by name."""
    folder = request.getfixturevalue(request.cls.tables)
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        yield {name: pool.submit(check, spark, name, folder) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
class TestOnSampleTables:
    tables, session_settings = "sample_dir", {}

    def test_result(self, checks, name):
        assert checks[name].result() > 0


@pytest.mark.parametrize("name", DEFINITIONS)
class TestOnAwkwardTablesAsIfHuge:
    tables, session_settings = "awkward_dir", LARGE_SCALE_CONF

    def test_result(self, checks, name):
        assert checks[name].result() > 0


@pytest.mark.parametrize("name", DEFINITIONS)
class TestOnEmptyTables:
    tables, session_settings = "empty_dir", {}

    def test_result(self, checks, name):
        checks[name].result()
