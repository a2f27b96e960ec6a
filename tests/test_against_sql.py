"""Compare every job expressible in SQL with the DuckDB reference query stored next to its code."""

import pytest

from tests import awkward_shop
from tests.support import (
    SQL_FILES,
    assert_same_rows,
    expected,
    physical_plan,
    write_tables,
)
from tillbook.registry import JOBS

JOBS_WITH_SOURCE = [
    name for name, job in JOBS.items() if "source" in job.__annotations__
]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check_job(spark, job_name: str, source: str) -> None:
    actual_df = JOBS[job_name](spark, source)
    assert not [
        operator for operator in SLOW_OPERATORS if operator in physical_plan(actual_df)
    ]
    actual_table = actual_df.toArrow()
    if job_name in SQL_FILES:
        expected_table = expected(job_name, source)
        assert actual_df.columns == expected_table.column_names
        assert_same_rows(actual_table, expected_table)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_shop.tables(), [])
    )


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_on_sample_data(spark, small_shop, name):
    check_job(spark, name, small_shop)


@pytest.mark.parametrize("name", JOBS_WITH_SOURCE)
def test_job_on_edge_cases_with_hot_keys(spark, awkward, as_if_large, name):
    check_job(spark, name, awkward)


@pytest.mark.parametrize("name", JOBS_WITH_SOURCE)
def test_job_on_empty_tables(spark, empty, name):
    check_job(spark, name, empty)
