"""Test that every job with a reference SQL query matches that query's columns, types and rows."""

import re
from importlib import import_module
from importlib.util import find_spec
from itertools import product

import pytest

from forecourt.jobs import discover_jobs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_cases_concurrently,
    run_sql,
)

JOBS = discover_jobs()


def sql_beside(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, medium, rough):
    def check_case(case: tuple[str, str]) -> None:
        name, dataset = case
        data_dir = rough if dataset == "rough" else medium
        result_df = JOBS[name](spark, data_dir)
        expected = run_sql(data_dir, sql_beside(name))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        actual = result_df.toArrow()
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert expected.num_rows
        assert_same_rows(actual, expected)

    return run_cases_concurrently(request, check_case)


@pytest.mark.parametrize(
    "case", list(product(filter(sql_beside, JOBS), ["medium", "rough"])), ids="-".join
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
