"""Check that each job with a SQL equivalent matches DuckDB's rows and types on edge-case data."""

import pytest

from tabmill.plans.catalog import JOBS, equivalent_sql
from tests.tables import assert_same_table, get_physical_plan, run_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    plan = get_physical_plan(result)
    assert not [
        op for op in ("Cartesian", "NestedLoop", "BatchEvalPython") if op in plan
    ]
    assert_same_table(result.toArrow(), run_sql(equivalent_sql(JOBS[name]), odd_dir))
