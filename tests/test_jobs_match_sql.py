"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from roadpanel.jobs import all_jobs
from tests.compare import assert_matches_sql
from tests.physical_plans import assert_scalable_plan

JOBS = all_jobs()


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, awkward_dir, pool, selected_cases):
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name, data):
        result = JOBS[name](spark, input_dirs[data])
        assert_scalable_plan(result)
        assert_matches_sql(result, input_dirs[data], get_reference_sql(name))

    return {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
