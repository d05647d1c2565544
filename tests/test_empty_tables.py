"""On empty input, each job returns no rows, returns a fixed set of rows, or raises a clear error."""

import pytest

from roadpanel.jobs import all_jobs

JOBS = all_jobs()

# Jobs that raise on empty input, and jobs that return a fixed set of rows regardless of input.
JOBS_REQUIRING_DATA = {
    "rate_panel",
    "model_input_panel",
    "discovered_schema_panel",
    "full_analysis_run",
}
JOBS_REQUIRING_DATA |= {
    "rank_rate_factors",
    "feature_importance",
    "stream_score_observations",
}
JOBS_REQUIRING_DATA |= {
    name for name, job in JOBS.items() if job.__module__.endswith("forecasts")
}
FIXED_ROW_COUNTS = {
    "approx_medians": 32,
    "cell_quality_profile": 28,
    "cluster_count_sweep": 6,
    "correlation_matrix": 496,
    "describe_columns": 34,
    "feature_dispersion": 33,
    "iqr_fences": 32,
    "linear_coefficients": 7,
    "warehouse_load_summary": 1,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir, pool, selected_cases):
    def run_job(name):
        return JOBS[name](spark, empty_dir).collect()

    return {case["name"]: pool.submit(run_job, **case) for case in selected_cases}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(results, name):
    if name in JOBS_REQUIRING_DATA:
        with pytest.raises(ValueError, match="Missing columns|no row"):
            results[name].result()
    else:
        assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
