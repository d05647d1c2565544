"""Discover jobs: public functions that require only a Spark session and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpanel.plans import (
    analysis,
    audits,
    cleaning,
    clusters,
    csv_forecasts,
    deliveries,
    extracts,
    factors,
    file_panels,
    forecasts,
    panels,
    preparation,
    profiling,
    rates,
    regressions,
    revisions,
    scores,
    trends,
    tuning,
    warehouse,
)
from roadpanel.streaming import intake, monitors

# Listed in pipeline order.
JOB_MODULES = (
    deliveries,
    audits,
    cleaning,
    rates,
    panels,
    file_panels,
    revisions,
    warehouse,
    extracts,
    profiling,
    trends,
    preparation,
    regressions,
    clusters,
    factors,
    forecasts,
    csv_forecasts,
    tuning,
    scores,
    analysis,
    intake,
    monitors,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]
