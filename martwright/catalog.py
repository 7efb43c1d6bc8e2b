"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from martwright import plans
from martwright.streaming import facts, ingest, rollups

Job = Callable[..., DataFrame]

STREAMING_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        ingest.ingest_records,
        facts.append_item_facts,
        facts.match_reviews_to_orders,
        rollups.maintain_hourly_orders,
        rollups.maintain_locations,
        rollups.maintain_order_state,
        rollups.maintain_payment_totals,
        rollups.maintain_review_scores,
    )
}


def get_batch_jobs() -> dict[str, Job]:
    """Return the jobs found by ``discover_jobs`` in every module of ``martwright.plans``."""
    jobs = {}
    for module_info in walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_jobs(import_module(module_info.name))
    return jobs


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions in ``module`` that require exactly ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and get_required_arguments(function) == ["spark", "data_dir"]
    }


def get_required_arguments(job: Job) -> list[str]:
    """Return the names of the job's parameters that have no default."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def summary(job: Job) -> str:
    """Return the first line of the job's docstring, with double backticks removed."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
