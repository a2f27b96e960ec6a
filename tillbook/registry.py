"""Job registry. A job is a public function that takes a SparkSession and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "reports.jobs",
    "generation.jobs",
    "maintenance.jobs",
    "maintenance.housekeeping",
    "ingest.jobs",
    "quality.jobs",
    "health.jobs",
    "audit.jobs",
    "learning.jobs",
    "plans.set_up",
    "plans.bulk_maintenance",
    "plans.weekly_load",
    "plans.reporting_layer",
    "plans.report_batch",
    "plans.health_check",
    "plans.summary_refresh",
    "streaming.orders",
    "streaming.order_changes",
    "streaming.logs",
)


def discover_jobs(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and "spark" in member.__annotations__
        and member.__annotations__["return"] is DataFrame
    }


JOBS = {
    name: job
    for module in JOB_MODULES
    for name, job in discover_jobs(f"tillbook.{module}").items()
}
