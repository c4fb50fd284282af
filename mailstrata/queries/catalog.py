"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailstrata.queries import (
    audits,
    extraction,
    loading,
    models,
    refreshes,
    reports,
    silver,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        extraction,
        loading,
        silver,
        refreshes,
        streams,
        audits,
        reports,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
