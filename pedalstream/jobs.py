"""Every job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalstream.plans import (
    archive_jobs,
    feed_health,
    feed_metrics,
    file_jobs,
    fleet_jobs,
    log_jobs,
    publish_jobs,
    stream_jobs,
)

Job = Callable[..., DataFrame]

_MODULES = (feed_health, feed_metrics, archive_jobs, fleet_jobs, log_jobs, file_jobs, publish_jobs, stream_jobs)
# Building blocks with a job's signature that are not jobs themselves.
_SKIP = {"unique_trips"}


def catalog() -> dict[str, Job]:
    """Name -> job taking (spark, folder, **options)."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name, None)
            if (
                callable(fn)
                and not name.startswith("_")
                and name not in _SKIP
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "folder")
            ):
                jobs[name] = fn
    return jobs


def run(spark: SparkSession, name: str, folder: str, **options) -> DataFrame:
    jobs = catalog()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, folder, **options)
