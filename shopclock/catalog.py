"""Job discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from shopclock.plans import (
    changes,
    estimates,
    export_checks,
    hours_and_reviews,
    leaderboards,
    loading,
    neighbours,
    open_hours,
    predictions,
    quality,
    ratings,
    reports,
    segments,
    typical_hours,
    wording,
)
from shopclock.streaming import listings, reviews

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        reports,
        loading,
        export_checks,
        quality,
        open_hours,
        typical_hours,
        leaderboards,
        hours_and_reviews,
    ),
    *(
        changes,
        listings,
        reviews,
        estimates,
        segments,
        neighbours,
        wording,
        ratings,
        predictions,
    ),
)


def discover_jobs(modules: Iterable[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the jobs by name: public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return a DuckDB query over the job's tables that reproduces its result with default options.

    The query is written independently of the job as a test oracle, and is read from ``sql/<job>.sql``
    in the job's package. Queries for jobs in this catalog may use the shared definitions in
    ``plans/sql/shared_terms.sql``. Estimates and fitted models have no reference query.
    """
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            query_file := resources.files(package) / "sql" / f"{job.__name__}.sql"
        ).is_file()
    ):
        return None
    if job not in discover_jobs().values():
        return query_file.read_text("utf-8")
    shared_sql_file = resources.files("shopclock.plans") / "sql" / "shared_terms.sql"
    return f"{shared_sql_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
