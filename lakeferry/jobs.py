"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from lakeferry import streaming
from lakeferry.plans import (
    analytics,
    bronze,
    gold,
    ingestion,
    models,
    quality,
    silver,
    topics,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    streaming,
    topics,
    bronze,
    quality,
    silver,
    gold,
    analytics,
    models,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query in the job's package that defines its expected result, or None if there is none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
