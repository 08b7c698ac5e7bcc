"""Discover the named jobs and load their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "syncs",
    "ingest",
    "merges",
    "reports",
    "profiling",
    "search",
    "audits",
    "analytics",
    "streams",
)
_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.jobs") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_result_sql(job: Job) -> str | None:
    """Return a job's DuckDB reference query, which reads views named after its tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_sql(path) if path.exists() else None


def expand_sql(path: Path) -> str:
    """Read a SQL template and recursively replace each ${name} with the shared SQL file of that name."""
    template = Template(path.read_text(encoding="utf-8").strip())
    fragments = {
        name: expand_sql(_SHARED_SQL_DIR / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
